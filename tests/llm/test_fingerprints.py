"""Fingerprints against the exact similarity of the texts' weighted words."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basketry.llm.fingerprints import DIGITS, SAMPLES, fingerprint, likeness
from tests.llm.texts import odd_documents, prose, words


def similarity(one, other):
    a, b = ({w: n * len(w) for w, n in Counter(words(t)).items()} for t in (one, other))
    every = a.keys() | b.keys()
    if not every:
        return 1.0
    return (sum(min(a.get(w, 0), b.get(w, 0)) for w in every)
            / sum(max(a.get(w, 0), b.get(w, 0)) for w in every))


def compared(spark, pairs):
    frame = spark.createDataFrame(pairs, "one string, other string").repartition(3)
    rows = frame.select("*", likeness(fingerprint(F.col("one")), fingerprint(F.col("other"))).alias("likeness"))
    return rows.collect()


def test_likeness_estimates_similarity(spark):
    pairs = [(prose(n, n), " ".join([prose(n, n)[:share * n], prose(n, n + 1)]))
             for n in range(20, 220) for share in (0, 2, 5)]
    errors = np.array([r.likeness - similarity(r.one, r.other) for r in compared(spark, pairs)])
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.06


def test_repeats_weigh(spark):
    often, once = " ".join(["again"] * 60 + ["other"] * 60), " ".join(["again"] * 60 + ["other"] * 6)
    (row,) = compared(spark, [(often, once)])
    assert abs(row.likeness - 0.55) < 0.2


def test_odd_texts(spark):
    docs = odd_documents(spark, ["SAME\ttext", "a b"])
    rows = docs.select("doc_id", "text", fingerprint(F.col("text")).alias("print")).collect()
    by_words = {}
    for row in rows:
        own = tuple(sorted(words(row.text)))
        assert by_words.setdefault(own, row.print) == row.print
        assert len(row.print) == (SAMPLES * DIGITS if own else 0)
    assert len(set(by_words.values())) == len(by_words)
    shown = {(r.one, r.other): r.likeness for r in compared(spark, [("", " "), ("", "a"), ("a", None), ("A", "a")])}
    assert shown == {("", " "): 1.0, ("", "a"): 0.0, ("a", None): 0.0, ("A", "a"): 1.0}
    assert docs.limit(0).select(fingerprint(F.col("text"))).count() == 0


def test_null_fingerprints_are_like_none(spark):
    frame = spark.createDataFrame([(None, None), (None, "")], "one string, other string")
    assert [r[0] for r in frame.select(likeness(F.col("one"), F.col("other"))).collect()] == [0.0, 0.0]
