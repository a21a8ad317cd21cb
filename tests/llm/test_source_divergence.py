"""The comparison of sources against SQL over the same rows."""

import duckdb
import numpy as np
import pytest

from basketry.llm.source_divergence import (
    NO_TERM, SCALE, SOURCE_DIVERGENCE_SQL, SegmentTrees, shares, source_divergence)
from tests.llm.texts import odd_documents, prose


def expected(docs):
    documents = docs.select("doc_id", "text", "lang", "source").toArrow()
    return sorted(duckdb.connect().register("documents", documents).sql(SOURCE_DIVERGENCE_SQL).fetchall())


def check(docs):
    got = sorted(tuple(r) for r in source_divergence(docs).collect())
    assert got == expected(docs)
    return got


def test_equals_sql(spark):
    texts = [prose(5 + i % 40, i % 50) + (" Ärger-x" if i % 3 else " THE_the\x7fÉté") for i in range(120)]
    rows = [(i, t, ["en", "de", None, "xx"][i % 7 % 4], f"s{i % 5}" if i % 11 else None) for i, t in enumerate(texts)]
    rows += [(900, "a rare one", "lone", "s0"), (901, None, "lone", "s1"), (902, "", "single", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = check(docs)
    assert {r[2] for r in found} == {"pair", "term"}
    assert ("lone", "s0", "pair", "s1", 0, 1) in found
    assert not [r for r in found if r[0] == "single"]


def test_odd_rows(spark):
    docs = odd_documents(spark, ["same text"] * 12)
    assert check(docs)
    assert check(docs.limit(0)) == []
    assert source_divergence(docs).schema == source_divergence(docs.limit(0)).schema


@pytest.mark.parametrize("terms", [1, 2, 5, 64])
def test_trees_equal_sums_over_all_terms(terms):
    rnd = np.random.default_rng(terms)
    counts = rnd.integers(0, 4, (6, terms)) * (rnd.random((6, terms)) < 0.4)
    totals = counts.sum(axis=1) + 2 * terms
    trees = SegmentTrees(counts)
    p = np.stack([shares(c, t) for c, t in zip(counts, totals, strict=True)])
    for i in range(5):
        later = np.arange(i + 1, 6)
        want = ((p[i] - p[later]) ** 2 // (p[i] + p[later])).sum(axis=1)
        assert trees.distances(i, later, totals).tolist() == want.tolist()


def test_equal_subtrees_are_one_node():
    trees = SegmentTrees(np.array([[1, 2, 1, 2], [1, 2, 0, 0], [1, 2, 1, 2]]))
    assert trees.roots[0] == trees.roots[2] != trees.roots[1]
    assert trees.halves[0].shape == (2, 2)
    empty = SegmentTrees(np.full((2, 1), NO_TERM))
    assert empty.distances(0, np.array([1]), np.array([0, 0])).tolist() == [0]


def test_shares_of_huge_counts():
    count, total = 10**14 + 7, 3 * 10**14 + 1
    assert shares(np.array([count]), total)[0] == 1 + SCALE * (count + 2) // total
