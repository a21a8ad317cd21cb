"""Exact copies and near-duplicates against plain comparisons of all pairs."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import drop_exact_copies, exact_copies
from basketry.llm.components import connected_components
from basketry.llm.near_duplicates import (
    Scheme,
    alike_links,
    candidate_links,
    drop_near_duplicates,
    exact_links,
    links_within_buckets,
    near_duplicates,
)
from tests.llm.texts import odd_documents, prose, words


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(spark, keep, best):
    docs = odd_documents(spark, ["a b", "a b", "A b"])
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.text or ""].append(row.doc_id)
    for row in exact_copies(docs, keep=keep).collect():
        own = next(g for g in groups.values() if row.doc_id in g)
        text = next(t for t, g in groups.items() if g is own)
        assert (row.keep_id, row.group_size, row.kept) == (best(own), len(own), row.doc_id == best(own))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies(docs, keep=keep).count() == docs.count()
    left = drop_exact_copies(docs, keep=keep)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(best, groups.values()))


def test_hash_collisions_stay_apart(spark):
    docs = spark.createDataFrame([(i, f"text {i % 20}") for i in range(60)], "doc_id long, text string")
    rows = exact_copies(docs, content_hash=lambda t: F.substring(F.md5(t), 1, 1)).collect()
    assert all(r.keep_id == r.doc_id % 20 and r.group_size == 3 for r in rows)


def all_pairs(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        own = words(text)
        n = min(size, len(own))
        sets[i] = {tuple(own[j:j + n]) for j in range(len(own) - n + 1)} if own else set()
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates(spark, size, percent):
    texts = []
    for family in range(6):
        base = prose(150, family + 1).split()
        texts.append(" ".join(base))
        for edits in range(1, 9):  # each copy differs from the last one, which makes chains
            base[edits * 15 % 150] = f"new{family}{edits}"
            texts.append(" ".join(base))
    texts += ["one", "ONE", "two words", "two  words", "two other"]
    docs = odd_documents(spark, texts)
    want = all_pairs({r.doc_id: r.text for r in docs.collect()}, size, percent)
    got = near_duplicates(docs, size, percent).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    left = drop_near_duplicates(docs, size, percent)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, c) in want.items() if i == c}


def test_large_groups_are_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.near_duplicates.GROUP_DOCUMENTS", 7)
    base = prose(120, 3).split()
    texts = [" ".join([*base[:i], f"edit{i}", *base[i + 1:]]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def test_documents_outside_the_largest_part_meet_all_blocks(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.near_duplicates.GROUP_DOCUMENTS", 9)
    monkeypatch.setattr("basketry.llm.near_duplicates.SHARED_DOCUMENTS", 1)
    base, texts = prose(150, 4).split(), []
    for step in range(60):  # neighbours are alike, the ends are not; the chain breaks twice
        for place in range(8 if step in (20, 45) else 2):
            base[(step * 5 + place * 17) % 150] = f"new{step}x{place}"
        texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = all_pairs(dict(enumerate(texts)), 5, 80)
    assert len({component for _, component in want.values()}) > 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == want


def test_partners_between_strangers_in_a_bucket_are_linked(spark):
    # Made-up signatures: all six share a key, but only 2 and 3 are alike.
    signature = np.random.default_rng(1).integers(0, 1 << 16, (6, 48)).astype(np.uint16)
    signature[3, 5:] = signature[2, 5:]
    sets = spark.createDataFrame([(i, bytearray(row.tobytes()), [7]) for i, row in enumerate(signature)],
                                 "doc_id long, signature binary, keys array<long>")
    groups = connected_components(candidate_links(sets, Scheme(3, 85))).collect()
    assert {(r.node, r.component) for r in groups} == {(2, 2), (3, 2)}


def test_similar_signatures_are_confirmed_on_full_sets():
    # Made-up families whose members are near the threshold: some pairs pass, others don't.
    texts = {}
    for i in range(60):
        base = prose(100, i % 3).split()
        for edit in range(i % 7):
            base[(i * 13 + edit * 17) % 100] = f"new{i}x{edit}"
        texts[i] = " ".join(base)
    label = {i: i for i in texts}
    for a, b in exact_links(np.arange(60), pa.array(texts.values()), Scheme(3, 85)):
        assert label[a] != label[b]  # no link is superfluous
        old, new = sorted((label[a], label[b]), reverse=True)
        label = {i: new if x == old else x for i, x in label.items()}
    want = {i: component for i, (_, component) in all_pairs(texts, 3, 85).items()}
    assert label == want and 3 < len(set(want.values())) < 60


def test_large_buckets_are_searched_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.near_duplicates.BUCKET_DOCUMENTS", 10)
    rows = spark.range(100).select(F.lit(7).cast("long").alias("key"), F.col("id").alias("doc_id"))
    signed = rows.select("doc_id", F.lit(bytearray(96)).alias("signature"))
    links = links_within_buckets(rows, signed, Scheme(3, 85))
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    # Ten parts meet each other, so all documents are there ten times.
    assert int(re.search(r"pmod\(xxhash64\([^)]*\), (\d+)", plan)[1]) == 101
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_signatures_are_compared_in_one_python_step(spark, monkeypatch, capsys):
    def explained(links, signed, scheme):
        alike = alike_links(links, signed, scheme)
        alike.explain()
        return alike

    monkeypatch.setattr("basketry.llm.near_duplicates.alike_links", explained)
    docs = spark.createDataFrame([(i, prose(50, i % 3)) for i in range(9)], "doc_id long, text string")
    assert near_duplicates(docs).filter("kept").count() == 3
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") + plan.count("EvalPython") == 1


def test_some_chunk_has_at_most_one_difference():
    for scheme in (Scheme(3, 85), Scheme(5, 80)):
        assert len(scheme.chunks) * 2 > scheme.distance
        assert sum(map(len, scheme.chunks)) == scheme.hashes


def test_empty_tables(spark):
    none = odd_documents(spark).limit(0)
    for find in (exact_copies, near_duplicates, drop_exact_copies, drop_near_duplicates):
        assert find(none).count() == 0


def test_long_texts_are_measured_in_small_batches(spark, monkeypatch):
    def checked(batches, **_):
        for batch in batches:
            assert batch.nbytes < 5 << 20
            yield batch

    monkeypatch.setattr("basketry.llm.near_duplicates.portions", checked)
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1200).alias("text"))
    assert near_duplicates(docs).filter("component_id = 0").count() == 2000
