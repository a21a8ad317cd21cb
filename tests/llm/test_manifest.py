"""The hash tree against one built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from basketry.llm.manifest import COLUMNS, beside, manifest
from tests.llm.texts import odd_documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, **changes):
    values = [changes.get(c, row[c]) for c in COLUMNS]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The last digest, and for each node the digests before and after it at every level."""
    around, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            low = at - at % 2
            around[i].append((nodes[low:at], nodes[at + 1:low + 2]))
            place[i] = at // 2
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], around


def expected(rows, changed):
    groups = {}
    for row in rows:
        groups.setdefault(row.lang, []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf(r) for r in sorted(groups[g], key=lambda r: (r.doc_id, leaf(r)))]) for g in names]
    root, tops = climb([t[0] for t in trees])
    found = []
    for name, (subroot, around), top in zip(names, trees, tops, strict=True):
        for row, own in zip(sorted(groups[name], key=lambda r: (r.doc_id, leaf(r))), around, strict=True):
            path = own + top
            folded = leaf(row, n_chars=row.n_chars + 1) if changed(row) else leaf(row)
            for before, after in path:
                folded = digest("".join([*before, folded, *after]))
            found.append((row.doc_id, leaf(row), subroot, root, "".join("".join(b + a) for b, a in path),
                          folded, folded == root))
    return sorted(found)


def check(docs, changed, condition, levels):
    received = docs.withColumn("later", F.when(condition, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    rows = manifest(received, received={"n_chars": "later"}, block_levels=levels)
    got = sorted(tuple(r) for r in rows.withColumn("proof", beside(F.col("proof"))).collect())
    assert got == expected(docs.collect(), changed)
    return got


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_equals_plain_tree(spark, levels):
    rows = [(i * 7 % 101, f"text {i}", ["en", "de", None, "é", "lone"][4 if i == 50 else i % 13 % 4], "s", i)
            for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = check(docs, lambda r: r.doc_id % 3 == 0, F.col("doc_id") % 3 == 0, levels)
    assert sum(not r[-1] for r in got) == 34


def test_odd_rows(spark):
    docs = odd_documents(spark, ["a", "b"])
    got = check(docs, lambda r: r.doc_id == 1, F.col("doc_id") == 1, 12)
    assert [r[0] for r in got if not r[-1]] == [1]
    one = docs.filter("doc_id = 0")
    assert check(one, lambda r: False, F.lit(False), 12)[0][1:4] == (leaf(one.first()),) * 3
    assert manifest(docs.limit(0)).collect() == []


def test_any_column_may_change(spark):
    docs = odd_documents(spark, ["a", "b"]).withColumn("read", F.when(F.col("doc_id") > 0, F.col("text")))
    wrong = {r.doc_id for r in manifest(docs, received={"text": "read"}).filter("not verified").collect()}
    assert wrong == {0}
