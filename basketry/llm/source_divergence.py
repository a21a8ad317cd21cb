"""How far the sources of each language differ in the words they use.

Counts of a language's terms are dealt into blocks. In a block every source has a segment tree
over the term ids: a leaf holds a count, an inner node its two halves. Equal subtrees are one
node, whichever source they belong to and wherever they stand. Two sources are compared by
walking both trees at once; a pair of nodes met many times is followed and priced once. Ids
follow falling frequency, so rare terms, which most sources lack, form large equal subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.words import portions, split_words

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are whole numbers of this part, reached in steps so that no product leaves 64 bits.
STEP, STEPS = 1000, 3
SCALE = STEP**STEPS
# Counts of a block: sources times terms. This bounds the memory of a task.
BLOCK_CELLS = 1 << 18
NO_TERM = -1

# A-Z become small, other ASCII characters but letters become spaces, the rest stays.
LETTERS = np.array([b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                    for b in range(256)], dtype=np.uint8)

COUNT_SCHEMA = "lang string, source string, term string, occurrences long, documents long"


def only_letters(texts: pa.Array) -> pa.Array:
    """``texts``, which has no nulls, with everything between terms turned into spaces."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]),
                                       pa.py_buffer(LETTERS[data]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; one row without a term per group."""
    for batch in portions(batches):
        groups = pa.StructArray.from_arrays(
            [batch.column("lang"), batch.column("source")], ["lang", "source"])
        names, group = np.unique([f"{len(g['lang'])}:{g['lang']}{g['source']}" for g in groups.to_pylist()],
                                 return_inverse=True)
        first = np.full(len(names), -1)
        first[group[::-1]] = np.arange(batch.num_rows)[::-1]
        words = split_words(only_letters(batch.column("text")))
        size = max(len(words.vocabulary), 1)
        document = np.repeat(np.arange(batch.num_rows), words.lengths())
        in_document, times = np.unique(document * size + words.codes, return_counts=True)
        keys, place = np.unique(group[in_document // size] * size + in_document % size, return_inverse=True)
        occurrences = np.bincount(place, weights=times, minlength=len(keys)).astype(np.int64)
        owner = pa.array(np.concatenate([first[keys // size], first]))
        terms = pa.concat_arrays([words.vocabulary.take(pa.array(keys % size)),
                                  pa.nulls(len(names), words.vocabulary.type)])
        none = np.zeros(len(names), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(owner), batch.column("source").take(owner), terms,
             pa.array(np.concatenate([occurrences, none])),
             pa.array(np.concatenate([np.bincount(place, minlength=len(keys)), none]))],
            names=["lang", "source", "term", "occurrences", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term per language and source, and a row with a null
    term for each group, so that groups without terms are known too."""
    own = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (own.mapInArrow(_count_terms, COUNT_SCHEMA).groupBy("lang", "source", "term")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))


def share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / total) in whole numbers; ``total`` includes 2 per kept term."""
    rest, value = count + 2, F.lit(0).cast("long")
    for _ in range(STEPS):
        rest = rest * STEP
        value, rest = value * STEP + F.call_function("div", rest, total), rest % total
    return value + 1


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``share`` for arrays of counts."""
    rest, value = counts + 2, 0
    for _ in range(STEPS):
        rest = rest * STEP
        value, rest = value * STEP + rest // total, rest % total
    return value + 1


class SegmentTrees:
    """The segment trees of several sources over the same terms, with equal subtrees shared.

    ``roots[i]`` is the tree of row ``i`` of ``counts``. ``halves[k]`` holds the two parts of
    each node ``k + 1`` levels above the leaves, and ``leaves`` the leaves' counts.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((counts.shape[0], width), NO_TERM, dtype=np.int64)
        padded[:, :counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.halves: list[np.ndarray] = []
        known = len(self.leaves)
        while nodes.shape[1] > 1:
            pairs, above = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
            self.halves.append(np.stack([pairs // known, pairs % known]))
            nodes, known = above.reshape(len(counts), -1), len(pairs)
        self.roots = nodes[:, 0]

    def distances(self, one: int, others: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """The summed ``difference`` of tree ``one`` and each of ``others``.

        All pairs of nodes of a level are followed together. Equal pairs of the same two trees
        are merged into one with their number.
        """
        pair = np.arange(len(others))
        left, right = np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), dtype=np.int64)
        for halves in reversed(self.halves):
            left, right = halves[:, left].ravel(), halves[:, right].ravel()
            size = int(max(left.max(), right.max())) + 1
            keys, place = np.unique((np.tile(pair, 2) * size + left) * size + right, return_inverse=True)
            merged = np.zeros(len(keys), dtype=np.int64)
            np.add.at(merged, place, np.tile(times, 2))
            times, pair = merged, keys // size // size
            left, right = keys // size % size, keys % size
        real = self.leaves[left] != NO_TERM
        pair, times = pair[real], times[real]
        p = shares(self.leaves[left[real]], totals[one])
        q = shares(self.leaves[right[real]], totals[others][pair])
        summed = np.zeros(len(others), dtype=np.int64)
        np.add.at(summed, pair, times * ((p - q) ** 2 // (p + q)))
        return summed


def _compare_block(table: pa.Table) -> pa.Table:
    """Distances of all sources of one language over the terms of one block."""
    lang = table.column("lang")[0].as_py()
    rows = table.select(["source", "term", "occurrences", "everywhere", "total"]).to_pandas()
    heads = rows[rows["term"].isna()].sort_values("source")
    sources, totals = heads["source"].to_numpy(), heads["total"].to_numpy(dtype=np.int64)
    found = rows[rows["term"].notna()]
    ranked = found.drop_duplicates("term").sort_values(["everywhere", "term"], ascending=[False, True])
    counts = np.zeros((len(sources), max(len(ranked), 1)), dtype=np.int64)
    if len(found):
        place = dict(zip(ranked["term"], range(len(ranked)), strict=True))
        counts[np.searchsorted(sources, found["source"]), found["term"].map(place)] = found["occurrences"]
    else:
        counts[:] = NO_TERM
    trees = SegmentTrees(counts)
    one, other, value = [], [], []
    for i in range(len(sources) - 1):
        later = np.arange(i + 1, len(sources))
        one.append(np.full(len(later), i))
        other.append(later)
        value.append(trees.distances(i, later, totals))
    a, b, v = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (one, other, value))
    names = pa.array(sources, pa.string())
    return pa.table({"lang": pa.array([lang] * (2 * len(a)), pa.string()),
                     "source": names.take(pa.array(np.concatenate([a, b]))),
                     "item": names.take(pa.array(np.concatenate([b, a]))),
                     "value": pa.array(np.concatenate([v, v]))})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: which sources differ.

    Part ``pair`` ranks the other sources of the language by how far their use of terms lies
    from this source's. Part ``term`` names up to ``top_terms`` terms that the source uses more
    than its language does. Terms are runs of letters, A-Z taken as a-z; a language keeps those
    in at least ``least_documents`` of its documents. Everything is counted in whole numbers, so
    results don't depend on the order of rows. A language with a single source has no pairs.

    Null texts, languages and sources count as empty, repeated rows as documents of their own,
    ties are ranked by name, other columns are ignored, and no documents give no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.filter("term is not null")
    kept = (terms.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("everywhere"))
            .filter(F.col("documents") >= least_documents).drop("documents"))
    known = stored(terms.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    langs = (known.groupBy("lang", "term").agg(F.first("everywhere").alias("everywhere"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("everywhere").alias("lang_total")))
    used = known.groupBy("lang", "source").agg(F.sum("occurrences").alias("used"))
    zero = F.lit(0).cast("long")
    groups = stored(
        counts.filter("term is null").select("lang", "source")
        .join(used, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", F.coalesce("terms", zero).alias("terms"),
                (F.coalesce("used", zero) + 2 * F.coalesce("terms", zero)).alias("total"),
                (F.coalesce("lang_total", zero) + 2 * F.coalesce("terms", zero)).alias("lang_total")),
        "term-groups")

    p, q = share(F.col("occurrences"), F.col("total")), share(F.col("everywhere"), F.col("lang_total"))
    marking = (known.join(groups, ["lang", "source"])
               .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
               .filter("p > q").select("lang", "source", "item", difference(F.col("p"), F.col("q")).alias("value")))

    # A language has as many blocks as its counts need, one at least.
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) * F.first("terms") / BLOCK_CELLS).alias("blocks"))
    sizes = sizes.select("lang", F.greatest("blocks", F.lit(1)).cast("int").alias("blocks"))
    cells = (known.join(sizes, "lang")
             .select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term",
                     "occurrences", "everywhere", F.lit(None).cast("long").alias("total")))
    heads = (groups.join(sizes, "lang")
             .select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                     F.lit(None).cast("string").alias("term"), zero.alias("occurrences"),
                     zero.alias("everywhere"), "total"))
    pairs = (cells.unionByName(heads).groupBy("lang", "block")
             .applyInArrow(_compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))
              for part, rows in (("pair", pairs), ("term", marking))]
    # Spark keeps only the first rows of each group before it shuffles them.
    ranked[1] = ranked[1].filter(F.col("rank") <= top_terms)
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")


# The same result for DuckDB over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
           FROM documents),
words AS (SELECT doc, lang, source,
                 unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS c FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
own AS (SELECT lang, source, term, count(*) AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
size AS (SELECT lang, count(*) AS v, sum(c) AS n FROM kept GROUP BY ALL),
grp AS (SELECT g.lang, g.source, coalesce(sum(own.c), 0) AS n
        FROM (SELECT DISTINCT lang, source FROM d) g LEFT JOIN own USING (lang, source) GROUP BY ALL),
p AS (SELECT grp.lang, grp.source, kept.term, coalesce(own.c, 0) AS c,
             1 + (1000000000::HUGEINT * (coalesce(own.c, 0) + 2)) // (grp.n + 2 * size.v)::HUGEINT AS p,
             1 + (1000000000::HUGEINT * (kept.c + 2)) // (size.n + 2 * size.v)::HUGEINT AS q
      FROM grp JOIN size USING (lang) JOIN kept USING (lang)
      LEFT JOIN own ON own.lang = grp.lang AND own.source = grp.source AND own.term = kept.term),
pair AS (SELECT a.lang, a.source, b.source AS item, coalesce(s.value, 0) AS value
         FROM grp a JOIN grp b ON a.lang = b.lang AND a.source <> b.source
         LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
                    FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) s
         ON s.lang = a.lang AND s.source = a.source AND s.item = b.source),
ranked AS (
  SELECT lang, source, 'pair' AS part, item, value,
         row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM pair
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q),
         row_number() OVER (PARTITION BY lang, source ORDER BY (p - q) * (p - q) // (p + q) DESC, term)
  FROM p WHERE c > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
"""
