"""Near-duplicate detection with MinHash signatures and a multi-index Hamming join.

A document's signature has one small number per hash function; the share of places in which
two signatures differ estimates how much the documents' word shingles differ. To find all
pairs that differ in at most ``distance`` places, signatures are split into so many chunks
that one of them has at most one difference in any such pair (pigeonhole). Each chunk is
indexed once for every place that may differ, with that place left out. Candidates are then
confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.storage import id_and_text, small_batches, stored
from basketry.llm.words import packed, portions, split_words

HASHES = 48
# Chance that a pair right at the threshold has a greater signature distance than allowed.
MISSED = 1e-4
GROUP_DOCUMENTS = 2048
# About so many documents of a group meet all of its blocks.
SHARED_DOCUMENTS = 32
# Buckets are searched in parts of so many documents, and about as many rows at a time.
BUCKET_DOCUMENTS = 4096
# Shingles take some twenty times the room of their text while they are hashed.
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Scheme:
    """Shingle length, least similarity in percent, and what follows for signatures."""

    words: int = 5
    percent: int = 80
    hashes: int = HASHES

    @property
    def distance(self) -> int:
        """Places that may differ: a pair at the threshold exceeds it with chance ``MISSED``."""
        differ, above = 1 - self.percent / 100, 1.0
        for places in range(self.hashes + 1):
            above -= math.comb(self.hashes, places) * differ**places * (1 - differ)**(self.hashes - places)
            if above <= MISSED:
                return places
        return self.hashes

    @property
    def alike(self) -> int:
        """Places that must agree for a link between candidates: half of what the threshold asks for."""
        return (self.hashes - self.distance) // 2 + 1

    @property
    def close(self) -> int:
        """If two documents agree in so many places, each partner of one is alike the other."""
        return self.alike + self.distance

    @property
    def chunks(self) -> list[np.ndarray]:
        """With one more than half as many chunks as differences, one has at most one."""
        return np.array_split(np.arange(self.hashes), self.distance // 2 + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift; the constants are odd and random)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, and where each text's begin.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    words = split_words(texts)
    if not len(words.codes):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    hashes = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False), categorize=False)
    tokens = np.concatenate([hashes[words.codes], np.zeros(size, np.uint64)])
    lengths = words.lengths()
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    left = np.repeat(lengths, counts)  # words past the end of a short text don't count
    value = np.zeros(bounds[-1], np.uint64)
    for i in range(size):
        value = mixed(value + np.where(i < left, tokens[at + i], np.uint64(0)) + np.uint64(i))
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        value[start:end].sort()
    fresh = np.ones(len(value), dtype=bool)
    fresh[1:] = value[1:] != value[:-1]
    fresh[bounds[:-1][counts > 0]] = True
    return value[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def signatures(values: np.ndarray, bounds: np.ndarray, hashes: int) -> np.ndarray:
    """One 16-bit MinHash per hash function for each text; texts without shingles get zeros."""
    out = np.zeros((len(bounds) - 1, hashes), np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for i, factor in enumerate(mixed(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)):
            least = np.minimum.reduceat(values * factor, bounds[full])
            out[full, i] = mixed(least) >> np.uint64(48)
    return out


def chunk_keys(signature: np.ndarray, scheme: Scheme) -> np.ndarray:
    """A 64-bit key for each chunk and each of its places, with that place left out."""
    keys, value = [], signature.astype(np.uint64)
    for chunk in scheme.chunks:
        for out in chunk:
            key = np.full(len(value), out + 1, np.uint64)
            for place in chunk[chunk != out]:
                key = mixed(key + value[:, place])
            keys.append(key)
    return np.stack(keys, axis=1).astype(np.int64)


def describe(docs: DataFrame, scheme: Scheme) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the set), ``signature`` and ``keys``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most_bytes=BATCH_BYTES):
            values, bounds = shingle_sets(batch.column("text"), scheme.words)
            signature = signatures(values, bounds, scheme.hashes)
            sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(
                np.stack([mixed(values), mixed(~values)], axis=1), axis=0, dtype=np.uint64)])
            content = sums[bounds[1:]] - sums[bounds[:-1]]
            n = batch.num_rows
            keys = chunk_keys(signature, scheme)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)),
                 packed(content.ravel(), np.arange(n + 1) * 2),
                 packed(signature.ravel(), np.arange(n + 1) * scheme.hashes),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * keys.shape[1], pa.int32()),
                                          pa.array(keys.ravel()))],
                names=["doc_id", "n_shingles", "content", "signature", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(measure, f"doc_id {kind}, n_shingles long, content binary, "
                                    "signature binary, keys array<long>")


def bucket_links(signature: np.ndarray, scheme: Scheme) -> list[tuple[int, int]]:
    """Links that connect all documents of a bucket whose signatures are within the distance.

    One document after the other is compared with those left. Documents close to it leave with
    it, as their partners are alike it and get a link; so copies take one comparison each.
    """
    left, label, links = np.arange(len(signature)), np.arange(len(signature)), []
    while len(left) > 1:
        hub, left = left[0], left[1:]
        same = (signature[left] == signature[hub]).sum(axis=1)
        close = same >= scheme.close
        near = left[same >= (scheme.alike if close.any() else scheme.hashes - scheme.distance)]
        near = near[label[near] != label[hub]]
        links += [(int(hub), int(other)) for other in near]
        label[np.isin(label, label[near])] = label[hub]
        left = left[~close]
    return links


def links_within_buckets(rows: DataFrame, signed: DataFrame, scheme: Scheme) -> DataFrame:
    """Links (a, b) among the documents of each bucket: ``key`` and ``doc_id``.

    Large buckets are cut into parts, and every two parts meet.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = stored(rows, "open-buckets")
    parts = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select("key", "n", F.ceil(F.col("n") / BUCKET_DOCUMENTS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    meetings = rows.join(parts, "key").withColumn("own", own).select(
        "key", "doc_id", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))).alias("cell"))
    # Each document of a bucket is there once for every part it meets.
    meeting = parts.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    tasks = meeting // BUCKET_DOCUMENTS + 1

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in ("key", "i", "j", "doc_id")]).combine_chunks()
        cell = np.stack([group[name].to_numpy() for name in ("key", "i", "j")])
        signature = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint16).reshape(-1, scheme.hashes)
        starts = np.flatnonzero(np.append(True, (cell[:, 1:] != cell[:, :-1]).any(axis=0)))
        found = [(start + a, start + b) for start, end in zip(starts, [*starts[1:], len(signature)], strict=True)
                 for a, b in bucket_links(signature[start:end], scheme)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": group["doc_id"].take(pa.array(a)), "b": group["doc_id"].take(pa.array(b))})

    return (meetings.join(signed, "doc_id").select("key", "cell.*", "doc_id", "signature")
            .groupBy(F.pmod(F.xxhash64("key", "i", "j"), F.lit(tasks)))
            .applyInArrow(link, f"a {kind}, b {kind}"))


def alike_links(links: DataFrame, signed: DataFrame, scheme: Scheme) -> DataFrame:
    """The links (``doc_id``, ``hub``) that look alike, with the number of places that agree in ``same``.

    Signatures are compared and links left out in one step. A filter on a function's result has
    Spark call the function twice, and each call takes a Python process of its own in every task.
    """
    kind = signed.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint16)
                           .reshape(-1, scheme.hashes) for name in ("left", "right"))
            same = (left == right).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("hub"), pa.array(same.astype(np.int32))],
                names=["doc_id", "hub", "same"]).filter(pa.array(same >= scheme.alike))

    return (links.join(signed.toDF("doc_id", "left"), "doc_id").join(signed.toDF("hub", "right"), "hub")
            .select("doc_id", "hub", "left", "right").mapInArrow(compare, f"doc_id {kind}, hub {kind}, same int"))


def candidate_links(sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Links (a, b) that hold together all documents which share a key and look alike.

    In each bucket every document is linked with the smallest and the largest id first, so a
    bucket gives two rows per document, not one per pair. A link stays if the signatures
    agree in at least half as many places as the threshold asks for. Each document then keeps
    the link to the smallest of its partners and hands the others over to that one: all stay
    connected, and documents with the same partners share those links.

    Documents that are close to neither end of their bucket may have partners there which
    aren't linked with an end, so these documents are compared with each other.
    """
    keys = sets.select("doc_id", F.explode("keys").alias("key"))
    ends = (keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                    F.count(F.lit(1)).alias("n"))
            .filter("low < high"))
    links = (keys.join(ends, "key")
             .select("doc_id", F.explode(F.array("low", "high")).alias("hub"))
             .filter("doc_id != hub").distinct())
    signed = sets.select("doc_id", "signature")

    alike = stored(alike_links(links, signed, scheme), "alike")
    # A document has two partners for each of its keys at most, so these lists stay short.
    partners = alike.groupBy("doc_id").agg(F.array_sort(F.collect_set("hub")).alias("hubs"))
    first = F.col("hubs")[0]
    to_ends = partners.select(first.alias("a"), F.explode(F.concat(
        F.array("doc_id"), F.slice("hubs", 2, F.size("hubs")))).alias("b"))

    # With up to three documents, every pair of a bucket has one of its ends.
    close = alike.filter(F.col("same") >= scheme.close).groupBy("doc_id").agg(F.collect_set("hub").alias("close"))
    left = (keys.join(ends.filter("n > 3"), "key").filter("doc_id != low and doc_id != high")
            .join(close, "doc_id", "left")
            .filter(~F.coalesce(F.arrays_overlap("close", F.array("low", "high")), F.lit(False)))
            .select("key", "doc_id"))
    return to_ends.unionByName(links_within_buckets(left, signed, scheme)).distinct()


def exact_links(ids: np.ndarray, texts: pa.Array, scheme: Scheme) -> list[tuple]:
    """Confirmed links that connect a group of documents just as all its confirmed pairs would.

    Each document is compared, on full sets, with all earlier ones within the signature
    distance, except those it is connected with already.
    """
    values, bounds = shingle_sets(texts, scheme.words)
    signature = signatures(values, bounds, scheme.hashes)
    _, values = np.unique(values, return_inverse=True)
    sizes, own = np.diff(bounds), np.zeros(values.max(initial=0) + 1, dtype=bool)
    label, links = np.arange(len(ids)), []
    for i in range(1, len(ids)):
        near = np.flatnonzero((signature[:i] == signature[i]).sum(axis=1)
                              >= scheme.hashes - scheme.distance)
        own[values[bounds[i]:bounds[i + 1]]] = True
        near = near[label[near] != label[i]]
        while len(near):
            j, near = near[0], near[1:]
            common = np.count_nonzero(own[values[bounds[j]:bounds[j + 1]]])
            if 100 * common >= scheme.percent * (sizes[i] + sizes[j] - common):
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
                near = near[label[near] != label[i]]
        own[values[bounds[i]:bounds[i + 1]]] = False
    return links


def links_in_meetings(texts: DataFrame, meetings: DataFrame, scheme: Scheme) -> DataFrame:
    """Links (a, b) found among the documents of each meeting: ``component``, ``part``, ``block``.

    Who meets whom is stored first: Spark then knows the table's size and moves only the
    candidates' texts while that table is small enough to send to all executors.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id").combine_chunks()
        ids = group["doc_id"].to_numpy()
        found = exact_links(ids, group["text"].combine_chunks(), scheme)
        return pa.table({"a": pa.array([a for a, _ in found], group.schema.field("doc_id").type),
                         "b": pa.array([b for _, b in found], group.schema.field("doc_id").type)})

    return (texts.join(stored(meetings, "meetings"), "doc_id").groupBy("component", "part", "block")
            .applyInArrow(link, f"a {kind}, b {kind}"))


def confirmed_links(texts: DataFrame, groups: DataFrame, scheme: Scheme) -> DataFrame:
    """Confirm the links within each group (``node``, ``component``) of candidates.

    Groups are dealt into blocks of about ``GROUP_DOCUMENTS``. Each block meets alone at first,
    with some documents that all blocks of its group share, which connects most of a large
    group of copies in linear time. Documents left outside the largest connected part of their
    group then meet every block of it, so no pair of unconnected documents is left out.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / GROUP_DOCUMENTS).cast("int")
    dealt = stored(groups.join(sizes, "component").withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "blocks")
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    shared = F.pmod(F.xxhash64("node", F.lit("shared")), F.col("n")) < SHARED_DOCUMENTS
    first = stored(links_in_meetings(texts, dealt.select(
        F.col("node").alias("doc_id"), "component", F.lit(0).alias("part"),
        F.explode(F.when(shared, every_block).otherwise(F.array("own"))).alias("block")), scheme), "links")
    large = dealt.filter("blocks > 1")
    if large.isEmpty():
        return first

    connected = connected_components(first.join(large.select(F.col("node").alias("a")), "a", "left_semi"))
    labelled = (large.join(connected.toDF("node", "label"), "node", "left")
                .withColumn("label", F.coalesce("label", "node")))
    outside = (labelled.groupBy("component", "label").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("component").agg(F.max_by("label", F.struct("size", "label")).alias("main"),
                                         (F.sum("size") - F.max("size")).alias("left"))
               .filter("left > 0")
               .select("component", "main", F.ceil(F.col("left") / GROUP_DOCUMENTS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.col("parts")).cast("int")
    as_member = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                            lambda p: F.struct(p.alias("part"), F.col("own").alias("block")))
    as_outsider = F.transform(F.when(F.col("label") != F.col("main"), every_block).otherwise(
        F.array().cast("array<int>")), lambda b: F.struct(part.alias("part"), b.alias("block")))
    rest = labelled.join(outside, "component").select(
        F.col("node").alias("doc_id"), "component",
        F.explode(F.array_union(as_member, as_outsider)).alias("at")).select("doc_id", "component", "at.*")
    return first.unionByName(links_in_meetings(texts, rest, scheme))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it is linked with,
    directly or over others) and ``kept`` (whether it is that document) for every row.
    Documents with equal sets are handled as one. Texts without words, null ones included,
    are linked with nothing. Repeated rows are each returned; ids must not be null. Other
    columns are dropped.
    """
    scheme = Scheme(words, percent)
    texts = id_and_text(docs, id_col, text_col)
    with small_batches(docs.sparkSession):
        described = stored(describe(texts, scheme), "signatures")
    sets = stored(described.filter("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("signature", "doc_id").alias("signature"),
        F.min_by("keys", "doc_id").alias("keys")), "shingle-sets")
    groups = connected_components(candidate_links(sets, scheme))
    linked = connected_components(confirmed_links(texts, groups, scheme))
    classes = (sets.select("content", "doc_id")
               .join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("content", F.coalesce("component", "doc_id").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "content")
            .join(classes, "content", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns kept, with the document of the smallest id from each group.

    Rows that repeat that document's id stay with it.
    """
    kept = near_duplicates(docs, words, percent, id_col, text_col).filter("kept")
    return docs.join(kept.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_semi").select(
        *docs.columns)
