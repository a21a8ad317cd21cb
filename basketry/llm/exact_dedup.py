"""Exact deduplication: equal texts meet under a 128-bit content hash and are compared in full."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import id_and_text, stored


def md5_hash(text: Column) -> Column:
    """The 128-bit content hash that groups texts."""
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest",
                 content_hash: Callable[[Column], Column] = md5_hash) -> DataFrame:
    """Label every document with the document that stays for its text.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the ``keep`` - "smallest"
    or "largest" - id among equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are grouped by (hash, text), so the aggregation itself compares whole texts and a
    hash collision ends up as two groups. Copies collapse inside each task before the
    shuffle, which keeps a text that makes up a third of the table cheap.

    A null text equals an empty one. A row repeated with its id counts as a copy, and as
    both rows carry the id that stays, both are marked kept. A null id stays only where no
    copy has an id.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = id_and_text(docs, id_col, text_col).select(
        "doc_id", "text", content_hash(F.col("text")).alias("hash"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    repeated = stored(
        texts.groupBy("hash", "text")
        .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select("hash", digest, "keep_id", "group_size"), "exact-copies")
    # The digest tells apart texts that share a hash; texts without a copy need no match.
    return (texts.select("doc_id", "hash", digest)
            .join(repeated, ["hash", "digest"], "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.lower(F.hex("digest")).alias("text_sha256"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept.

    Null and empty texts are one text. Of rows that share text and id, any one stays.
    """
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    text = F.coalesce(docs[text_col], F.lit(""))
    row = F.struct(*[docs[c] for c in docs.columns if c != text_col],
                   docs[text_col].isNull().alias("__no_text"))
    # Rows without an id come last in either order.
    known = docs[id_col].isNull() if keep == "smallest" else docs[id_col].isNotNull()
    kept = (docs.select(md5_hash(text).alias("hash"), text.alias("text"),
                        F.struct(known, docs[id_col]).alias("rank"), row.alias("row"))
            .groupBy("hash", "text").agg(pick("row", "rank").alias("row")))
    return kept.select(*[
        F.when(~F.col("row.__no_text"), F.col("text")).alias(c) if c == text_col
        else F.col("row").getField(c).alias(c) for c in docs.columns])
