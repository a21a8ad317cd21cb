"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.decontaminate import drop_leaks
from basketry.llm.exact_dedup import drop_exact_copies
from basketry.llm.near_duplicates import drop_near_duplicates
from basketry.llm.packing import pack_documents
from basketry.llm.quality import drop_low_quality
from basketry.llm.storage import read_table, stored


# Rows handed to Python at once. Whole texts are long rows, and Spark's usual 10,000 of them fill
# large buffers in the JVM and in Python.
TEXTS_AT_ONCE = 1000


def short_batches(spark: SparkSession) -> None:
    """From now on, pass texts to Python in batches that suit long rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    A null text counts as empty, other nulls as missing values; repeated rows stay or go together.
    Without labels of both kinds, and without documents, everything stays.
    """
    short_batches(spark)
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text.

    A null text equals an empty one. Of equal texts and of repeated rows the smallest doc_id stays.
    """
    return drop_exact_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id and its repeated rows.

    Documents without words, null texts too, are like none and stay.
    """
    short_batches(spark)
    return drop_near_duplicates(docs)


def leak_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain benchmark items.

    Null and empty texts contain none, and empty items are in none. Repeated rows stay or go together.
    """
    short_batches(spark)
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with the token ids of the remaining documents.

    A null text is an empty one and takes one token; repeated rows are each packed.
    """
    short_batches(spark)
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", quality_stage),
    ("exact dedup", exact_stage),
    ("near-duplicates", near_stage),
    ("benchmark decontamination", leak_stage),
    ("best-fit packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each starts from a stored table.

    Returns the packed sequences, one row per piece of a document with its ids and its place; no
    documents give no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
