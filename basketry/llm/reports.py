"""Ready-made reports: each applies one operator to a whole table below ``root``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import private_data, secret_scan
from basketry.llm.decontaminate import find_leaks
from basketry.llm.exact_dedup import exact_copies
from basketry.llm.language_model import score_texts
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.packing import pack_documents
from basketry.llm.private_data import find_private_data
from basketry.llm.quality import score_quality
from basketry.llm.secret_scan import scan_versions
from basketry.llm.source_divergence import source_divergence
from basketry.llm.spans import joined_spans, kind_count
from basketry.llm.storage import read_table
from basketry.llm.token_counts import encoded_lengths, length_histogram
from basketry.llm.url_filter import filter_urls
from basketry.session import shared_dir


def exact_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the latest document of the same text, which stays."""
    return exact_copies(read_table(spark, root, "documents"), keep="largest")


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability; four fifths of them, by id, teach the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def private_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private_data(read_table(spark, root, "documents"))
    return _span_report(found, "doc_id", private_data.BASE_KINDS, private_data.KINDS)


def benchmark_leaks_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """The exact histogram of document lengths in tokens, with totals for every limit."""
    return length_histogram(encoded_lengths(read_table(spark, root, "documents")))


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def url_verdicts_report(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to fetch, by host rules and character models."""
    return filter_urls(read_table(spark, root, "pages"))


def packed_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and whether it is accepted."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document.

    The folder of documents has a ledger of its own, so a later call scans only new texts.
    """
    kinds = tuple(rule.kind for rule in secret_scan.RULES)
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:24]
    found = scan_versions(read_table(spark, root, "documents"),
                          f"{shared_dir(spark)}/basketry/llm/secret-ledger/{source}", path_col="doc_id")
    return _span_report(found, "path", kinds[:3], kinds)


def source_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence(read_table(spark, root, "documents"))


def _span_report(found: DataFrame, id_col: str, base: tuple[str, ...],
                 kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id``, a count per base kind, a digest of the base spans, and all spans."""
    spans = F.col("spans")
    return found.select(
        F.col(id_col).alias("doc_id"), *[kind_count(spans, k).alias(f"n_{k}") for k in base],
        F.sha2(joined_spans(spans, base), 256).alias("base_sha256"),
        joined_spans(spans, kinds).alias("spans"))
