"""Token counts: one exact histogram of document lengths answers every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import id_and_text
from basketry.llm.token_ids import default_tokenizer, text_lengths, word_encoder
from basketry.llm.words import portions


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``length`` in tokens for every row; a null or empty text has none."""
    path = tokenizer or default_tokenizer()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            lengths = text_lengths(batch.column("text"), word_encoder(path))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths)],
                                             names=["doc_id", "length"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with suffix sums over all longer documents.

    Columns: ``length``; ``documents`` of that length; ``longer_documents``; ``tokens`` of
    all documents up to that length; ``truncated_tokens``, the tokens that remain when every
    document is cut to ``length``; ``share``, the part of documents no longer than that.
    An empty table gives no rows. The table has as many rows as there are different lengths,
    however many documents there are.
    """
    counts = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(above), F.lit(0))
    tokens = F.sum(F.col("length") * F.col("documents")).over(upto)
    shorter = F.sum("documents").over(upto)
    return counts.select(
        "length", "documents", longer.alias("longer_documents"), tokens.alias("tokens"),
        (tokens + F.col("length") * longer).alias("truncated_tokens"),
        (shorter / (shorter + longer)).alias("share"))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, for any limit."""
    cut = histogram.agg(F.sum(F.least("length", F.lit(limit)) * F.col("documents"))).first()[0]
    return int(cut or 0)


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    return histogram.filter(F.col("share") >= share).agg(F.min("length")).first()[0]
