"""Structured Streaming jobs over the click stream.

The stream is read in arrival order from a folder of Parquet files. Every sink is
restart-safe: the query's progress lives in its checkpoint folder, and each sink writes
either through Spark's file sink (which commits files with the batch) or into a new
folder per micro-batch attempt, which the readers collapse when a batch is replayed
after a failure, so a stop and restart neither loses nor repeats rows. No sink deletes
or overwrites anything.

Redelivered events (same event_id, later received_at) are removed with a streaming
aggregation keyed by event_id that keeps the earliest delivery (``min_by`` on
received_at). Its state store makes the choice exact across micro-batches and within
one, whatever order Spark reads the rows of a batch in. In update mode the aggregation
re-emits an event's earliest delivery when a redelivery arrives; the deduplicated table
takes the earliest emitted row per id, so those re-emissions collapse again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry import schema as S
from basketry.operators.funnel import event_counts
from basketry.session import ROCKSDB_STATE_STORE
from basketry.sources.tables import conform

EVENT_COLUMNS = [f.name for f in S.EVENTS.fields]


def event_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the Parquet event files in ``folder`` matching ``pattern``,
    conformed to the declared event schema. Files are taken oldest first."""
    reader = (spark.readStream.schema(S.EVENTS).option("pathGlobFilter", pattern)
              .option("latestFirst", False))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return conform(reader.parquet(folder), S.EVENTS, "events")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query (its checkpoint keeps the
    progress, so starting it again resumes where it stopped)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def append_events(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append every arriving event, redeliveries included, to the Parquet table ``table``.
    The file sink commits each batch's files in its log, so readers of ``table`` see
    each row exactly once even after a restart."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", table).start())


def _write_batch(table: str):
    """Write each micro-batch to a new folder ``batch=<id>/attempt=<uuid>`` below ``table``.
    Nothing is overwritten: a batch replayed after a restart adds a second attempt with
    the same rows, which the readers collapse."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{table}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def running_type_counts(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep funnel event counts (views, wishlists, carts, purchases) up to date in
    ``table``: one row per micro-batch, the counts so far; read the current counts with
    :func:`read_running_counts`."""
    return (event_counts(stream).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint).foreachBatch(_write_batch(table)).start())


def read_running_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current counts written by :func:`running_type_counts`: the row of the latest
    micro-batch (attempts of one batch hold equal rows)."""
    rows = spark.read.parquet(table)
    latest = rows.agg(F.max("batch").alias("batch"))
    return rows.join(latest, "batch").drop("batch", "attempt").dropDuplicates()


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB (on local disk, snapshotted to the
    checkpoint) rather than in executor memory. The session's own setting comes back after.
    A restarted query keeps the store its checkpoint was made with."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def first_deliveries(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Track the earliest delivery of every event id, writing each micro-batch's changed
    ids below ``table`` (one folder per batch id).

    The state holds one row per event id ever seen, so it is kept in RocksDB whatever
    the session's default store is.
    """
    earliest = (stream.groupBy("event_id")
                .agg(F.min_by(F.struct(*EVENT_COLUMNS), "received_at").alias("e"))
                .select("e.*"))
    with disk_state(stream.sparkSession):
        return (earliest.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint).foreachBatch(_write_batch(table)).start())


def deduplicated_events(spark: SparkSession, table: str,
                        columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """The deduplicated events: one row per event id, its earliest delivery, from the
    table written by :func:`first_deliveries`.

    Name the ``columns`` that are needed: Spark moves all those of a delivery together and
    can't leave out unused ones by itself."""
    rows = spark.read.schema(S.EVENTS).parquet(table)
    return (rows.groupBy("event_id")
            .agg(F.min_by(F.struct(*columns), "received_at").alias("e"))
            .select("e.*"))


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """The table written by :func:`append_events`, as committed."""
    return spark.read.schema(S.EVENTS).parquet(table)
