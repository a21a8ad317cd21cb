"""Streaming reports, one function per report taking (spark, root).

Each replays the click stream ``web_events.parquet`` found in ``root``, a file or a folder of
them, through a Structured Streaming query, runs it until it has caught up, and returns the
final result. A report's checkpoint and output lie in a folder that is fixed for the report and
its source, so a call after a stop goes on where the stopped one was, and one after new files
have arrived reads only these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import clickstream as K
from basketry.operators.campaigns import abandoned_carts
from basketry.session import shared_dir
from basketry.sources.versions import compare_source, files_of
from basketry.streaming import clickstream as ST

EVENTS_FILE = "web_events.parquet"


def _stream(spark: SparkSession, root: str) -> DataFrame:
    table = f"{root.rstrip('/')}/{EVENTS_FILE}"
    # Spark streams from folders. A single file is found by its name in the folder around it.
    if files_of(spark, table).where(F.col("path").endswith(f"/{EVENTS_FILE}")).isEmpty():
        return ST.event_stream(spark, table)
    return ST.event_stream(spark, root, pattern=EVENTS_FILE)


def job_dir(spark: SparkSession, root: str, job: str) -> str:
    """The folder of a report over the events in ``root``.

    It stays the same while files are only added. A stream can't take back what it has read, so
    it begins anew in another folder once a file that it has read is changed or gone.
    """
    table = f"{root.rstrip('/')}/{EVENTS_FILE}"
    base = f"{shared_dir(spark)}/basketry/{job}/{hashlib.sha256(table.encode()).hexdigest()[:24]}"
    source = compare_source(spark, f"{base}/files", table)
    source.note()
    return f"{base}/run{source.version}"


def stream_ingest_events(spark, root):
    work = job_dir(spark, root, "stream_ingest_events")
    ST.run_until_caught_up(ST.append_events(_stream(spark, root), f"{work}/events",
                                            f"{work}/checkpoint"))
    return ST.read_appended(spark, f"{work}/events")


def stream_event_type_counts(spark, root):
    work = job_dir(spark, root, "stream_event_type_counts")
    ST.run_until_caught_up(ST.running_type_counts(_stream(spark, root), f"{work}/counts",
                                                  f"{work}/checkpoint"))
    return ST.read_running_counts(spark, f"{work}/counts")


def _deduplicated(spark: SparkSession, root: str, job: str,
                  columns: Sequence[str] = ST.EVENT_COLUMNS) -> DataFrame:
    work = job_dir(spark, root, job)
    ST.run_until_caught_up(ST.first_deliveries(_stream(spark, root), f"{work}/first",
                                               f"{work}/checkpoint"))
    return ST.deduplicated_events(spark, f"{work}/first", columns)


def stream_event_dedup(spark, root):
    return _deduplicated(spark, root, "stream_event_dedup")


def stream_daily_active_users(spark, root):
    return K.daily_active_users(_deduplicated(spark, root, "stream_daily_active_users"))


def stream_hourly_event_counts(spark, root):
    return K.hourly_event_counts(_deduplicated(spark, root, "stream_hourly_event_counts"))


def stream_daily_product_views(spark, root):
    return K.daily_product_views(_deduplicated(spark, root, "stream_daily_product_views"))


def stream_user_sessions(spark, root):
    return K.user_sessions(_deduplicated(spark, root, "stream_user_sessions",
                                         ["user_id", "event_type", "event_timestamp"]))


def stream_rolling_product_views(spark, root):
    return K.rolling_product_views(_deduplicated(spark, root, "stream_rolling_product_views"))


def stream_abandoned_carts(spark, root):
    return abandoned_carts(_deduplicated(spark, root, "stream_abandoned_carts"))
