"""Streaming jobs: restart part way through, and compare with the whole-table answer."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry import schema as S
from basketry.operators import clickstream as K
from basketry.operators.funnel import event_counts
from basketry.sources.tables import read_one
from basketry.plans import streams
from basketry.streaming import clickstream as ST


def _split_in_arrival_order(spark, root, parts=4):
    """Copy the events into `parts` files in received_at order, the way they arrive."""
    events = read_one(spark, root, "events")
    folder = tempfile.mkdtemp(prefix="events-arrival-")
    ordered = events.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("received_at", "event_id")))
    for p in range(1, parts + 1):
        (ordered.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part{p}")))
    return folder, events


def _stream_files(folder, names, target):
    for n in names:
        for f in os.listdir(os.path.join(folder, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, n, f), os.path.join(target, f"{n}-{f}"))


def test_dedup_survives_restart(spark, odd):
    folder, events = _split_in_arrival_order(spark, odd)
    live = tempfile.mkdtemp(prefix="events-live-")
    work = tempfile.mkdtemp(prefix="dedup-")
    table, ckpt = f"{work}/first", f"{work}/ckpt"
    _stream_files(folder, ["part1", "part2"], live)
    ST.run_until_caught_up(ST.first_deliveries(ST.event_stream(spark, live, files_per_trigger=1),
                                               table, ckpt))
    _stream_files(folder, ["part3", "part4"], live)
    ST.run_until_caught_up(ST.first_deliveries(ST.event_stream(spark, live, files_per_trigger=1),
                                               table, ckpt))
    got = ST.deduplicated_events(spark, table)
    first = events.groupBy("event_id").agg(F.min("received_at").alias("received_at"))
    want = events.join(first, ["event_id", "received_at"]).dropDuplicates(["event_id"])
    assert got.count() == want.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0
    sessions = K.user_sessions(got)
    assert sessions.agg(F.sum("events")).first()[0] == got.where("user_id IS NOT NULL").count()


def test_only_named_columns_of_a_delivery_are_read(spark, tmp_path):
    # Made-up deliveries: the second of event 1 came first, event 2 has no arrival time.
    rows = [(1, 5, 9, "cart", None, dt.datetime(2024, 1, 2)), (1, 6, 9, "view", None, dt.datetime(2024, 1, 1)),
            (2, 7, 9, "view", None, None)]
    spark.createDataFrame(rows, S.EVENTS).write.parquet(f"{tmp_path}/first")
    got = ST.deduplicated_events(spark, f"{tmp_path}/first", ["user_id", "event_type"])
    assert sorted(map(tuple, got.collect()), key=str) == [(6, "view"), (None, None)]
    assert "product_id" not in got._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_append_and_running_counts_survive_restart(spark, odd):
    folder, events = _split_in_arrival_order(spark, odd)
    live = tempfile.mkdtemp(prefix="events-live-")
    work = tempfile.mkdtemp(prefix="append-")
    for names in (["part1"], ["part2", "part3", "part4"]):
        _stream_files(folder, names, live)
        ST.run_until_caught_up(ST.append_events(ST.event_stream(spark, live, files_per_trigger=1),
                                                f"{work}/events", f"{work}/ckpt"))
        ST.run_until_caught_up(ST.running_type_counts(
            ST.event_stream(spark, live, files_per_trigger=1), f"{work}/counts", f"{work}/ckpt2"))
    stored = ST.read_appended(spark, f"{work}/events")
    assert stored.count() == events.count()
    assert stored.exceptAll(events).count() == 0
    assert ST.read_running_counts(spark, f"{work}/counts").collect() == event_counts(events).collect()


def test_report_resumes_from_its_checkpoint(spark, odd):
    source = tempfile.mkdtemp(prefix="events-source-")
    shutil.copy(f"{odd}/web_events.parquet", source)
    work = streams.job_dir(spark, source, "stream_event_dedup")
    want = streams.stream_event_dedup(spark, source)
    assert os.path.isdir(f"{work}/checkpoint")
    # Forget that the last batch was committed, as if the job had died right after writing it.
    last = max(int(n) for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{work}/checkpoint/commits/{name}"):
            os.remove(f"{work}/checkpoint/commits/{name}")
    rows = sorted(map(str, want.collect()))
    again = streams.stream_event_dedup(spark, source)
    assert streams.job_dir(spark, source, "stream_event_dedup") == work
    assert len(os.listdir(f"{work}/first/batch={last}")) >= 2
    assert sorted(map(str, again.collect())) == rows


REPORTS = ("stream_ingest_events", "stream_event_type_counts", "stream_event_dedup", "stream_daily_active_users",
           "stream_hourly_event_counts", "stream_daily_product_views", "stream_user_sessions",
           "stream_rolling_product_views", "stream_abandoned_carts")


def test_folders_give_the_same_reports_as_files(spark, odd):
    source = tempfile.mkdtemp(prefix="events-source-")
    read_one(spark, odd, "events").repartition(3).write.parquet(f"{source}/web_events.parquet")
    for name in REPORTS:
        report = getattr(streams, name)
        rows = sorted(map(str, report(spark, source).collect()))
        assert rows and rows == sorted(map(str, report(spark, odd).collect())), name


def test_later_files_continue_and_changed_files_restart(spark, odd):
    source = tempfile.mkdtemp(prefix="events-source-")
    table, events = f"{source}/web_events.parquet", read_one(spark, odd, "events")
    events.where("event_id % 2 = 0").coalesce(1).write.parquet(table)
    first = streams.job_dir(spark, source, "stream_event_dedup")
    assert streams.stream_event_dedup(spark, source).count() == events.where("event_id % 2 = 0").select(
        "event_id").distinct().count()
    read = set(os.listdir(f"{first}/first"))
    events.where("event_id % 2 = 1").coalesce(1).write.mode("append").parquet(table)
    assert streams.stream_event_dedup(spark, source).count() == events.select("event_id").distinct().count()
    assert streams.job_dir(spark, source, "stream_event_dedup") == first
    assert read < set(os.listdir(f"{first}/first"))
    changed = next(os.path.join(table, f) for f in sorted(os.listdir(table)) if f.endswith(".parquet"))
    os.utime(changed, (1, 1))
    assert streams.job_dir(spark, source, "stream_event_dedup") != first
