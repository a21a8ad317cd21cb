"""Range-split sessions against a plain per-visitor reading in Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from basketry.operators.clickstream import user_sessions

EVENT = ("event_id long, user_id long, product_id long, event_type string, "
         "event_timestamp timestamp_ntz, received_at timestamp_ntz")


def python_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    by_user = {}
    for eid, uid, etype, ts in rows:
        if uid is not None:
            by_user.setdefault(uid, []).append((ts, eid, etype))
    for uid, evs in by_user.items():
        evs.sort()
        cur = None
        for ts, eid, etype in evs:
            if cur is None or ts - cur["end"] > gap:
                cur = {"start": ts, "end": ts, "n": 0, "view": 0, "cart": 0, "purchase": 0}
                out[(uid, ts)] = cur
            cur["end"] = ts
            cur["n"] += 1
            if etype in ("view", "cart", "purchase"):
                cur[etype] += 1
    return {k: (v["end"], v["n"], v["view"], v["cart"], v["purchase"]) for k, v in out.items()}


def test_sessions_match_python(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows, eid = [], 0
    # Made-up click stream: one very busy visitor, gaps of exactly 30 minutes across
    # hour edges, long idle stretches, anonymous events.
    for uid, n in ((1, 3000), (2, 40), (3, 5), (None, 20)):
        ts = t0
        for _ in range(n):
            ts += rnd.choice([dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1),
                              dt.timedelta(seconds=rnd.randint(1, 900)), dt.timedelta(hours=5)])
            rows.append((eid, uid, rnd.choice(["view", "cart", "purchase", "View", None]), ts))
            eid += 1
    df = spark.createDataFrame(
        [(e, u, None, t, ts, ts) for e, u, t, ts in rows], EVENT)
    got = {(r.user_id, r.session_start): (r.session_end, r.events, r.views, r.carts, r.purchases)
           for r in user_sessions(df, bucket_seconds=600).collect()}
    assert got == python_sessions(rows)


def test_odd_events_and_gaps(spark):
    # Made-up events: before 1970, without a time, and just as far apart as a session allows.
    first = dt.datetime(1969, 12, 31, 23, 45)
    gap, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    rows = [(1, 1, "view", first), (2, 1, "cart", first + gap), (3, 1, "view", first + 2 * gap + tick),
            (4, 1, "view", None), (5, 2, None, None), (6, None, "view", first), (7, 3, "view", first),
            (7, 3, "view", first)]
    events = spark.createDataFrame([(e, u, None, t, ts, ts) for e, u, t, ts in rows], EVENT)
    want = [(1, first, first + gap, 2, 1, 1, 0), (1, first + 2 * gap + tick, first + 2 * gap + tick, 1, 1, 0, 0),
            (3, first, first, 2, 2, 0, 0)]
    assert sorted(map(tuple, user_sessions(events).collect())) == want
    assert user_sessions(events.limit(0)).count() == 0
    instants = user_sessions(events, gap_seconds=0).where("user_id = 1")
    assert instants.count() == 3


def test_events_are_summed_up_before_they_are_moved(spark):
    events = spark.range(1000).select(
        F.col("id").alias("event_id"), (F.col("id") % 5).alias("user_id"), F.lit("view").alias("event_type"),
        F.timestamp_seconds("id").cast("timestamp_ntz").alias("event_timestamp"))
    plan = user_sessions(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert plan.rindex("Exchange") < plan.index("partial_count")
