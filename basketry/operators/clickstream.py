"""Click-stream reports: per-product conversion, time buckets, sessions, approximations.

Event time is used as stored (no time-zone shift). The product that draws a tenth of all
events is handled by map-side partial aggregation: every per-product aggregate here
combines rows inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.labels import FUNNEL_EVENT_STAGES
from basketry.functions.numeric import half_up_sql, ratio_half_up

SESSION_GAP_SECONDS = 30 * 60


def product_conversion_rates(events: DataFrame) -> DataFrame:
    """Per product with funnel events: views, wishlists, carts, purchases (event rows) and
    purchase_rate_pct = purchases per 100 views, 2 decimals; NULL without views."""
    types = [t for _, t in FUNNEL_EVENT_STAGES]
    names = ("views", "wishlists", "carts", "purchases")
    per = (events.where(F.col("product_id").isNotNull() & F.col("event_type").isin(*types))
           .groupBy("product_id")
           .agg(*[F.count_if(F.col("event_type") == t).cast("long").alias(n)
                  for t, n in zip(types, names)]))
    return per.withColumn("purchase_rate_pct",
                          ratio_half_up(F.col("purchases") * 100, F.col("views"), 2))


def event_day(ts="event_timestamp"):
    return F.to_date(F.col(ts)).alias("day")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per day: active_users (distinct known visitors), anonymous_events and events.
    Expects one row per event id (deduplicated input)."""
    return (events.groupBy(event_day())
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count_if(F.col("user_id").isNull()).cast("long").alias("anonymous_events"),
                 F.count(F.lit(1)).alias("events")))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Per clock hour of event time and event type (NULL type is a value): events and
    distinct known users. Expects deduplicated input."""
    # A window on the stored timestamp stays clear of the session's time zone.
    hour = F.window("event_timestamp", "1 hour")
    return (events.groupBy(hour.alias("_hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"))
            .select(F.col("_hour.start").alias("window_start"), "event_type", "events", "users"))


def stored_micros(timestamp: str) -> Column:
    """Microseconds since 1970 as the stored clock reads, whatever the session's time zone."""
    seconds = (F.unix_date(F.col(timestamp).cast("date")) * F.lit(86_400).cast("long")
               + F.hour(timestamp) * 3_600 + F.minute(timestamp) * 60)
    fraction = F.date_part(F.lit("SECOND"), F.col(timestamp)) * 1_000_000
    return seconds * 1_000_000 + fraction.cast("long")


def daily_product_views(events: DataFrame) -> DataFrame:
    """Per day and product: views (events of type exactly 'view') and distinct known
    viewers. Expects deduplicated input."""
    return (events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
            .groupBy(event_day(), "product_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_distinct("user_id").alias("viewers")))


def rolling_product_views(events: DataFrame, window_minutes: int = 60,
                          slide_minutes: int = 15) -> DataFrame:
    """Views per product over sliding windows of event time: window_start, window_end,
    product_id, views. Windows last ``window_minutes`` and start every ``slide_minutes``
    (aligned to the clock), so each view counts in window_minutes / slide_minutes
    windows; only windows with a view appear. Expects deduplicated input.

    Spark expands each view into its windows and combines them per (window, product)
    inside each task before the shuffle, so a product with a tenth of all views costs
    one partial row per window and task.
    """
    slot = F.window("event_timestamp", f"{window_minutes} minutes", f"{slide_minutes} minutes")
    return (events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
            .groupBy(slot.alias("w"), "product_id")
            .agg(F.count(F.lit(1)).alias("views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "product_id", "views"))


# Events of one visitor are summed up per half hour before they are put in order.
SESSION_BUCKET_SECONDS = SESSION_GAP_SECONDS


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                  bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Sessions of known visitors: consecutive events (by event time) at most
    ``gap_seconds`` apart belong to one session. Per session: user_id, session_start,
    session_end, events and the views, carts and purchases among them. Events without a
    time are left out. Expects deduplicated input.

    Events in a time bucket no longer than the gap always share a session, so each
    (visitor, bucket) is summed up in one row without putting its events in order. Only
    these rows are ordered per visitor and joined into sessions, so even a visitor with a
    huge share of the stream gives one task no more than a row per active bucket.
    """
    gap_us = gap_seconds * 1_000_000
    # The first and last microsecond of a bucket may be just as far apart as the gap.
    bucket_us = min(bucket_seconds * 1_000_000, gap_us + 1)
    us = stored_micros("event_timestamp")
    buckets = (events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
               .groupBy("user_id", (us - F.pmod(us, F.lit(bucket_us))).alias("_bucket"))
               .agg(F.min("event_timestamp").alias("session_start"),
                    F.max("event_timestamp").alias("session_end"),
                    F.count(F.lit(1)).alias("events"),
                    *[F.count_if(F.col("event_type") == t).cast("long").alias(n)
                      for t, n in (("view", "views"), ("cart", "carts"), ("purchase", "purchases"))]))
    in_order = Window.partitionBy("user_id").orderBy("_bucket")
    idle = stored_micros("session_start") - stored_micros("_previous_end")
    return (buckets.withColumn("_previous_end", F.lag("session_end").over(in_order))
            .withColumn("_start", F.when(idle <= gap_us, None).otherwise(F.col("_bucket")))
            .withColumn("_session", F.max("_start").over(in_order))
            .groupBy("user_id", "_session")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end"),
                 *[F.sum(n).alias(n) for n in ("events", "views", "carts", "purchases")])
            .drop("_session"))


# Reference SQL (DuckDB, tables as views named web_<table>) for the click-stream reports
# over the whole table; the tests compare the operators (and the streams) with it.
FIRST_DELIVERY_SQL = """SELECT * FROM web_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1"""

PRODUCT_CONVERSION_RATES_SQL = f"""
WITH p AS (SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'wishlist') AS wishlists,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
           FROM web_events WHERE product_id IS NOT NULL
             AND event_type IN ('view', 'wishlist', 'cart', 'purchase') GROUP BY product_id)
SELECT *, {half_up_sql("purchases * 100", "views", 2)} AS purchase_rate_pct FROM p"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT event_id) FILTER (WHERE user_id IS NULL) AS anonymous_events,
       count(DISTINCT event_id) AS events
FROM ({FIRST_DELIVERY_SQL}) e GROUP BY 1"""

HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS window_start, event_type,
       count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users
FROM ({FIRST_DELIVERY_SQL}) e GROUP BY 1, 2"""

DAILY_PRODUCT_VIEWS_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS day, product_id, count(DISTINCT event_id) AS views,
       count(DISTINCT user_id) AS viewers
FROM ({FIRST_DELIVERY_SQL}) e WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY 1, 2"""

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({FIRST_DELIVERY_SQL}) d WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(DISTINCT event_id) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM s GROUP BY user_id, sid"""

ROLLING_PRODUCT_VIEWS_SQL = f"""
WITH e AS (SELECT * FROM ({FIRST_DELIVERY_SQL}) d
           WHERE event_type = 'view' AND product_id IS NOT NULL),
w AS (SELECT product_id,
             time_bucket(INTERVAL 15 MINUTE, event_timestamp) - k * INTERVAL 15 MINUTE AS window_start
      FROM e, range(4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id, count(*) AS views
FROM w GROUP BY window_start, product_id"""
