"""Shopping funnel: View, Wishlist, Cart, Purchase, then Completed Order.

Event counts come from one pass over the click stream (one aggregate with a conditional
count per type); event types match exactly, so misspelt types are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.labels import COMPLETED, COMPLETED_STAGE, FUNNEL_EVENT_STAGES
from basketry.functions.numeric import ratio_half_even, ratio_half_up

_COUNT_NAMES = ("views", "wishlists", "carts", "purchases")


def event_counts(events: DataFrame) -> DataFrame:
    """One row: views, wishlists, carts, purchases - event rows of each type, 0 if none."""
    return events.agg(*[
        F.count_if(F.col("event_type") == etype).cast("long").alias(name)
        for (_, etype), name in zip(FUNNEL_EVENT_STAGES, _COUNT_NAMES)
    ])


def completed_orders(orders: DataFrame) -> DataFrame:
    """One row: completed_orders, distinct order ids with status exactly 'completed'."""
    return (orders.where(F.col("order_status") == COMPLETED)
            .agg(F.count_distinct("order_id").alias("completed_orders")))


def _stages(counts_row: DataFrame, last_col: str) -> DataFrame:
    pairs = []
    for i, ((stage, _), name) in enumerate(zip(FUNNEL_EVENT_STAGES, _COUNT_NAMES), start=1):
        pairs.append(F.struct(F.lit(i).alias("stage_order"), F.lit(stage).alias("stage"),
                              F.col(name).cast("long").alias("users")))
    pairs.append(F.struct(F.lit(len(pairs) + 1).alias("stage_order"),
                          F.lit(COMPLETED_STAGE).alias("stage"),
                          F.col(last_col).cast("long").alias("users")))
    return (counts_row.select(F.col("views").alias("_views"), F.explode(F.array(*pairs)).alias("s"))
            .select(F.col("s.stage_order").cast("int").alias("stage_order"),
                    "s.stage", "s.users", "_views"))


def funnel_stages(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Five rows stage_order, stage, users. users counts events (not people) for the four
    event stages and distinct completed orders for the last."""
    both = event_counts(events).crossJoin(completed_orders(orders))
    return _stages(both, "completed_orders").drop("_views").orderBy("stage_order")


def funnel_conversion(events: DataFrame, orders: DataFrame) -> DataFrame:
    """funnel_stages plus conv_rate: users as a percentage of View (not of the previous
    stage), 1 decimal half to even; NULL for every stage when there are no views."""
    both = event_counts(events).crossJoin(completed_orders(orders))
    return (_stages(both, "completed_orders")
            .select("stage_order", "stage", "users",
                    ratio_half_even(F.col("users") * 100, F.col("_views"), 1).alias("conv_rate"))
            .orderBy("stage_order"))


def funnel_distinct_users(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Funnel by people: distinct known visitors with an event of each type, and distinct
    customers with a completed order; conv_rate relative to View, half away from zero.

    (type, user) pairs are de-duplicated map-side before the shuffle, so the largest
    stage costs one row per visitor rather than one per event.
    """
    types = [etype for _, etype in FUNNEL_EVENT_STAGES]
    per_type = (events.where(F.col("event_type").isin(*types) & F.col("user_id").isNotNull())
                .select("event_type", "user_id").distinct()
                .groupBy("event_type").agg(F.count(F.lit(1)).alias("n")))
    counts = per_type.agg(*[
        F.coalesce(F.sum(F.when(F.col("event_type") == etype, F.col("n"))), F.lit(0))
        .cast("long").alias(name)
        for etype, name in zip(types, _COUNT_NAMES)
    ])
    buyers = (orders.where((F.col("order_status") == COMPLETED) & F.col("user_id").isNotNull())
              .agg(F.count_distinct("user_id").alias("buyers")))
    return (_stages(counts.crossJoin(buyers), "buyers")
            .select("stage_order", "stage", "users",
                    ratio_half_up(F.col("users") * 100, F.col("_views"), 1).alias("conv_rate"))
            .orderBy("stage_order"))


# Reference SQL (DuckDB, tables as views named web_<table>) stating what each funnel
# report returns; the tests compare the operators with it.
EVENT_TYPE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'wishlist') AS wishlists,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM web_events
"""

COMPLETED_ORDER_COUNT_SQL = """
SELECT count(DISTINCT order_id) AS completed_orders FROM web_orders
WHERE order_status = 'completed'
"""

FUNNEL_STAGES_SQL = """
WITH e AS (""" + EVENT_TYPE_COUNTS_SQL + """), c AS (""" + COMPLETED_ORDER_COUNT_SQL + """)
SELECT 1 AS stage_order, 'View' AS stage, views AS users FROM e
UNION ALL SELECT 2, 'Wishlist', wishlists FROM e
UNION ALL SELECT 3, 'Cart', carts FROM e
UNION ALL SELECT 4, 'Purchase', purchases FROM e
UNION ALL SELECT 5, 'Completed Order', completed_orders FROM c
"""

FUNNEL_CONVERSION_SQL = """
WITH s AS (""" + FUNNEL_STAGES_SQL + """), v AS (SELECT users AS views FROM s WHERE stage_order = 1)
SELECT stage_order, stage, users,
       CASE WHEN views > 0 THEN round_even(users * 1000.0 / views, 0) / 10 END AS conv_rate
FROM s, v
"""

FUNNEL_DISTINCT_USERS_SQL = """
WITH s AS (
  SELECT 1 AS stage_order, 'View' AS stage, count(DISTINCT user_id) AS users FROM web_events WHERE event_type = 'view'
  UNION ALL SELECT 2, 'Wishlist', count(DISTINCT user_id) FROM web_events WHERE event_type = 'wishlist'
  UNION ALL SELECT 3, 'Cart', count(DISTINCT user_id) FROM web_events WHERE event_type = 'cart'
  UNION ALL SELECT 4, 'Purchase', count(DISTINCT user_id) FROM web_events WHERE event_type = 'purchase'
  UNION ALL SELECT 5, 'Completed Order', count(DISTINCT user_id) FROM web_orders WHERE order_status = 'completed'
), v AS (SELECT users AS views FROM s WHERE stage_order = 1)
SELECT stage_order, stage, users,
       CASE WHEN views > 0 THEN ((2 * users * 1000 + views) // (2 * views)) / 10.0 END AS conv_rate
FROM s, v
"""
