"""One profile row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_360(users: DataFrame, orders: DataFrame, reviews: DataFrame, events: DataFrame,
                 segments: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per distinct known user_id of ``users``: name, email, city (from one of the user's
    rows), orders (distinct order ids, any status), segment and cohort_month (NULL
    without a qualifying order), reviews and events (rows) and last_event.

    Every side is reduced to one row per user before the joins, all on user_id, so the
    profile is a chain of one-to-one joins sharing one partitioning.
    """
    base = (users.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min(F.struct("name", "email", "city")).alias("u"))
            .select("user_id", "u.name", "u.email", "u.city"))
    n_orders = (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count_distinct("order_id").alias("orders")))
    n_reviews = (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.count(F.lit(1)).alias("reviews")))
    n_events = (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.max("event_timestamp").alias("last_event")))
    seg = segments.where(F.col("user_id").isNotNull()).select("user_id", "segment")
    coh = assignment.where(F.col("user_id").isNotNull()).select("user_id", "cohort_month")
    joined = (base.join(n_orders, "user_id", "left").join(seg, "user_id", "left")
              .join(coh, "user_id", "left").join(n_reviews, "user_id", "left")
              .join(n_events, "user_id", "left"))
    return joined.select("user_id", "name", "email", "city",
                         F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                         "segment", "cohort_month",
                         F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                         F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                         "last_event")


