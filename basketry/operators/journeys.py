"""The routes from the first look at a product to buying it or giving up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.labels import FUNNEL_EVENT_STAGES
from basketry.operators.clickstream import FIRST_DELIVERY_SQL, stored_micros

TYPES = [event_type for _, event_type in FUNNEL_EVENT_STAGES]
HOUR_MICROS = 3_600_000_000


def customer_journey_paths(events: DataFrame) -> DataFrame:
    """Per path: journeys that took it and avg_hours from their first event to their last.

    A journey holds one visitor's funnel events of one product in order of time; a purchase ends
    it. Its path names each type once as long as it repeats, as in 'view > cart > purchase'.
    Redelivered events count once, as first delivered. Events are put in order per visitor and
    product, so neither a busy visitor nor a popular product ends up in one task.
    """
    columns = ("user_id", "product_id", "event_type", "event_timestamp")
    first = (events.groupBy("event_id").agg(F.min_by(F.struct(*columns), "received_at").alias("e"))
             .select("event_id", "e.*"))
    known = (first.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("event_type").isin(*TYPES))
             .withColumn("at", stored_micros("event_timestamp")))
    order = Window.partitionBy("user_id", "product_id").orderBy("at", "event_id")
    purchases = F.count_if(F.col("event_type") == "purchase").over(order.rowsBetween(Window.unboundedPreceding, -1))
    before = F.lag("event_type").over(order)
    # A purchase ends its journey, so an event after one always begins a new path.
    steps = known.select("user_id", "product_id", "event_type", "at", "event_id", purchases.alias("journey"),
                         (before.isNull() | (before == "purchase") | (before != F.col("event_type"))).alias("turns"))
    step = F.when(F.col("turns"), F.struct("at", "event_id", "event_type"))
    journeys = steps.groupBy("user_id", "product_id", "journey").agg(
        F.sort_array(F.collect_list(step)).alias("steps"), (F.max("at") - F.min("at")).alias("micros"))
    return (journeys.groupBy(F.array_join(F.col("steps.event_type"), " > ").alias("path"))
            .agg(F.count(F.lit(1)).alias("journeys"), (F.avg("micros") / HOUR_MICROS).alias("avg_hours")))


# Reference SQL (DuckDB, tables as views named web_<table>); the tests compare with it.
CUSTOMER_JOURNEY_PATHS_SQL = f"""
WITH e AS (SELECT * FROM ({FIRST_DELIVERY_SQL}) d WHERE user_id IS NOT NULL AND product_id IS NOT NULL
             AND event_type IN ('view', 'wishlist', 'cart', 'purchase')),
j AS (SELECT *, coalesce(sum(CAST(event_type = 'purchase' AS INT)) OVER (
        PARTITION BY user_id, product_id ORDER BY event_timestamp, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey FROM e),
g AS (SELECT list(event_type ORDER BY event_timestamp, event_id) AS t,
             epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp)) AS micros
      FROM j GROUP BY user_id, product_id, journey)
SELECT array_to_string(list_filter(t, lambda x, i: i = 1 OR x <> t[i - 1]), ' > ') AS path,
       count(*) AS journeys, avg(micros) / 3600000000 AS avg_hours
FROM g GROUP BY 1"""
