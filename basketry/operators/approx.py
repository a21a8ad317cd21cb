"""Approximate reports for dashboards over very large click streams and order books.

Sketches keep memory per group fixed: HyperLogLog++ for distinct visitors and Greenwald-
Khanna summaries for quantiles. The most viewed products are counted exactly instead:
per-product counts combine map-side, so the shuffle carries one row per product and
task, which is cheaper than any sketch and has no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.labels import QUALIFYING_STATUSES, is_qualifying

# Relative standard deviation of the distinct-count sketch (1% keeps every day well
# inside a 5% error bound).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day of event time: approx_users, a sketch estimate of distinct known visitors."""
    return (events.groupBy(F.to_date("event_timestamp").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def approx_order_value_quantiles(orders: DataFrame, statuses=QUALIFYING_STATUSES,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row p50, p90, p99 of total_amount over qualifying orders; each is an input
    value within 1/accuracy of its rank. NULL when there are none."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (orders.where(is_qualifying(F.col("order_status"), statuses)
                         & F.col("total_amount").isNotNull())
            .agg(q.alias("q"))
            .select(*[F.col("q")[i].cast("double").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


def top_viewed_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most 'view' events (ties by product id): product_id and
    approx_views (here exact)."""
    return (events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("approx_views"))
            .orderBy(F.desc("approx_views"), "product_id").limit(k))
