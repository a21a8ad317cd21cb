"""Per-product and per-order rollups shared by the sales and review reports.

The published figures join order lines to reviews on the product alone, so every sale is
counted once per review of its product and every review once per sale. Building that
many-to-many join costs lines x reviews rows per product; these rollups hold one row per
product instead, from which the same inflated figures follow by multiplication (and the
natural, once-counted figures directly). The rollups aggregate map-side first, so a
product that dominates the sales is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.numeric import exact

JOINED = "joined"
NATURAL = "natural"


def check_weighting(weighting: str) -> None:
    if weighting not in (JOINED, NATURAL):
        raise ValueError(f"weighting must be '{JOINED}' or '{NATURAL}', not {weighting!r}")


def sales_by_product(order_items: DataFrame) -> DataFrame:
    """product_id, lines, units, revenue over all order lines of each product."""
    return (order_items.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                 F.sum("item_total").alias("revenue")))


def reviews_by_product(reviews: DataFrame) -> DataFrame:
    """product_id with review_rows (all rows), review_ids (rows with an id), distinct_reviews,
    rated (rows with a rating) and rating_sum (exact)."""
    return (reviews.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.count("review_id").alias("review_ids"),
                 F.count_distinct("review_id").alias("distinct_reviews"),
                 F.count("rating").alias("rated"),
                 F.sum(exact(F.col("rating"))).alias("rating_sum")))


def review_weight(weighting: str):
    """How often a product's sale is counted: once per review row (at least once) when
    joined, once when natural."""
    check_weighting(weighting)
    if weighting == JOINED:
        return F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    return F.lit(1)
