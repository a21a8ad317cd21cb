"""How review ratings relate to sales and returns.

Products are banded by their rounded mean review rating, single reviews by their own
rating. ``weighting="joined"`` (default) reproduces the published review-by-line fan-out,
whose units, revenue and review counts are inflated; ``weighting="natural"`` counts each
review, sale and order once. Neither mode builds the many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.labels import RETURNED, rating_band
from basketry.functions.numeric import half_up_sql, mean_half_up, ratio_half_up, round_half_up
from basketry.operators.rollups import JOINED, check_weighting, reviews_by_product, sales_by_product


def product_review_stats(products: DataFrame, reviews: DataFrame, order_items: DataFrame,
                         weighting: str = JOINED) -> DataFrame:
    """Per catalog product with at least one identified review: product_id, product_name,
    category, avg_rating (2 decimals), review_count, units_sold, revenue (0 decimals).
    units_sold and revenue are NULL for a product that never sold."""
    check_weighting(weighting)
    rv = reviews_by_product(reviews).where(F.col("review_ids") > 0)
    stats = (rv.join(products.select("product_id", "product_name", "category"), "product_id")
             .join(sales_by_product(order_items), "product_id", "left"))
    if weighting == JOINED:
        count = F.col("review_ids") * F.greatest(F.coalesce(F.col("lines"), F.lit(0)), F.lit(1))
        units = F.col("units") * F.col("review_rows")
        revenue = F.col("revenue") * F.col("review_rows")
    else:
        count, units, revenue = F.col("review_ids"), F.col("units"), F.col("revenue")
    return stats.select("product_id", "product_name", "category",
                        ratio_half_up(F.col("rating_sum"), F.col("rated"), 2).alias("avg_rating"),
                        count.cast("long").alias("review_count"),
                        units.cast("long").alias("units_sold"),
                        round_half_up(revenue, 0).alias("revenue"))


def product_rating_bands(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """product_id, avg_rating (2 decimals) and rating_band of that rounded value, for
    catalog products with at least one identified review."""
    rv = reviews_by_product(reviews).where(F.col("review_ids") > 0)
    banded = (rv.join(products.select("product_id"), "product_id")
              .select("product_id",
                      ratio_half_up(F.col("rating_sum"), F.col("rated"), 2).alias("avg_rating")))
    return banded.withColumn("rating_band", rating_band(F.col("avg_rating")))


def rating_band_sales(stats: DataFrame) -> DataFrame:
    """Per band of rounded mean rating: product_count, avg_units_sold and avg_revenue (0
    decimals, NULLs skipped) and avg_reviews (1 decimal); highest revenue first."""
    return (stats.withColumn("rating_band", rating_band(F.col("avg_rating")))
            .groupBy("rating_band")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("units_sold").alias("_us"), F.count("units_sold").alias("_un"),
                 F.sum(F.col("revenue").cast("decimal(38,0)")).alias("_rs"),
                 F.count("revenue").alias("_rn"),
                 F.sum("review_count").alias("_cs"), F.count("review_count").alias("_cn"))
            .select("rating_band", "product_count",
                    mean_half_up(F.col("_us"), F.col("_un"), 0).alias("avg_units_sold"),
                    mean_half_up(F.col("_rs"), F.col("_rn"), 0).alias("avg_revenue"),
                    mean_half_up(F.col("_cs"), F.col("_cn"), 1).alias("avg_reviews"))
            .orderBy(F.desc_nulls_last("avg_revenue"), "rating_band"))


def return_rate_by_band(reviews: DataFrame, orders: DataFrame,
                        weighting: str = JOINED) -> DataFrame:
    """Per band of single review ratings, over reviews whose order exists: total_orders
    (distinct orders), returned_orders and return_rate_pct (2 decimals), highest first.

    joined counts review-by-order-row pairs on returned orders, so the rate can pass 100;
    natural counts distinct returned orders. Both sides are rolled up per order first,
    which keeps the join one-to-one.
    """
    check_weighting(weighting)
    per_order = (orders.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("order_rows"),
                      F.count_if(F.col("order_status") == RETURNED).alias("returned_rows")))
    per_review = (reviews.where(F.col("order_id").isNotNull())
                  .groupBy("order_id", rating_band(F.col("rating")).alias("rating_band"))
                  .agg(F.count(F.lit(1)).alias("review_rows")))
    pairs = per_review.join(per_order, "order_id")
    if weighting == JOINED:
        returned = F.sum(F.col("review_rows") * F.col("returned_rows"))
    else:
        returned = F.count_if(F.col("returned_rows") > 0)
    return (pairs.groupBy("rating_band")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 returned.cast("long").alias("returned_orders"))
            .select("rating_band", "total_orders", "returned_orders",
                    ratio_half_up(F.col("returned_orders") * 100, F.col("total_orders"), 2)
                    .alias("return_rate_pct"))
            .orderBy(F.desc("return_rate_pct"), "rating_band"))


def review_impact(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Band sales figures beside band return rates, one row per band found on either
    side (four rows at most)."""
    s = sales.select("rating_band", "product_count", "avg_units_sold", "avg_revenue")
    r = returns.select("rating_band", "return_rate_pct")
    return (s.join(r, "rating_band", "full")
            .select("rating_band", "product_count", "avg_units_sold", "avg_revenue",
                    "return_rate_pct")
            .orderBy(F.desc_nulls_last("avg_revenue"), "rating_band"))


# Reference SQL (DuckDB, tables as views named web_<table>): the plain review-by-line and
# review-by-order joins, and the once-counted variants; the tests compare with it.
def _band_sql(x: str) -> str:
    return (f"CASE WHEN {x} >= 4.5 THEN '5star (4.5-5.0)' WHEN {x} >= 4.0 THEN '4star (4.0-4.4)' "
            f"WHEN {x} >= 3.0 THEN '3star (3.0-3.9)' ELSE '1-2star (<3.0)' END")


_AVG_RATING_SQL = half_up_sql("CAST(round(sum(rating) * 100) AS HUGEINT)", "100 * count(rating)", 2)
_AVG_R_RATING_SQL = half_up_sql("CAST(round(sum(r.rating) * 100) AS HUGEINT)", "100 * count(r.rating)", 2)

PRODUCT_REVIEW_STATS_SQL = f"""
SELECT r.product_id, any_value(p.product_name) AS product_name, any_value(p.category) AS category,
  {_AVG_R_RATING_SQL} AS avg_rating, count(r.review_id) AS review_count,
  CAST(sum(oi.quantity) AS BIGINT) AS units_sold, CAST(round(sum(oi.item_total), 0) AS DOUBLE) AS revenue
FROM web_reviews r JOIN web_products p ON r.product_id = p.product_id
LEFT JOIN web_order_items oi ON r.product_id = oi.product_id
GROUP BY r.product_id HAVING count(r.review_id) > 0"""

PRODUCT_REVIEW_STATS_NATURAL_SQL = f"""
WITH rv AS (SELECT product_id, {_AVG_RATING_SQL} AS avg_rating, count(review_id) AS review_count
            FROM web_reviews GROUP BY product_id HAVING count(review_id) > 0),
s AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
        CAST(round(sum(item_total), 0) AS DOUBLE) AS revenue FROM web_order_items GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, rv.avg_rating, rv.review_count, s.units_sold, s.revenue
FROM rv JOIN web_products p ON rv.product_id = p.product_id LEFT JOIN s ON rv.product_id = s.product_id"""

PRODUCT_RATING_BANDS_SQL = f"""
WITH rv AS (SELECT r.product_id, {_AVG_R_RATING_SQL} AS avg_rating FROM web_reviews r
            JOIN web_products p ON r.product_id = p.product_id
            GROUP BY r.product_id HAVING count(r.review_id) > 0)
SELECT product_id, avg_rating, {_band_sql("avg_rating")} AS rating_band FROM rv"""


def _band_sales_sql(stats: str) -> str:
    return f"""
WITH s AS ({stats}), b AS (SELECT *, {_band_sql("avg_rating")} AS rating_band FROM s)
SELECT rating_band, count(*) AS product_count,
  {half_up_sql("sum(units_sold)", "count(units_sold)", 0)} AS avg_units_sold,
  {half_up_sql("CAST(sum(revenue) AS HUGEINT)", "count(revenue)", 0)} AS avg_revenue,
  {half_up_sql("sum(review_count)", "count(review_count)", 1)} AS avg_reviews
FROM b GROUP BY rating_band ORDER BY avg_revenue DESC NULLS LAST"""


RATING_BAND_SALES_SQL = _band_sales_sql(PRODUCT_REVIEW_STATS_SQL)
RATING_BAND_SALES_NATURAL_SQL = _band_sales_sql(PRODUCT_REVIEW_STATS_NATURAL_SQL)


def _return_rate_sql(returned: str) -> str:
    return f"""
WITH j AS (SELECT {_band_sql("r.rating")} AS rating_band, o.order_id, o.order_status
           FROM web_reviews r JOIN web_orders o ON r.order_id = o.order_id)
SELECT rating_band, count(DISTINCT order_id) AS total_orders, {returned} AS returned_orders,
  {half_up_sql(returned + " * 100", "count(DISTINCT order_id)", 2)} AS return_rate_pct
FROM j GROUP BY rating_band ORDER BY return_rate_pct DESC"""


RETURN_RATE_BY_BAND_SQL = _return_rate_sql("count(*) FILTER (WHERE order_status = 'returned')")
RETURN_RATE_BY_BAND_NATURAL_SQL = _return_rate_sql(
    "count(DISTINCT order_id) FILTER (WHERE order_status = 'returned')")

REVIEW_IMPACT_SQL = f"""
WITH s AS ({RATING_BAND_SALES_SQL}), r AS ({RETURN_RATE_BY_BAND_SQL})
SELECT coalesce(s.rating_band, r.rating_band) AS rating_band, s.product_count, s.avg_units_sold,
       s.avg_revenue, r.return_rate_pct
FROM s FULL JOIN r ON s.rating_band = r.rating_band"""
