"""Category and product sales performance.

No report here filters on order status: returned orders count as sales, as published.
``weighting="joined"`` (default) reproduces the published line-by-review fan-out, whose
revenue and units are NOT real revenue and units; ``weighting="natural"`` counts each
sale and review once. Both come from per-product rollups, never from the raw
many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import month_label
from basketry.functions.labels import RETURNED
from basketry.functions.numeric import half_up_sql, ratio_half_up, round_half_up
from basketry.operators.rollups import (JOINED, NATURAL, check_weighting, review_weight,
                                        reviews_by_product, sales_by_product)


def _sold_products(order_items: DataFrame, products: DataFrame, reviews: DataFrame,
                   weighting: str) -> DataFrame:
    """One row per sold catalog product with its rollups and weight ``w``."""
    return (sales_by_product(order_items)
            .join(products.select("product_id", "product_name", "category", "price"),
                       "product_id")
            .join(reviews_by_product(reviews), "product_id", "left")
            .withColumn("w", review_weight(weighting)))


def category_performance(order_items: DataFrame, products: DataFrame, reviews: DataFrame,
                         weighting: str = JOINED) -> DataFrame:
    """Per category of sold products: total_orders (distinct orders), units_sold,
    total_revenue (0 decimals), avg_price and avg_review_rating (2 decimals) and
    review_count (distinct reviews); highest revenue first. A NULL category is a group.

    Distinct orders are not additive over products, so they are counted from the lines of
    each category; the other figures from one row per product.
    """
    check_weighting(weighting)
    sold = _sold_products(order_items, products, reviews, weighting)
    lw = F.col("lines") * F.col("w")
    has_price = F.col("price").isNotNull()
    if weighting == JOINED:
        rating_num, rating_den = F.col("rating_sum") * F.col("lines"), F.col("rated") * F.col("lines")
    else:
        rating_num, rating_den = F.col("rating_sum"), F.col("rated")
    figures = (sold.groupBy("category")
               .agg(F.sum(F.col("units") * F.col("w")).cast("long").alias("units_sold"),
                    F.sum(F.col("revenue") * F.col("w")).alias("_revenue"),
                    F.sum(F.when(has_price, F.col("price") * lw)).alias("_price_num"),
                    F.sum(F.when(has_price, lw)).alias("_price_den"),
                    F.sum(rating_num).alias("_rating_num"),
                    F.sum(rating_den).alias("_rating_den"),
                    F.coalesce(F.sum("distinct_reviews"), F.lit(0)).cast("long")
                    .alias("review_count")))
    orders = (order_items.select("product_id", "order_id")
              .join(products.select("product_id", "category"), "product_id")
              .groupBy("category").agg(F.count_distinct("order_id").alias("total_orders")))
    return (figures.join(orders, figures["category"].eqNullSafe(orders["category"]))
            .select(figures["category"], F.col("total_orders").cast("long"), "units_sold",
                    round_half_up(F.col("_revenue"), 0).alias("total_revenue"),
                    ratio_half_up(F.col("_price_num"), F.col("_price_den"), 2).alias("avg_price"),
                    ratio_half_up(F.col("_rating_num"), F.col("_rating_den"), 2)
                    .alias("avg_review_rating"),
                    "review_count")
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("category")))


def top_products(order_items: DataFrame, products: DataFrame, reviews: DataFrame,
                 k: int = 10, weighting: str = JOINED) -> DataFrame:
    """The ``k`` sold products with the highest rounded revenue (ties by product id):
    product_name, category, units_sold, revenue (0 decimals), avg_rating (2 decimals).
    Products with equal names stay separate rows. The limit is the report itself, and
    Spark runs it as a per-partition top-k merged once."""
    sold = _sold_products(order_items, products, reviews, weighting)
    return (sold.select("product_id", "product_name", "category",
                        (F.col("units") * F.col("w")).cast("long").alias("units_sold"),
                        round_half_up(F.col("revenue") * F.col("w"), 0).alias("revenue"),
                        ratio_half_up(F.col("rating_sum"), F.col("rated"), 2).alias("avg_rating"))
            .orderBy(F.desc("revenue"), "product_id")
            .limit(k)
            .select("product_name", "category", "units_sold", "revenue", "avg_rating"))


def category_revenue_share(performance: DataFrame) -> DataFrame:
    """Chart data: category, total_revenue, revenue_millions and share_pct (both 1 decimal)
    of the summed revenue of all categories; NULL share when that sum is 0."""
    total = performance.agg(F.sum("total_revenue").alias("_all"))
    return (performance.crossJoin(F.broadcast(total))
            .select("category", "total_revenue",
                    ratio_half_up(F.col("total_revenue"), F.lit(1_000_000), 1)
                    .alias("revenue_millions"),
                    ratio_half_up(F.col("total_revenue") * 100, F.col("_all"), 1).alias("share_pct"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("category")))


def order_dates(orders: DataFrame) -> DataFrame:
    """order_id, order_date: the earliest known date of each order id."""
    return (orders.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("order_id").agg(F.min("order_date").alias("order_date")))


def monthly_category_sales(orders: DataFrame, order_items: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Per calendar month of the order and category: distinct orders, units and exact
    revenue of order lines, each line counted once, any status."""
    lines = (order_items.select("order_id", "product_id", "quantity", "item_total")
             .join(order_dates(orders), "order_id")
             .join(products.select("product_id", "category"), "product_id"))
    return (lines.groupBy(month_label(F.col("order_date")).alias("month"), "category")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum("item_total").cast("decimal(38,2)").alias("revenue")))


def category_return_rate(order_items: DataFrame, products: DataFrame,
                         orders: DataFrame) -> DataFrame:
    """Per category: orders containing its products, how many of them were returned, and
    return_rate_pct (2 decimals); each order counted once per category."""
    returned = (orders.where(F.col("order_id").isNotNull())
                .groupBy("order_id")
                .agg(F.max((F.col("order_status") == RETURNED).cast("int")).alias("returned")))
    per_order = (order_items.select("product_id", "order_id")
                 .join(products.select("product_id", "category"), "product_id")
                 .select("category", "order_id").distinct()
                 .join(returned, "order_id"))
    return (per_order.groupBy("category")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("returned"), F.lit(0)).cast("long").alias("returned_orders"))
            .select("category", "orders", "returned_orders",
                    ratio_half_up(F.col("returned_orders") * 100, F.col("orders"), 2)
                    .alias("return_rate_pct")))


__all__ = ["JOINED", "NATURAL", "category_performance", "top_products",
           "category_revenue_share", "monthly_category_sales", "category_return_rate",
           "order_dates"]


# Reference SQL (DuckDB, tables as views named web_<table>): the plain many-to-many join
# the published figures use, and the once-counted variants; the tests compare with it.
def _category_sql(source: str) -> str:
    return f"""
SELECT category, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
  CAST(round(sum(item_total), 0) AS DOUBLE) AS total_revenue,
  {half_up_sql("CAST(sum(price) * 100 AS HUGEINT)", "100 * count(price)", 2)} AS avg_price,
  {half_up_sql("CAST(round(sum(rating) * 100) AS HUGEINT)", "100 * count(rating)", 2)} AS avg_review_rating,
  count(DISTINCT review_id) AS review_count
FROM ({source}) j GROUP BY category ORDER BY total_revenue DESC"""


_J_SQL = """SELECT oi.order_id, oi.product_id, oi.quantity, oi.item_total, p.product_name, p.category,
  p.price, r.review_id, r.rating
FROM web_order_items oi JOIN web_products p ON oi.product_id = p.product_id
LEFT JOIN web_reviews r ON oi.product_id = r.product_id"""

CATEGORY_PERFORMANCE_SQL = _category_sql(_J_SQL)

CATEGORY_PERFORMANCE_NATURAL_SQL = f"""
WITH lines AS (SELECT oi.*, p.category, p.price FROM web_order_items oi
               JOIN web_products p ON oi.product_id = p.product_id),
sold AS (SELECT DISTINCT product_id, category FROM lines),
rv AS (SELECT s.category, r.review_id, r.rating FROM web_reviews r JOIN sold s ON r.product_id = s.product_id),
a AS (SELECT category, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
        CAST(round(sum(item_total), 0) AS DOUBLE) AS total_revenue,
        {half_up_sql("CAST(sum(price) * 100 AS HUGEINT)", "100 * count(price)", 2)} AS avg_price
      FROM lines GROUP BY category),
b AS (SELECT category,
        {half_up_sql("CAST(round(sum(rating) * 100) AS HUGEINT)", "100 * count(rating)", 2)} AS avg_review_rating,
        count(DISTINCT review_id) AS review_count
      FROM rv GROUP BY category)
SELECT a.category, total_orders, units_sold, total_revenue, avg_price, avg_review_rating,
       coalesce(review_count, 0) AS review_count
FROM a LEFT JOIN b ON a.category IS NOT DISTINCT FROM b.category ORDER BY total_revenue DESC"""

TOP_PRODUCTS_SQL = f"""
SELECT product_name, category, units_sold, revenue, avg_rating FROM (
  SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
    CAST(round(sum(item_total), 0) AS DOUBLE) AS revenue,
    {half_up_sql("CAST(round(sum(rating) * 100) AS HUGEINT)", "100 * count(rating)", 2)} AS avg_rating
  FROM ({_J_SQL}) j GROUP BY product_id, product_name, category)
ORDER BY revenue DESC, product_id LIMIT 10"""

TOP_PRODUCTS_NATURAL_SQL = f"""
WITH s AS (SELECT oi.product_id, any_value(p.product_name) AS product_name, any_value(p.category) AS category,
             CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(round(sum(item_total), 0) AS DOUBLE) AS revenue
           FROM web_order_items oi JOIN web_products p ON oi.product_id = p.product_id GROUP BY oi.product_id),
r AS (SELECT product_id,
        {half_up_sql("CAST(round(sum(rating) * 100) AS HUGEINT)", "100 * count(rating)", 2)} AS avg_rating
      FROM web_reviews GROUP BY product_id)
SELECT product_name, category, units_sold, revenue, avg_rating
FROM s LEFT JOIN r ON s.product_id = r.product_id ORDER BY revenue DESC, s.product_id LIMIT 10"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS ({CATEGORY_PERFORMANCE_SQL}), t AS (SELECT sum(total_revenue) AS total FROM c)
SELECT category, total_revenue,
  {half_up_sql("CAST(total_revenue AS HUGEINT)", "1000000", 1)} AS revenue_millions,
  {half_up_sql("CAST(total_revenue AS HUGEINT) * 100", "CAST(total AS HUGEINT)", 1)} AS share_pct
FROM c, t"""

MONTHLY_CATEGORY_SALES_SQL = """
WITH od AS (SELECT order_id, min(order_date) AS d FROM web_orders
            WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY order_id)
SELECT strftime(od.d, '%Y-%m') AS month, p.category, count(DISTINCT oi.order_id) AS orders,
       CAST(sum(oi.quantity) AS BIGINT) AS units, CAST(sum(oi.item_total) AS DECIMAL(38,2)) AS revenue
FROM web_order_items oi JOIN od ON oi.order_id = od.order_id
JOIN web_products p ON oi.product_id = p.product_id
GROUP BY 1, 2"""

CATEGORY_RETURN_RATE_SQL = f"""
WITH l AS (SELECT DISTINCT p.category, oi.order_id FROM web_order_items oi
           JOIN web_products p ON oi.product_id = p.product_id
           WHERE oi.order_id IN (SELECT order_id FROM web_orders)),
r AS (SELECT DISTINCT order_id FROM web_orders WHERE order_status = 'returned')
SELECT category, count(*) AS orders, count(r.order_id) AS returned_orders,
  {half_up_sql("count(r.order_id) * 100", "count(*)", 2)} AS return_rate_pct
FROM l LEFT JOIN r ON l.order_id = r.order_id GROUP BY category"""
