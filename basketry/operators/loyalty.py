"""Which categories customers come back to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.labels import QUALIFYING_STATUSES
from basketry.functions.numeric import half_up_sql, ratio_half_up
from basketry.operators.cohort import qualifying_orders


def category_repeat_purchases(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: customers who bought from it, repeat_customers who did so on another day too,
    repeat_pct (1 decimal) and median_days between a customer's successive days of purchase.

    Only qualifying orders with a customer and a date count; a NULL category is one category.
    The median is exact: it is read off the number of intervals of each length.
    """
    held = (order_items.select("order_id", "product_id").join(products.select("product_id", "category"), "product_id")
            .select("order_id", "category").distinct())
    days = (qualifying_orders(orders).where("user_id is not null and order_date is not null")
            .select("order_id", "user_id", "order_date").distinct().join(held, "order_id")
            .select("user_id", "category", "order_date").distinct())
    before = F.lag("order_date").over(Window.partitionBy("user_id", "category").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", before))
    # A customer's first day has no gap, the second one makes them a repeat customer.
    bought = (gaps.groupBy("user_id", "category").agg(F.count("gap").alias("_more"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("customers"),
                                       F.count_if(F.col("_more") > 0).alias("repeat_customers")))
    # One row for each length of an interval, a few thousand at most.
    lengths = gaps.where("gap is not null").groupBy("category", "gap").agg(F.count(F.lit(1)).alias("_n"))
    reached = lengths.select(
        "category", "gap", F.sum("_n").over(Window.partitionBy("category")).alias("_all"),
        F.sum("_n").over(Window.partitionBy("category").orderBy("gap")).alias("_upto"))
    median = reached.groupBy("category").agg(
        ((F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col("gap")))
          + F.min(F.when(F.col("_upto") * 2 > F.col("_all"), F.col("gap")))) / 2).alias("median_days"))
    return (bought.join(median.withColumnRenamed("category", "_category"),
                        F.col("category").eqNullSafe(F.col("_category")), "left")
            .select("category", "customers", "repeat_customers",
                    ratio_half_up(F.col("repeat_customers") * 100, F.col("customers"), 1).alias("repeat_pct"),
                    "median_days"))


# Reference SQL (DuckDB, tables as views named web_<table>); the tests compare with it.
CATEGORY_REPEAT_PURCHASES_SQL = f"""
WITH d AS (SELECT DISTINCT o.user_id, p.category, o.order_date FROM web_orders o
           JOIN web_order_items i ON i.order_id = o.order_id JOIN web_products p ON p.product_id = i.product_id
           WHERE o.order_status IN {tuple(QUALIFYING_STATUSES)} AND o.user_id IS NOT NULL AND o.order_date IS NOT NULL),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY user_id, category ORDER BY order_date) AS gap FROM d)
SELECT category, count(DISTINCT user_id) AS customers,
       count(DISTINCT user_id) FILTER (WHERE gap IS NOT NULL) AS repeat_customers,
       {half_up_sql("count(DISTINCT user_id) FILTER (WHERE gap IS NOT NULL) * 100", "count(DISTINCT user_id)", 1)}
         AS repeat_pct,
       CAST(median(gap) AS DOUBLE) AS median_days
FROM g GROUP BY category"""
