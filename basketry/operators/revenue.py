"""Why revenue changed from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import month_label
from basketry.functions.numeric import whole_half_up
from basketry.operators.sales import order_dates

MONEY = "decimal(38,2)"


def revenue_change_drivers(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and category: revenue, revenue_change since the month before, and what it is made
    of - volume_effect (more or fewer units at the old price), price_effect, added and dropped
    products. Every line of a dated order and a catalog product counts, whatever its status.

    A product's month also stands as "the month before" of the next one, so both meet in one
    aggregation instead of a join of the table with itself.
    """
    sold = (order_items.select("order_id", "product_id", "quantity", "item_total")
            .join(order_dates(orders), "order_id")
            .groupBy("product_id", F.trunc("order_date", "month").alias("sold_in"))
            .agg(F.sum("quantity").alias("units"), F.sum("item_total").alias("revenue"))
            .join(products.select("product_id", "category"), "product_id"))
    span = sold.agg(F.min("sold_in").alias("_first"), F.max("sold_in").alias("_last"))  # one row
    seen = F.explode(F.array(F.struct(F.col("sold_in").alias("month"), F.lit(True).alias("now")),
                             F.struct(F.add_months("sold_in", 1).alias("month"), F.lit(False).alias("now"))))
    months = (sold.select("product_id", "category", "units", "revenue", seen.alias("seen"))
              .select("*", "seen.*").crossJoin(F.broadcast(span)).where("month > _first and month <= _last"))

    def total(value: str, now: bool):
        own = F.col("now") if now else ~F.col("now")
        return F.coalesce(F.sum(F.when(own, F.col(value))), F.lit(0))

    both = months.groupBy("month", "category", "product_id").agg(
        total("units", True).alias("u"), total("revenue", True).cast(MONEY).alias("r"),
        total("units", False).alias("u0"), total("revenue", False).cast(MONEY).alias("r0"))
    cents = whole_half_up(F.col("r0") * 100 * F.col("u").cast("decimal(12,0)"), F.col("u0"))
    kept = (F.col("u") > 0) & (F.col("u0") > 0)
    split = both.withColumn("v", F.when(kept, (cents.cast("decimal(36,0)") / 100).cast(MONEY)))

    def summed(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)

    return (split.groupBy(month_label(F.col("month")).alias("month"), "category").agg(
        summed(F.col("r")).alias("revenue"), summed(F.col("r") - F.col("r0")).alias("revenue_change"),
        summed(F.col("v") - F.col("r0")).alias("volume_effect"),
        summed(F.col("r") - F.col("v")).alias("price_effect"),
        summed(F.when(~kept, F.col("r"))).alias("added"), summed(F.when(~kept, -F.col("r0"))).alias("dropped")))


# Reference SQL (DuckDB, tables as views named web_<table>); the tests compare with it.
REVENUE_CHANGE_DRIVERS_SQL = """
WITH od AS (SELECT order_id, min(order_date) AS d FROM web_orders WHERE order_date IS NOT NULL GROUP BY order_id),
s AS (SELECT CAST(date_trunc('month', od.d) AS DATE) AS m, p.product_id, p.category, sum(quantity) AS u,
             sum(item_total) AS r
      FROM web_order_items i JOIN od ON od.order_id = i.order_id JOIN web_products p ON p.product_id = i.product_id
      GROUP BY ALL),
b AS (SELECT coalesce(x.m, CAST(y.m + INTERVAL 1 MONTH AS DATE)) AS m,
             CASE WHEN x.m IS NULL THEN y.category ELSE x.category END AS category,
             coalesce(x.u, 0) AS u, coalesce(x.r, 0) AS r, coalesce(y.u, 0) AS u0, coalesce(y.r, 0) AS r0
      FROM s x FULL JOIN s y ON x.product_id = y.product_id AND x.m = CAST(y.m + INTERVAL 1 MONTH AS DATE)),
v AS (SELECT *, u > 0 AND u0 > 0 AS kept, CAST(r0 * 100 AS HUGEINT) * u AS n FROM b
      WHERE m > (SELECT min(m) FROM s) AND m <= (SELECT max(m) FROM s)),
w AS (SELECT *, CASE WHEN kept THEN CAST(sign(n) * ((2 * abs(n) + u0) // (2 * u0)) AS DECIMAL(36,0)) * 0.01 END AS v
      FROM v)
SELECT strftime(m, '%Y-%m') AS month, category, CAST(sum(r) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(r - r0) AS DECIMAL(38,2)) AS revenue_change,
       CAST(coalesce(sum(v - r0), 0) AS DECIMAL(38,2)) AS volume_effect,
       CAST(coalesce(sum(r - v), 0) AS DECIMAL(38,2)) AS price_effect,
       CAST(coalesce(sum(r) FILTER (WHERE NOT kept), 0) AS DECIMAL(38,2)) AS added,
       CAST(coalesce(-sum(r0) FILTER (WHERE NOT kept), 0) AS DECIMAL(38,2)) AS dropped
FROM w GROUP BY 1, 2"""
