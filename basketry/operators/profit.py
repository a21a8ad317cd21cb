"""Profit per month and category, each sale costed at the unit cost valid on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import month_label
from basketry.functions.numeric import half_up_sql, ratio_half_up
from basketry.operators.sales import order_dates

MONEY_SUM = "decimal(38,2)"


def cost_periods(costs: DataFrame) -> DataFrame:
    """product_id, unit_cost and the days it holds: valid_from up to, not including, valid_until.

    The latest entry for a product and day counts; entries without a cost are ignored. The
    last period of a product has no end.
    """
    daily = (costs.where("unit_cost IS NOT NULL AND valid_from IS NOT NULL")
             .groupBy("product_id", "valid_from").agg(F.max_by("unit_cost", "cost_id").alias("unit_cost")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return daily.withColumn("valid_until", following)


def monthly_category_profit(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                            costs: DataFrame) -> DataFrame:
    """Per calendar month and category: revenue, uncosted_revenue (from lines without a known
    cost), cost, profit and margin_pct of the costed revenue (2 decimals; NULL unless that is
    above 0). Every line of a dated order and a catalog product counts, whatever its status.

    Lines are summed per product and day before they meet the costs, so a product with very
    many sales brings one row per day.
    """
    sold = (order_items.select("order_id", "product_id", "quantity", "item_total")
            .join(order_dates(orders), "order_id").groupBy("product_id", "order_date")
            .agg(F.sum("quantity").alias("units"), F.sum("item_total").alias("revenue")))
    periods = cost_periods(costs).withColumnRenamed("product_id", "_product")
    valid = ((F.col("product_id") == F.col("_product")) & (F.col("order_date") >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (F.col("order_date") < F.col("valid_until"))))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)

    sums = (sold.join(products.select("product_id", "category"), "product_id")
            .join(periods, valid, "left")
            .groupBy(month_label(F.col("order_date")).alias("month"), "category")
            .agg(total(F.col("revenue")).alias("revenue"),
                 total(F.when(F.col("unit_cost").isNull(), F.col("revenue"))).alias("uncosted_revenue"),
                 total(F.col("units") * F.col("unit_cost")).alias("cost")))
    costed = F.col("revenue") - F.col("uncosted_revenue")
    # Both sides in cents keep the division exact.
    return (sums.withColumn("profit", (costed - F.col("cost")).cast(MONEY_SUM))
            .withColumn("margin_pct", ratio_half_up(F.col("profit") * 10_000, costed * 100, 2)))


# Reference SQL (DuckDB, tables as views named web_<table>); the tests compare with it.
MONTHLY_CATEGORY_PROFIT_SQL = f"""
WITH d AS (SELECT order_id, min(order_date) AS day FROM web_orders GROUP BY order_id
           HAVING min(order_date) IS NOT NULL),
l AS (SELECT strftime(day, '%Y-%m') AS month, category, item_total, quantity,
        (SELECT arg_max(unit_cost, (valid_from, cost_id)) FROM web_product_costs c
         WHERE c.product_id = i.product_id AND valid_from <= day AND unit_cost IS NOT NULL) AS unit_cost
      FROM web_order_items i JOIN d USING (order_id) JOIN web_products p ON p.product_id = i.product_id),
s AS (SELECT month, category, coalesce(sum(item_total), 0) AS revenue,
        coalesce(sum(item_total) FILTER (WHERE unit_cost IS NULL), 0) AS uncosted_revenue,
        coalesce(sum(quantity * unit_cost), 0) AS cost FROM l GROUP BY month, category)
SELECT *, revenue - uncosted_revenue - cost AS profit,
  {half_up_sql("CAST((revenue - uncosted_revenue - cost) * 100 AS HUGEINT) * 100",
               "CAST((revenue - uncosted_revenue) * 100 AS HUGEINT)", 2)} AS margin_pct FROM s"""
