"""Reports that marketing acts on: products bought together, customers to win back, words that
go with returns, and carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.labels import RETURNED
from basketry.functions.numeric import half_up_sql, ratio_half_up
from basketry.operators.clickstream import FIRST_DELIVERY_SQL, stored_micros
from basketry.operators.cohort import qualifying_orders

HOUR_MICROS = 3_600_000_000


def bought_together(order_items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    Columns: product_a < product_b, baskets_together, baskets_a, baskets_b and lift (baskets
    together over those expected if both were bought independently). A basket is an order's
    distinct known products; lines without an order or a product count for nothing.
    """
    baskets = (order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
               .select("order_id", "product_id").distinct())
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    total = baskets.agg(F.count_distinct("order_id").alias("_all"))
    pairs = (baskets.toDF("order_id", "product_a").join(baskets.toDF("order_id", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together")))
    return (pairs.join(holding.toDF("product_a", "baskets_a"), "product_a")
            .join(holding.toDF("product_b", "baskets_b"), "product_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                    (F.col("baskets_together").cast("double") * F.col("_all")
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def return_review_words(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per word of the reviews: the orders whose reviews use it, how many of these were
    returned, and return_rate_pct (2 decimals, half away from zero).

    A word is a run of letters and combining marks of any alphabet, in lower case. Each
    order counts once per word; reviews of unknown orders are left out.
    """
    returned = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.coalesce(F.max((F.col("order_status") == RETURNED).cast("long")), F.lit(0))
                     .alias("returned")))
    words = F.transform(F.regexp_extract_all("review_text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower)
    used = reviews.select("order_id", F.explode(F.array_distinct(words)).alias("word")).distinct()
    return (used.join(returned, "order_id").groupBy("word")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("returned").alias("returned_orders"))
            .withColumn("return_rate_pct",
                        ratio_half_up(F.col("returned_orders") * 100, F.col("orders"), 2)))


def win_back_campaign(segments: DataFrame, users: DataFrame, orders: DataFrame,
                      order_items: DataFrame, products: DataFrame,
                      segment: str = "At Risk") -> DataFrame:
    """Customers of ``segment`` with an email address: user_id, email, recency, frequency,
    monetary and top_category, the category they spent most on in qualifying orders.

    Ties go to the category that sorts first; it is NULL where no line has a known category.
    Only these customers' orders are joined with lines, and each order counts once.
    """
    emails = (users.where(F.col("email").isNotNull()).groupBy("user_id")
              .agg(F.min("email").alias("email")))
    chosen = (segments.where((F.col("segment") == segment) & F.col("user_id").isNotNull())
              .join(emails, "user_id")
              .select("user_id", "email", "recency", "frequency", "monetary"))
    bought = (qualifying_orders(orders).select("user_id", "order_id")
              .join(chosen.select("user_id"), "user_id", "left_semi").distinct())
    spent = (order_items.select("order_id", "product_id", "item_total").join(bought, "order_id")
             .join(products.where(F.col("category").isNotNull()).select("product_id", "category"),
                   "product_id")
             .groupBy("user_id", "category")
             .agg(F.coalesce(F.sum("item_total"), F.lit(0)).alias("_spent")))
    top = spent.groupBy("user_id").agg(
        F.min_by("category", F.struct(-F.col("_spent"), "category")).alias("top_category"))
    return chosen.join(top, "user_id", "left")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Cart events that no purchase of the same product by the same visitor followed within an
    hour, both ends included: event_id, user_id, product_id, carted_at.

    Expects one row per event id. Purchases are matched by clock hour as well, so a visitor
    with very many events of one product is spread over the hours.
    """
    known = (events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
             .withColumn("_at", stored_micros("event_timestamp"))
             .withColumn("_hour", F.floor(F.col("_at") / HOUR_MICROS)))
    carts = known.where(F.col("event_type") == "cart")
    # A purchase settles carts of its own clock hour and of the one before.
    bought = (known.where(F.col("event_type") == "purchase")
              .select(F.col("user_id").alias("_user"), F.col("product_id").alias("_product"),
                      F.col("_at").alias("_bought"),
                      F.explode(F.array(F.col("_hour"), F.col("_hour") - 1)).alias("_bought_hour")))
    settled = ((F.col("user_id") == F.col("_user")) & (F.col("product_id") == F.col("_product"))
               & (F.col("_hour") == F.col("_bought_hour"))
               & (F.col("_bought") - F.col("_at")).between(0, HOUR_MICROS))
    return carts.join(bought, settled, "left_anti").select(
        "event_id", "user_id", "product_id", F.col("event_timestamp").alias("carted_at"))


# Reference SQL (DuckDB, tables as views named web_<table>); the tests compare with it.
BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT order_id, list(DISTINCT product_id) AS held FROM web_order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id),
one AS (SELECT order_id, unnest(held) AS product FROM b),
n AS (SELECT product, count(*) AS baskets FROM one GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS baskets_together,
       any_value(nx.baskets) AS baskets_a, any_value(ny.baskets) AS baskets_b,
       count(*) * CAST((SELECT count(*) FROM b) AS DOUBLE)
         / (any_value(nx.baskets) * any_value(ny.baskets)) AS lift
FROM one x JOIN one y ON x.order_id = y.order_id AND x.product < y.product
JOIN n nx ON nx.product = x.product JOIN n ny ON ny.product = y.product GROUP BY 1, 2"""

RETURN_REVIEW_WORDS_SQL = f"""
WITH w AS (SELECT order_id, lower(unnest(regexp_extract_all(review_text, '[\\p{{L}}\\p{{M}}]+'))) AS word
           FROM web_reviews WHERE order_id IN (SELECT order_id FROM web_orders)),
c AS (SELECT word, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE order_id IN
        (SELECT order_id FROM web_orders WHERE order_status = 'returned')) AS returned_orders
      FROM w GROUP BY word)
SELECT *, {half_up_sql("returned_orders * 100", "orders", 2)} AS return_rate_pct FROM c"""

ABANDONED_CARTS_SQL = f"""
WITH e AS ({FIRST_DELIVERY_SQL})
SELECT event_id, user_id, product_id, event_timestamp AS carted_at FROM e c
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM e p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
    AND p.product_id = c.product_id AND p.event_timestamp >= c.event_timestamp
    AND p.event_timestamp <= c.event_timestamp + INTERVAL 1 HOUR)"""
