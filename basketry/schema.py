"""Declared schemas and keys of the six shop tables.

Every column is nullable: the tables arrive raw, and bad rows are found by the quality
checks rather than rejected on load. Money is exact decimal, so sums do not depend on the
order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(18, 2)

USERS = StructType([
    StructField("user_id", LongType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("gender", StringType()),
    StructField("city", StringType()),
    StructField("signup_date", DateType()),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("brand", StringType()),
    StructField("price", MONEY),
    StructField("rating", DoubleType()),
])

ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("user_id", LongType()),
    StructField("order_date", DateType()),
    StructField("order_status", StringType()),
    StructField("total_amount", MONEY),
])

ORDER_ITEMS = StructType([
    StructField("order_item_id", LongType()),
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("user_id", LongType()),
    StructField("quantity", LongType()),
    StructField("item_price", MONEY),
    StructField("item_total", MONEY),
])

# Reviews arrive with the date as typed; the stored table holds it as a date.
REVIEWS_RAW = StructType([
    StructField("review_id", LongType()),
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("user_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("review_text", StringType()),
    StructField("review_date", StringType()),
])

REVIEWS = StructType([f if f.name != "review_date" else StructField("review_date", DateType())
                      for f in REVIEWS_RAW.fields])

EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("user_id", LongType()),
    StructField("product_id", LongType()),
    StructField("event_type", StringType()),
    StructField("event_timestamp", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
])

# What products cost the shop over time; not part of the six tables that loads keep.
PRODUCT_COSTS = StructType([
    StructField("cost_id", LongType()),
    StructField("product_id", LongType()),
    StructField("valid_from", DateType()),
    StructField("unit_cost", MONEY),
])

TABLE_NAMES = ("users", "products", "orders", "order_items", "reviews", "events")

RAW_SCHEMAS = {
    "users": USERS, "products": PRODUCTS, "orders": ORDERS,
    "order_items": ORDER_ITEMS, "reviews": REVIEWS_RAW, "events": EVENTS,
}

STORED_SCHEMAS = dict(RAW_SCHEMAS, reviews=REVIEWS)

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("orders", "user_id", "users", "user_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "user_id", "users", "user_id"),
    ("reviews", "order_id", "orders", "order_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("events", "user_id", "users", "user_id"),
    ("events", "product_id", "products", "product_id"),
)
