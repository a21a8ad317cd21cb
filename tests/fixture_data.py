"""A small hand-built shop: every row below is invented for the tests.

Keys are text (U1, P1, O01, ...) to check that operators treat ids as opaque values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

D = Decimal


def day(s):
    return dt.date.fromisoformat(s) if s else None


USERS = [(f"U{i}", f"User {i}", None, None, None, None) for i in range(1, 10)]

PRODUCTS = [
    ("P1", "Laptop", "Electronics", None, D("100"), None),
    ("P2", "Mouse", "Electronics", None, D("20"), None),
    ("P3", "Novel", "Books", None, D("10"), None),
    ("P4", "Atlas", "Books", None, D("30"), None),
    ("P5", "Kite", "Toys", None, D("5"), None),
    ("P6", "Vase", "Home", None, D("15"), None),
]

ORDERS = [
    ("O01", "U1", "2023-12-05", "completed", "100"), ("O02", "U7", "2023-12-31", "completed", "20"),
    ("O03", "U7", "2024-01-01", "shipped", "40"), ("O04", "U2", "2024-01-10", "processing", "10"),
    ("O05", "U5", "2024-01-15", "completed", "30"), ("O06", "U5", "2024-01-20", "shipped", "5"),
    ("O07", "U8", "2024-01-31", "completed", "200"), ("O08", "U3", "2024-02-29", "completed", "20"),
    ("O09", "U6", "2024-02-10", "shipped", "10"), ("O10", "U6", "2024-04-01", "completed", "15"),
    ("O11", "U4", "2024-07-01", "processing", "100"), ("O12", "U8", "2024-07-15", "completed", "50"),
    ("O13", "U8", "2024-08-01", "shipped", "60"), ("O14", "U9", "2024-08-10", "returned", "120"),
    ("O15", "U1", "2023-11-01", "cancelled", "10"),
]

ITEMS = [
    ("I1", "O01", "P1", "U1", 1, "100", "100"), ("I2", "O07", "P1", "U8", 2, "100", "200"),
    ("I3", "O14", "P1", "U9", 1, "100", "100"), ("I4", "O14", "P2", "U9", 1, "20", "20"),
    ("I5", "O03", "P2", "U7", 2, "20", "40"), ("I6", "O05", "P3", "U5", 3, "10", "30"),
    ("I7", "O06", "P5", "U5", 1, "5", "5"),
]

REVIEWS = [
    ("R1", "O14", "P1", "U9", 5.0), ("R2", "O07", "P1", "U8", 4.0), ("R3", "O14", "P2", "U9", 5.0),
    ("R4", "O03", "P2", "U7", 3.0), ("R5", "O02", "P2", "U7", None), ("R6", "O05", "P3", "U5", 3.0),
    ("R7", "O04", "P4", "U2", 2.0),
]

EVENT_TYPES = ["view"] * 16 + ["wishlist"] + ["cart"] * 3 + ["purchase"] * 2 + ["View", None]

USERS_SCHEMA = "user_id string, name string, email string, gender string, city string, signup_date date"
PRODUCTS_SCHEMA = ("product_id string, product_name string, category string, brand string, "
                   "price decimal(18,2), rating double")
ORDERS_SCHEMA = ("order_id string, user_id string, order_date date, order_status string, "
                 "total_amount decimal(18,2)")
ITEMS_SCHEMA = ("order_item_id string, order_id string, product_id string, user_id string, "
                "quantity bigint, item_price decimal(18,2), item_total decimal(18,2)")
REVIEWS_SCHEMA = ("review_id string, order_id string, product_id string, user_id string, "
                  "rating double, review_text string, review_date string")
EVENTS_SCHEMA = ("event_id string, user_id string, product_id string, event_type string, "
                 "event_timestamp timestamp_ntz, received_at timestamp_ntz")


def _money(v):
    return D(v) if v not in (None, "") else None


def shop(spark: SparkSession, dirty: bool = False) -> dict:
    users, orders, items, reviews = list(USERS), list(ORDERS), list(ITEMS), list(REVIEWS)
    if dirty:
        users += [("U1", "User 1 again", None, None, None, None)]
        orders += [("O01", "U1", None, None, None), ("O16", None, None, None, None),
                   ("O17", "U99", None, None, None), (None, "U1", None, None, None)]
        items += [("I8", "O99", None, "U1", 1, "-5", "-5")]
        reviews += [("R8", "O99", "P1", "U1", 0.5), ("R9", None, "P1", "U1", 6.0)]
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    events = [(f"E{i}", "U1", "P1", et, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i))
              for i, et in enumerate(EVENT_TYPES)]
    return {
        "users": spark.createDataFrame(users, USERS_SCHEMA),
        "products": spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
        "orders": spark.createDataFrame(
            [(o, u, day(d), s, _money(a)) for o, u, d, s, a in orders], ORDERS_SCHEMA),
        "order_items": spark.createDataFrame(
            [(i, o, p, u, q, _money(pr), _money(t)) for i, o, p, u, q, pr, t in items], ITEMS_SCHEMA),
        "reviews": spark.createDataFrame(
            [(r, o, p, u, x, None, None) for r, o, p, u, x in reviews], REVIEWS_SCHEMA),
        "events": spark.createDataFrame(events, EVENTS_SCHEMA),
    }
