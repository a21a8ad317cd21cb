"""Exact results on the hand-built shop: fan-out, tile ties, all six segments, band
edges, the year boundary, NULLs, and every quality check firing on the dirty copy."""

import pytest

from basketry.operators import funnel, quality, reviews, sales
from tests.fixture_data import shop


@pytest.fixture(scope="module")
def t(spark):
    return shop(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel_conversion_rounds_half_to_even(t):
    got = rows(funnel.funnel_conversion(t["events"], t["orders"]))
    assert got == [(1, "View", 16, 100.0), (2, "Wishlist", 1, 6.2), (3, "Cart", 3, 18.8),
                   (4, "Purchase", 2, 12.5), (5, "Completed Order", 7, 43.8)]


def test_category_performance_both_weightings(t):
    joined = rows(sales.category_performance(t["order_items"], t["products"], t["reviews"]))
    assert joined == [("Electronics", 4, 17, 980.0, 60.0, 4.3, 5), ("Books", 1, 3, 30.0, 10.0, 3.0, 1),
                      ("Toys", 1, 1, 5.0, 5.0, None, 0)]
    natural = rows(sales.category_performance(t["order_items"], t["products"], t["reviews"],
                                              weighting="natural"))
    assert natural == [("Electronics", 4, 7, 460.0, 68.0, 4.25, 5),
                       ("Books", 1, 3, 30.0, 10.0, 3.0, 1), ("Toys", 1, 1, 5.0, 5.0, None, 0)]


def test_top_products(t):
    assert rows(sales.top_products(t["order_items"], t["products"], t["reviews"])) == [
        ("Laptop", "Electronics", 8, 800.0, 4.5), ("Mouse", "Electronics", 9, 180.0, 4.0),
        ("Novel", "Books", 3, 30.0, 3.0), ("Kite", "Toys", 1, 5.0, None)]


def test_rating_band_sales_on_band_edges(t):
    stats = reviews.product_review_stats(t["products"], t["reviews"], t["order_items"])
    assert rows(reviews.rating_band_sales(stats)) == [
        ("5star (4.5-5.0)", 1, 8.0, 800.0, 6.0), ("4star (4.0-4.4)", 1, 9.0, 180.0, 6.0),
        ("3star (3.0-3.9)", 1, 3.0, 30.0, 1.0), ("1-2star (<3.0)", 1, None, None, 1.0)]


def test_return_rate_by_band(t):
    got = {r[0]: r[1:] for r in rows(reviews.return_rate_by_band(t["reviews"], t["orders"]))}
    assert got == {"5star (4.5-5.0)": (1, 2, 200.0), "1-2star (<3.0)": (2, 0, 0.0),
                   "3star (3.0-3.9)": (2, 0, 0.0), "4star (4.0-4.4)": (1, 0, 0.0)}
    natural = {r[0]: r[1:] for r in rows(
        reviews.return_rate_by_band(t["reviews"], t["orders"], weighting="natural"))}
    assert natural["5star (4.5-5.0)"] == (1, 1, 100.0)


def test_quality_report_clean_is_all_zero(t):
    got = rows(quality.quality_report(t["users"], t["orders"], t["order_items"], t["reviews"]))
    assert [r[1] for r in got] == [0] * 9 and {r[2] for r in got} == {"OK"}


def test_quality_report_dirty(spark):
    d = shop(spark, dirty=True)
    got = rows(quality.quality_report(d["users"], d["orders"], d["order_items"], d["reviews"]))
    assert got == [
        ("NULL user_id in orders", 1, "WARN: 1"), ("NULL product_id in order_items", 1, "WARN: 1"),
        ("Duplicate order_id", 2, "WARN: 2"), ("Duplicate user_id", 1, "WARN: 1"),
        ("Orphan orders (no user)", 2, "WARN: 2"), ("Orphan order_items (no order)", 1, "WARN: 1"),
        ("Orphan reviews (no order)", 2, "WARN: 2"), ("Negative item_total", 1, "WARN: 1"),
        ("Rating out of range (reviews)", 2, "WARN: 2")]


def test_quarantine_flags_each_rule(spark, tmp_path):
    d = shop(spark, dirty=True)
    q = quality.quarantine_bad_rows(d, str(tmp_path / "q"))
    got = {(r.table_name, r.row_id, r.rule) for r in q.collect()}
    assert ("orders", None, "null_key") in got
    assert ("orders", "O01", "duplicate_key") in got
    assert ("orders", "O17", "orphan:user_id") in got
    assert ("order_items", "I8", "negative_item_total") in got
    assert ("reviews", "R9", "orphan:order_id") in got
    clean_orders = spark.read.parquet(str(tmp_path / "q" / "clean" / "orders"))
    assert clean_orders.where("order_id = 'O02'").count() == 1
    assert clean_orders.where("order_id = 'O01'").count() == 0
