"""Approximate reports stay inside their stated error bounds on the whole tables."""

from pyspark.sql import functions as F

from basketry.operators import approx
from basketry.sources.tables import read_one


def test_daily_active_users_within_five_percent(spark, sf001):
    events = read_one(spark, sf001, "events")
    est = approx.approx_daily_active_users(events)
    exact = (events.groupBy(F.to_date("event_timestamp").alias("day"))
             .agg(F.count_distinct("user_id").alias("exact")))
    worst = (est.join(exact, "day")
             .select(F.max(F.abs(F.col("approx_users") - F.col("exact")) / F.greatest("exact", F.lit(1))))
             .first()[0])
    assert est.count() == exact.count() and worst <= 0.05


def test_order_value_quantiles_rank_error(spark, sf001):
    orders = read_one(spark, sf001, "orders")
    q = approx.approx_order_value_quantiles(orders).first()
    values = sorted(float(r[0]) for r in orders.where(
        F.col("order_status").isin("completed", "processing", "shipped")
        & F.col("total_amount").isNotNull()).select("total_amount").collect())
    n = len(values)
    for prob, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert v in values
        assert sum(x <= v for x in values) >= (prob - 0.01) * n
        assert sum(x < v for x in values) <= (prob + 0.01) * n
    assert q.p50 <= q.p90 <= q.p99


def test_top_viewed_products(spark, sf001):
    events = read_one(spark, sf001, "events")
    views = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = approx.top_viewed_products(events).collect()
    c20 = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.approx_views - exact[r.product_id]) <= 0.001 * total
        assert exact[r.product_id] >= c20 - 0.002 * total
    listed = {r.product_id for r in got}
    assert all(p in listed for p, c in exact.items() if c > c20 + 0.002 * total)
