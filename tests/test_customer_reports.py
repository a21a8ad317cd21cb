"""RFM and cohort reports against the same figures worked out customer by customer in Python."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from basketry.plans import reports

QUALIFYING = {"completed", "processing", "shipped"}


def half_up(value, places):
    return float(Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    orders = spark.read.parquet(f"{root}/web_orders.parquet").collect()
    by_user = defaultdict(list)
    for order in orders:
        if order.order_status in QUALIFYING:
            by_user[order.user_id].append(order)
    return root, orders, by_user


def tiles(rows, key):
    """Position-based fifths: the first len % 5 of them get one row more."""
    ordered, out, at = sorted(rows, key=key), {}, 0
    for tile in range(5):
        size = len(ordered) // 5 + (tile < len(ordered) % 5)
        out.update({row[0]: tile + 1 for row in ordered[at:at + size]})
        at += size
    return out


def test_rfm_scores_and_summary(spark, shop):
    root, orders, by_user = shop
    last = max(o.order_date for o in orders if o.order_date)
    rows = []
    for user, own in by_user.items():
        dates = [o.order_date for o in own if o.order_date]
        amounts = [o.total_amount for o in own if o.total_amount is not None]
        rows.append((user, (last - max(dates)).days if dates else None,
                     len({o.order_id for o in own}), sum(amounts) if amounts else None))
    by_id = lambda r: (r[0] is not None, r[0] or 0)
    low_first = lambda i: lambda r: (r[i] is not None, r[i] or 0, by_id(r))
    r = tiles(rows, lambda x: (x[1] is None, -(x[1] or 0), by_id(x)))
    f, m = tiles(rows, low_first(2)), tiles(rows, low_first(3))
    got = {x.user_id: x for x in reports.rfm_segments(spark, root).collect()}
    assert len(got) == len(rows)
    for user, recency, frequency, monetary in rows:
        x = got[user]
        assert (x.recency, x.frequency, x.monetary) == (recency, frequency, monetary)
        assert (x.r_score, x.f_score, x.m_score) == (r[user], f[user], m[user])
    sizes = Counter(x.segment for x in got.values())
    assert {x.segment: x.customer_count for x in reports.rfm_segment_summary(spark, root).collect()} == sizes
    known = Counter(x.segment for x in got.values() if x.user_id is not None)
    for x in reports.rfm_segment_share(spark, root).collect():
        assert x.customer_count == known[x.segment]
        assert x.share_pct == half_up(Decimal(100 * known[x.segment]) / sum(known.values()), 1)


def test_segment_rules(spark, shop):
    champions = [x for x in reports.rfm_segments(spark, shop[0]).collect() if x.segment == "Champions"]
    assert champions and all(x.r_score >= 4 and x.f_score >= 4 for x in champions)


def test_cohorts(spark, shop):
    root, _, by_user = shop
    first = {u: min((o.order_date for o in own if o.order_date), default=None) for u, own in by_user.items()}
    label = lambda d: d and f"{d:%Y-%m}"
    got = {x.user_id: x.cohort_month for x in reports.cohort_assignment(spark, root).collect()}
    assert got == {u: label(d) for u, d in first.items()}
    sizes = Counter(label(d) for u, d in first.items() if u is not None)
    found = {x.cohort_month: x.cohort_users for x in reports.cohort_sizes(spark, root).collect()}
    assert {k: n for k, n in found.items() if n} == sizes
    active, activity = defaultdict(set), Counter()
    for user, own in by_user.items():
        for order in own if user is not None else []:
            start, day = first[user], order.order_date
            offset = None if day is None else 12 * (day.year - start.year) + day.month - start.month
            active[label(start), offset].add(user)
            activity[user, label(start), label(day), offset] += 1
    assert Counter(tuple(x) for x in reports.cohort_activity(spark, root).collect()) == activity
    assert {(x.cohort_month, x.month_number): x.active_users
            for x in reports.cohort_active_users(spark, root).collect()} == {
                k: len(users) for k, users in active.items()}
    wanted = {(c, n): half_up(Decimal(100 * len(users)) / sizes[c], 1)
              for (c, n), users in active.items() if c and n is not None and n <= 6}
    assert {(x.cohort_month, x.month_number): x.retention_pct
            for x in reports.cohort_retention(spark, root).collect()} == wanted
    for row in reports.cohort_retention_matrix(spark, root).collect():
        assert [row[f"month_{n}"] for n in range(6)] == [wanted.get((row.cohort_month, n)) for n in range(6)]
