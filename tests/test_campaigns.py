"""Cohort revenue and win-back lists against plain Python over the same rows."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from basketry.plans import reports
from basketry.sources.tables import read_one

QUALIFYING = ("completed", "processing", "shipped")


def share(part, whole):
    return float((Decimal(part) * 100 / Decimal(whole)).quantize(Decimal("0.1"), ROUND_HALF_UP))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_revenue(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = [o for o in read_one(spark, root, "orders").collect()
            if o.order_status in QUALIFYING and o.user_id is not None and o.order_date]
    first = {}
    for o in rows:
        first[o.user_id] = min(first.get(o.user_id, o.order_date), o.order_date)
    people, revenue = defaultdict(set), defaultdict(list)
    for o in rows:
        start = first[o.user_id]
        key = (start.strftime("%Y-%m"),
               12 * (o.order_date.year - start.year) + o.order_date.month - start.month)
        people[key].add(o.user_id)
        revenue[key] += [o.total_amount] if o.total_amount is not None else []
    want = set()
    for (cohort, month), users in people.items():
        own, base = [sum(r) if r else None for r in (revenue[cohort, month], revenue[cohort, 0])]
        want.add((cohort, month, len(users), len(people[cohort, 0]),
                  share(len(users), len(people[cohort, 0])), own,
                  share(own, base) if own is not None and base else None))
    assert {tuple(r) for r in reports.cohort_revenue_retention(spark, root).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_win_back_list(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    emails, orders, spent = defaultdict(set), defaultdict(set), defaultdict(lambda: defaultdict(Decimal))
    for u in read_one(spark, root, "users").where("email IS NOT NULL").collect():
        emails[u.user_id].add(u.email)
    for o in read_one(spark, root, "orders").collect():
        if o.order_status in QUALIFYING:
            orders[o.order_id].add(o.user_id)
    category = {p.product_id: p.category for p in read_one(spark, root, "products").collect()}
    for i in read_one(spark, root, "order_items").where("order_id IS NOT NULL").collect():
        if category.get(i.product_id) is not None:
            for user in orders.get(i.order_id, ()):
                spent[user][category[i.product_id]] += i.item_total or 0
    want = {s.user_id: (s.recency, s.frequency, s.monetary,
                        min(spent[s.user_id], key=lambda c: (-spent[s.user_id][c], c), default=None))
            for s in reports.rfm_segments(spark, root).collect()
            if s.segment == "At Risk" and s.user_id is not None and emails[s.user_id]}
    got = reports.win_back_campaign(spark, root).collect()
    assert {r.user_id: (r.recency, r.frequency, r.monetary, r.top_category) for r in got} == want
    assert len(got) == len(want) and all(r.email in emails[r.user_id] for r in got)
