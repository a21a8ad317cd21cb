"""Sliding one-hour product view windows, on events whose windows are known by hand."""

import datetime as dt

from basketry import schema as S
from basketry.operators.clickstream import rolling_product_views


def test_each_view_counts_in_four_clock_aligned_windows(spark):
    t = dt.datetime.fromisoformat
    rows = [
        (1, 7, 100, "view", t("2024-05-01 10:07:00"), t("2024-05-01 10:07:05")),
        (2, 8, 100, "view", t("2024-05-01 10:15:00"), t("2024-05-01 10:16:00")),
        # Not a view, and a view without a product: both left out.
        (3, 7, 100, "cart", t("2024-05-01 10:08:00"), t("2024-05-01 10:08:01")),
        (4, None, None, "view", t("2024-05-01 10:09:00"), t("2024-05-01 10:09:01")),
    ]
    events = spark.createDataFrame(rows, S.EVENTS)
    got = sorted((r.window_start.strftime("%H:%M"), r.window_end.strftime("%H:%M"),
                  r.product_id, r.views)
                 for r in rolling_product_views(events).collect())
    assert got == [("09:15", "10:15", 100, 1), ("09:30", "10:30", 100, 2),
                   ("09:45", "10:45", 100, 2), ("10:00", "11:00", 100, 2),
                   ("10:15", "11:15", 100, 1)]
