"""Hours and sessions follow the stored clock in any session time zone."""

import datetime as dt

from basketry.operators import clickstream as K

# Made-up events around the hours that a clock change in New York skips or repeats.
TIMES = ["2024-03-10 01:50:00", "2024-03-10 02:05:00", "2024-03-10 02:30:00.000001",
         "2024-03-10 03:10:00", "2024-11-03 00:50:00", "2024-11-03 01:10:00", "2024-11-03 01:50:00",
         "2024-11-03 02:05:00"]


def test_same_rows_across_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(i, 1, 7, "view", dt.datetime.fromisoformat(t)) for i, t in enumerate(TIMES)]
    results = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            events = spark.createDataFrame(rows, "event_id long, user_id long, product_id long, "
                                                 "event_type string, event_timestamp timestamp_ntz")
            results.append([sorted(map(tuple, f(events).collect()), key=str)
                            for f in (K.hourly_event_counts, K.user_sessions)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1]
    assert dt.datetime(2024, 3, 10, 2) in {r[0] for r in results[0][0]}
    assert len(results[0][1]) == 4
