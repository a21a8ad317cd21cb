"""Typed review dates, checked case by case and against a plain Python reading."""

import datetime as dt
import re

from pyspark.sql import functions as F

from basketry.functions.dates import parse_typed_date
from basketry.sources.tables import read_one

CASES = {
    "2024-03-04": dt.date(2024, 3, 4), "2024-03-04 23:59:59": dt.date(2024, 3, 4),
    "2024-03-04T10:11:12.123456": dt.date(2024, 3, 4), " 2024-03-04 ": dt.date(2024, 3, 4),
    "04/03/2024": dt.date(2024, 3, 4), "4/3/2024 10:11": dt.date(2024, 3, 4),
    "04.03.2024": dt.date(2024, 3, 4), "04-03-2024": dt.date(2024, 3, 4),
    "13-03-2024": dt.date(2024, 3, 13), "2024-02-29": dt.date(2024, 2, 29),
    "2023-02-29": None, "31/02/2024": None, "03/13/2024": None, "n/a": None, "": None,
    "0000-00-00": None, "0000-01-01": None, "04/03/24": None, "2024-13-01": None, None: None,
}


def python_reading(text):
    if text is None:
        return None
    part = re.split(r"[ T]", text.strip(), maxsplit=1)[0]
    m = re.fullmatch(r"(\d{4,})-(\d{1,2})-(\d{1,2})", part)
    if m:
        y, mo, d = (int(g) for g in m.groups())
    else:
        m = re.fullmatch(r"(\d{1,2})([/.-])(\d{1,2})\2(\d{4,})", part)
        if not m:
            return None
        d, mo, y = int(m.group(1)), int(m.group(3)), int(m.group(4))
    try:
        return dt.date(y, mo, d) if y >= 1 else None
    except ValueError:
        return None


def test_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "s string")
    got = {r.s: r.d for r in df.select("s", parse_typed_date(F.col("s")).alias("d")).collect()}
    assert got == CASES


def test_whole_review_table_matches_python(spark, odd):
    reviews = read_one(spark, odd, "reviews")
    got = reviews.select("review_date", parse_typed_date(F.col("review_date")).alias("d")).collect()
    bad = [(r.review_date, r.d) for r in got if python_reading(r.review_date) != r.d]
    assert not bad, bad[:5]
