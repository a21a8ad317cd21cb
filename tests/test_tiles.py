"""Distributed tiles equal a single-partition NTILE, for any n and any partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators.tiles import add_ntiles, sort_key


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 23, 200, 1001])
@pytest.mark.parametrize("ranges", [None, 1, 7])
def test_matches_ntile(spark, n, ranges):
    rnd = random.Random(n)
    # Made-up customers: many ties on value, a few NULL values and one NULL id.
    data = [(None if i == 0 else i, None if rnd.random() < 0.05 else rnd.randint(1, 4))
            for i in range(n)]
    df = spark.createDataFrame(data, "user_id long, v long").repartition(3)
    key = sort_key((F.col("v"), True, True), (F.col("user_id"), True, True))
    got = add_ntiles(df, {"t": key}, 5, ranges=ranges)
    want = df.withColumn("t", F.ntile(5).over(
        Window.orderBy(F.asc_nulls_first("v"), F.asc_nulls_first("user_id"))))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_descending_nulls_last(spark):
    data = [(i, None if i % 7 == 0 else i % 5) for i in range(1, 60)]
    df = spark.createDataFrame(data, "user_id long, v long")
    key = sort_key((F.col("v"), False, False), (F.col("user_id"), True, True))
    got = add_ntiles(df, {"t": key}, 5, ranges=6)
    want = df.withColumn("t", F.ntile(5).over(Window.orderBy(F.desc_nulls_last("v"), "user_id")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_tile_sizes_differ_by_at_most_one(spark):
    df = spark.range(0, 1234).withColumnRenamed("id", "user_id").withColumn("v", F.lit(1))
    got = add_ntiles(df, {"t": sort_key((F.col("v"), True, True), (F.col("user_id"), True, True))},
                     5, ranges=12)
    sizes = [r["count"] for r in got.groupBy("t").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
