"""Plan shape: built-in expressions only, no raw many-to-many join, no single-task window
over customers, filters and columns pushed into the Parquet scans."""

import re

from pyspark.sql import functions as F
from basketry.operators.tiles import add_ntiles, sort_key, with_position
from basketry.plans import reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf001):
    for name in ("category_performance", "rfm_segment_summary", "cohort_retention",
                 "funnel_conversion", "return_rate_by_band", "customer_360"):
        text = plan(getattr(reports, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_sales_never_join_lines_to_reviews(spark, sf001):
    df = reports.category_performance(spark, sf001)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("Join") <= 4
    assert df.collect()


def test_product_figures_shuffle_one_row_per_product(spark, sf001):
    for name in ("top_products", "product_review_stats", "rating_band_sales", "review_impact"):
        text = plan(getattr(reports, name)(spark, sf001))
        assert "hashpartitioning(product_id" in text or "Broadcast" in text, name
        assert not re.search(r"hashpartitioning\(product_id#\d+L?, order_id", text), name


def test_status_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(reports.cohort_retention(spark, sf001))
    assert "PushedFilters: [In(order_status" in text
    assert "ReadSchema: struct<user_id:bigint,order_date:date,order_status:string>" in text


def test_positions_gather_only_one_row_per_range(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "user_id")
    text = plan(with_position(df, F.struct("user_id"), ranges=10))
    # What meets in one task is counted per range before.
    gathered = [line for line in text.splitlines() if "SinglePartition" in line]
    assert gathered and "hashpartitioning(_range" in text


def test_tiles_compare_rows_with_tile_ends(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "user_id").withColumn("v", F.col("user_id") % 3)
    text = plan(add_ntiles(df, {"t": sort_key((F.col("v"), True, True), (F.col("user_id"), True, True))}, 5))
    assert "Exchange" not in text and "Sort" not in text and "Join" not in text


def test_audits_scan_each_table_once(spark, sf001):
    for name, tables in (("constraint_audit", 6), ("data_quality_report", 4)):
        assert plan(getattr(reports, name)(spark, sf001)).count("FileScan parquet") == tables, name
