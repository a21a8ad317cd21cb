"""Whole jobs: setup, analysis and chart data, each one call over the stored tables.

The analysis and chart jobs read the stored tables (loading them first from the raw
folder if that has not been done or files have changed since), write every result table below a fresh
folder of the shared directory, and return one row per result: its name, the question
it answers, its row count and where it was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cohort as C
from basketry.operators import funnel as FN
from basketry.operators import reviews as V
from basketry.operators import rfm as R
from basketry.operators import sales as P
from basketry.session import run_dir
from basketry.sources import ingest as I
from basketry.sources.tables import ShopTables, read_shop_tables, table_paths
from basketry.sources.versions import compare_source


def stored_tables(spark: SparkSession, root: str) -> ShopTables:
    """The stored copy of the tables of ``root``, loaded first unless the last load has them all
    as they are now."""
    store = I.store_dir(spark, root)
    source = compare_source(spark, f"{store}/files", *table_paths(root))
    if source.added or not I.is_loaded(spark, store):
        I.ingest_tables(read_shop_tables(spark, root), store)
        source.note()
    return I.read_stored(spark, store)


def analysis_results(t: ShopTables) -> dict[str, tuple[str, Callable[[], DataFrame]]]:
    """The five business questions, answered by seven reports."""
    def segments():
        return R.customer_segments(t.orders)

    return {
        "funnel_conversion": ("Where do shoppers drop out of the funnel?",
                              lambda: FN.funnel_conversion(t.events, t.orders)),
        "rfm_segment_summary": ("Which customer segments exist and what are they worth?",
                                lambda: R.rfm_summary(segments())),
        "category_performance": ("Which categories sell best?",
                                 lambda: P.category_performance(t.order_items, t.products,
                                                                t.reviews)),
        "top_products": ("Which products earn most?",
                         lambda: P.top_products(t.order_items, t.products, t.reviews)),
        "cohort_retention": ("How many customers come back, month by month?",
                             lambda: C.cohort_retention(t.orders)),
        "rating_band_sales": ("Do better rated products sell more?",
                              lambda: V.rating_band_sales(
                                  V.product_review_stats(t.products, t.reviews, t.order_items))),
        "return_rate_by_band": ("Are poorly rated orders returned more often?",
                                lambda: V.return_rate_by_band(t.reviews, t.orders)),
    }


def chart_results(t: ShopTables) -> dict[str, tuple[str, Callable[[], DataFrame]]]:
    """The data behind the five published figures."""
    def performance():
        return P.category_performance(t.order_items, t.products, t.reviews)

    return {
        "funnel_conversion": ("Funnel bar chart", lambda: FN.funnel_conversion(t.events, t.orders)),
        "rfm_segment_share": ("Segment pie and bar chart", lambda: R.rfm_segment_share(
            R.customer_segments(t.orders))),
        "category_revenue_share": ("Category revenue and share chart",
                                   lambda: P.category_revenue_share(performance())),
        "cohort_retention_matrix": ("Retention heatmap",
                                    lambda: C.cohort_matrix(C.cohort_retention(t.orders))),
        "review_impact": ("Rating band sales and returns chart", lambda: V.review_impact(
            V.rating_band_sales(V.product_review_stats(t.products, t.reviews, t.order_items)),
            V.return_rate_by_band(t.reviews, t.orders))),
    }


def _run(spark: SparkSession, results: dict, out: str) -> DataFrame:
    rows = []
    for name, (question, build) in results.items():
        path = f"{out}/{name}"
        build().write.parquet(path)
        rows.append((name, question, path))
    listing = spark.createDataFrame(rows, "result string, question string, path string")
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("result"), "row_count") for n, _, p in rows]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return listing.join(total, "result").select("result", "question", "row_count", "path")


def shop_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Answer the five business questions from the stored tables in one run."""
    return _run(spark, analysis_results(stored_tables(spark, root)), run_dir(spark, "analysis"))


def chart_data_run(spark: SparkSession, root: str) -> DataFrame:
    """Build the data behind the five published figures from the stored tables."""
    return _run(spark, chart_results(stored_tables(spark, root)), run_dir(spark, "charts"))
