"""Every report against its reference SQL, run by DuckDB over the same Parquet files."""

import pytest

from basketry.plans import reports, streams
from basketry.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duck_rows, duck_types

ORDERED = {"cohort_retention", "funnel_stages", "funnel_conversion", "rfm_segment_summary",
           "top_products", "top_products_natural", "data_quality_report"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    cols, rows = duck_rows(root, REFERENCE_SQL[name])
    module = streams if name.startswith("stream_") else reports
    report = getattr(module, name)(spark, root)
    assert [t for _, t in report.dtypes] == duck_types(root, REFERENCE_SQL[name])
    assert_same_rows(report, cols, rows, ordered=name in ORDERED)
