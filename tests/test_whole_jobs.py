"""Whole jobs: every result is stored and equals the report of the same name."""

import os
import shutil

import pytest

from basketry.plans import jobs, reports


@pytest.fixture(scope="module")
def source(odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    for name in os.listdir(odd):
        if name.startswith("web_"):
            shutil.copyfile(os.path.join(odd, name), folder / name)  # without a read-only mode
    return str(folder)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job,count", [("shop_analysis_run", 7), ("chart_data_run", 5)])
def test_results_equal_the_reports(spark, source, job, count):
    written = getattr(jobs, job)(spark, source).collect()
    assert len(written) == count
    for result in written:
        stored = spark.read.parquet(result.path)
        assert stored.count() == result.row_count > 0
        assert rows(stored) == rows(getattr(reports, result.result)(spark, source)), result.result


def test_changed_files_are_loaded_again(spark, source):
    before = jobs.stored_tables(spark, source).orders
    assert jobs.stored_tables(spark, source).orders.inputFiles() == before.inputFiles()
    fewer = spark.read.parquet(f"{source}/web_orders.parquet").limit(50).toPandas()
    fewer.to_parquet(f"{source}/web_orders.parquet", index=False)
    assert jobs.stored_tables(spark, source).orders.count() == 50
    assert before.count() > 50
