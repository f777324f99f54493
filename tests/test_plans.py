"""Plan checks: Python runs only in the unzip step, filters reach the scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deedflow.jobs import analysis, extract
from deedflow.operators import cleaning

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    extract.cleaning_audit, extract.union_layouts, extract.release_line_counts,
    analysis.market_trend, analysis.sale_points, analysis.market_trend_by_locality,
    analysis.rolling_mean_price, analysis.top_sales_by_locality, analysis.resale_intervals,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_search_filters_reach_the_scan(spark, sf001):
    plan = _plan(analysis.search_area(spark, sf001))
    assert "PushedFilters: [IsNotNull(area), IsNotNull(post_code), IsNotNull(purchase_price)" in plan


def test_sale_line_prefix_reaches_the_scan(spark, sf001):
    plan = _plan(extract.parse_current_records(spark, sf001))
    assert "StringStartsWith(line,B;)" in plan or "StartsWith(line" in plan


def test_normalize_archived_date_operator(spark):
    df = spark.createDataFrame([("5/3/1995",), ("19900101",), ("31/02/1995",)], "contract_date string")
    got = [r[0] for r in cleaning.normalize_archived_date(df).collect()]
    assert got == ["19950305", "19900101", "31/02/1995"]
    assert cleaning.normalize_archived_date(df).select(F.col("contract_date")).count() == 3


def test_monthly_series_read_their_input_once(spark, sf0001):
    for job in (analysis.market_trend, analysis.market_trend_by_locality, analysis.daily_median_calendar):
        frame = job(spark, sf0001)
        frame.collect()
        final = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert final.count("FileScan parquet") == 1
