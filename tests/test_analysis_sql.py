"""Each analysis job against its DuckDB statement, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from deedflow.jobs import analysis
from tests.frames import assert_same_rows, duck_rows, spark_rows

CASES = {
    "search_area": analysis.SEARCH_AREA_SQL,
    "filter_include": analysis.FILTER_INCLUDE_SQL,
    "filter_exclude": analysis.FILTER_EXCLUDE_SQL,
    "filter_numeric_range": analysis.FILTER_NUMERIC_RANGE_SQL,
    "filter_date_range": analysis.FILTER_DATE_RANGE_SQL,
    "fill_missing": analysis.FILL_MISSING_SQL,
    "zero_price_sales": analysis.ZERO_PRICE_SALES_SQL,
    "price_outliers": analysis.PRICE_OUTLIERS_SQL,
    "drop_price_outliers": analysis.DROP_PRICE_OUTLIERS_SQL,
    "distinct_values": analysis.DISTINCT_VALUES_SQL,
    "price_histogram": analysis.PRICE_HISTOGRAM_SQL,
    "median_area": analysis.MEDIAN_AREA_SQL,
    "scale_area": analysis.SCALE_AREA_SQL,
    "address_label": analysis.ADDRESS_LABEL_SQL,
    "top_sales": analysis.TOP_SALES_SQL,
    "top_sales_by_locality": analysis.TOP_SALES_BY_LOCALITY_SQL,
    "locality_price_summary": analysis.LOCALITY_PRICE_SUMMARY_SQL,
    "sales_by_zone_class": analysis.SALES_BY_ZONE_CLASS_SQL,
    "duplicate_sale_report": analysis.DUPLICATE_SALE_REPORT_SQL,
    "table_profile": analysis.TABLE_PROFILE_SQL,
    "daily_median_price": analysis.DAILY_MEDIAN_PRICE_SQL,
    "daily_median_calendar": analysis.DAILY_MEDIAN_CALENDAR_SQL,
    "data_horizon": analysis.DATA_HORIZON_SQL,
    "monthly_calendar": analysis.MONTHLY_CALENDAR_SQL,
    "monthly_median_price": analysis.MONTHLY_MEDIAN_PRICE_SQL,
    "monthly_sales_volume": analysis.MONTHLY_SALES_VOLUME_SQL,
    "monthly_price_stats": analysis.MONTHLY_PRICE_STATS_SQL,
    "rolling_median_price": analysis.ROLLING_MEDIAN_PRICE_SQL,
    "rolling_median_volume": analysis.ROLLING_MEDIAN_VOLUME_SQL,
    "flag_provisional": analysis.FLAG_PROVISIONAL_SQL,
    "market_trend": analysis.MARKET_TREND_SQL,
    "market_trend_by_locality": analysis.MARKET_TREND_BY_LOCALITY_SQL,
    "rolling_mean_price": analysis.ROLLING_MEAN_PRICE_SQL,
    "sale_points": analysis.SALE_POINTS_SQL,
    "approx_distinct_properties": analysis.APPROX_DISTINCT_PROPERTIES_SQL,
    "price_per_sqm_trend": analysis.PRICE_PER_SQM_TREND_SQL,
    "resale_intervals": analysis.RESALE_INTERVALS_SQL,
    "zoning_mix_by_locality": analysis.ZONING_MIX_BY_LOCALITY_SQL,
    "strata_price_gap": analysis.STRATA_PRICE_GAP_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf001, name):
    job = getattr(analysis, name)
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(sf001, CASES[name]))


@pytest.mark.parametrize("name", ["market_trend", "sale_points", "top_sales_by_locality",
                                  "zoning_mix_by_locality", "strata_price_gap", "monthly_price_stats"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    job = getattr(analysis, name)
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(odd, CASES[name]))
