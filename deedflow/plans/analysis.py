"""Composed analysis pipelines over the clean sales table.

``market_trend`` is the flagship: search, fill, one partial aggregation by month, a
gap-free calendar join and two rolling medians over the (small) monthly series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators import stats, trends
from deedflow.operators.search import SearchCriteria, search_area


def searched_sales(sales: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """The search area with missing zoning, area and price filled, ready for statistics."""
    return stats.fill_missing(search_area(sales, criteria))


def _trend(filled: DataFrame, as_of, keys=()) -> DataFrame:
    keys = list(keys)
    monthly = trends.monthly_aggregate(
        filled,
        [
            stats.counted_median("purchase_price").alias("median_price"),
            F.sum("rows").alias("sales"),
        ],
        keys=keys,
        fill={"sales": 0},
        counted="purchase_price",
    )
    out = (
        monthly.withColumn("rolling_median_price", trends.rolling_median("median_price", 6, keys))
        .withColumn("rolling_median_sales", trends.rolling_median("sales", 6, keys, require_all=False))
    )
    out = trends.flag_provisional(out, as_of)
    return out.select(
        *keys, "month_end", "median_price", "sales", "rolling_median_price",
        "rolling_median_sales", "provisional",
    )


def market_trend(sales: DataFrame, criteria: SearchCriteria, as_of) -> DataFrame:
    """Per month of the search area: median price, volume, six-month rolling medians
    and a provisional flag for months whose sales are likely still arriving."""
    return _trend(searched_sales(sales, criteria), as_of)


def market_trend_by_locality(sales: DataFrame, as_of) -> DataFrame:
    """``market_trend`` for every locality at once, each over its own month span."""
    filled = stats.fill_missing(
        sales.where(F.col("locality").isNotNull() & F.col("contract_date").isNotNull())
    )
    return _trend(filled, as_of, keys=["locality"])


def sale_points(sales: DataFrame, criteria: SearchCriteria, rows: int = 45) -> DataFrame:
    """Per searched sale: date, price, zoning, area, scaled area, address and the
    trailing mean price of the last ``rows`` sales in date order."""
    filled = searched_sales(sales, criteria)
    scaled = stats.scale_area(filled)
    trended = trends.rolling_mean_price(scaled, rows=rows).withColumnRenamed(
        "rolling_mean_price", "trend_price"
    )
    return stats.with_address(trended).select(
        "property_id", "sale_counter", "contract_date", "purchase_price", "zoning", "area",
        "scaled_area", "address", "trend_price",
    )


def price_per_sqm_trend(sales: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Monthly exact median price per square metre of the search area, with its
    six-month rolling median, over sales with a positive price and area."""
    priced = searched_sales(sales, criteria).where(
        (F.col("area") > 0) & (F.col("purchase_price") > 0)
    )
    monthly = trends.monthly_aggregate(
        priced.withColumn("_psm", F.col("purchase_price") / F.col("area")),
        [F.count(F.lit(1)).alias("sales"), F.median("_psm").cast("double").alias("median_price_per_sqm")],
        fill={"sales": 0},
    )
    return monthly.withColumn(
        "rolling_median_price_per_sqm", trends.rolling_median("median_price_per_sqm", 6)
    ).select("month_end", "sales", "median_price_per_sqm", "rolling_median_price_per_sqm")
