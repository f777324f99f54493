"""Jobs that judge prices: comparable sales, price index, price model and turning points."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from deedflow.jobs import params as P
from deedflow.operators import comparables, land, price_index, price_model, turning_points
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table
from deedflow.sources.tables import read_sale_extract


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the number and median price of comparable sales in the year before."""
    return comparables.comparable_sales(read_sale_extract(spark, data_dir))


def repeat_sale_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price index from properties sold more than once."""
    return price_index.repeat_sale_index(read_sale_extract(spark, data_dir))


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated prices of the newer sales.

    The fitted model is saved in the job's folder, under ``model``, and the estimates come
    from the saved copy; their error per year is written beside it, under ``errors``.
    """
    work = new_work_dir(spark, "sale_price_model")
    sales = read_sale_extract(spark, data_dir)
    model = price_model.fit_price_model(sales, P.VALUATION_START)
    if model is not None:
        model.write().save(f"{work}/model")
        model = PipelineModel.load(f"{work}/model")
    estimated = price_model.estimate_prices(sales, model, P.VALUATION_START).select(
        "property_id", "sale_counter", "contract_date", "purchase_price", "estimated_price")
    write_table(price_model.valuation_error(estimated), f"{work}/errors")
    return estimated


def trend_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches between the turning points of each locality's price trend."""
    return turning_points.trend_turning_points(read_sale_extract(spark, data_dir))


def same_land_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property numbers grouped by the land that they stand for."""
    return land.same_land_properties(read_sale_extract(spark, data_dir))


COMPARABLE_SALES_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS id FROM sale_extract),
m AS (
  SELECT a.id, count(*) AS comparables, median(b.purchase_price) AS price
  FROM s a JOIN s b
    ON a.locality = b.locality AND a.primary_purpose IS NOT DISTINCT FROM b.primary_purpose
    AND b.area BETWEEN a.area / 2 AND a.area * 2
    AND a.contract_date - b.contract_date BETWEEN 1 AND 365 AND b.purchase_price > 0
  GROUP BY 1
)
SELECT property_id, sale_counter, locality, contract_date, purchase_price,
       coalesce(comparables, 0) AS comparables, price AS comparable_median_price
FROM s LEFT JOIN m USING (id)
"""
