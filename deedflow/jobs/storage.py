"""Publishing jobs over the clean sales table (``sale_extract``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow.jobs import params as P
from deedflow.schema import CLEAN_SALES
from deedflow.session import new_work_dir
from deedflow.sources import storage
from deedflow.sources.tables import read_sale_extract


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as a fully quoted CSV and load it back with the declared schema."""
    folder = new_work_dir(spark, "csv_round_trip")
    if not storage.write_sales_csv(read_sale_extract(spark, data_dir), folder):
        return spark.createDataFrame([], CLEAN_SALES)
    return storage.read_sales_csv(spark, folder)


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run date's snapshot and the latest copy; return the latest copy."""
    root = new_work_dir(spark, "publish_snapshot")
    folders = storage.publish_snapshot(read_sale_extract(spark, data_dir), root, P.RUN_DATE)
    return storage.read_snapshot(spark, folders["latest"])
