"""Streaming jobs over the landed release lines, run until all landed data is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow.jobs import params as P
from deedflow.session import new_work_dir
from deedflow.sources.tables import table_path
from deedflow.streaming import landing


def landing_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines and count them per landing day."""
    work = new_work_dir(spark, "landing_daily_counts")
    return landing.landing_daily_counts(spark, table_path(data_dir, "release_lines"), work)


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines and count clean sales per contract month."""
    work = new_work_dir(spark, "streaming_monthly_sales")
    return landing.monthly_sales_counts(
        spark, table_path(data_dir, "release_lines"), work, P.RUN_DATE, P.EARLIEST
    )


def incremental_release_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines into the clean table, restartably."""
    work = new_work_dir(spark, "incremental_release_ingest")
    landing.ingest_release_lines(
        spark, table_path(data_dir, "release_lines"), work, P.RUN_DATE, P.EARLIEST
    )
    return landing.current_sales(spark, work)
