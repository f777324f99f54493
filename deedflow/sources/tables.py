"""Readers for the landed tables, always with a declared schema.

Tables live as ``<data_dir>/<name>.parquet``. Reading with the declared schema keeps
column pruning and filter pushdown intact and fails fast if a file drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.RELEASE_LINES).parquet(table_path(data_dir, "release_lines"))


def read_release_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.RELEASE_ARCHIVES).parquet(table_path(data_dir, "release_archives"))


def read_sale_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.CLEAN_SALES).parquet(table_path(data_dir, "sale_extract"))


def read_zone_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.ZONE_CODES).parquet(table_path(data_dir, "zone_codes"))


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.DISTRICTS).parquet(table_path(data_dir, "districts"))
