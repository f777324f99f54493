"""Writing result tables and reading them back.

Jobs write into a fresh folder of their own under the checkpoint root, so a write
never replaces anything it did not make, and the read-back table cuts the lineage:
later stages and retries start from the written files, not from the landed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

