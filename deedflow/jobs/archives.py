"""Extract jobs that start from the landed zip files (``release_archives``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow.jobs import params as P
from deedflow.plans import extract
from deedflow.session import new_work_dir
from deedflow.sources import archives
from deedflow.sources.publish import write_table
from deedflow.sources.tables import read_release_archives


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.scan_archives(read_release_archives(spark, data_dir))


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip-named files directly inside a landing drop folder."""
    return _scanned(spark, data_dir).select("path", "archive", "drop_id", "length")


def select_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed releases due for ingest by the release calendar."""
    return archives.select_releases(
        _scanned(spark, data_dir), P.RUN_DATE, P.YEARS_TO_COLLECT, P.RECENT_DAYS_TO_EXCLUDE
    )


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The .dat members of every listed zip, with size and UTF-8 validity."""
    return archives.expand_archives(archives.unpack_archives(_scanned(spark, data_dir), with_lines=False))


def decode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered text lines of every valid member."""
    return archives.decode_lines(archives.unpack_archives(_scanned(spark, data_dir)))


def quarantine_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and members the extract cannot read, written as a reject table."""
    unpacked = archives.unpack_archives(_scanned(spark, data_dir), with_lines=False)
    rejects = archives.quarantine_inputs(unpacked)
    return write_table(rejects, new_work_dir(spark, "quarantine_inputs"))


def clean_sales_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unzip every listed file once into a staging table, write the rejects and the
    clean table from it, and return the clean table."""
    work = new_work_dir(spark, "clean_sales_from_archives")
    return extract.extract_archives(_scanned(spark, data_dir), work, P.RUN_DATE, P.EARLIEST)


def ingest_due_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table from the landed files that are due; no other file is opened or rejected."""
    due = archives.due_releases(
        _scanned(spark, data_dir), P.RUN_DATE, P.YEARS_TO_COLLECT, P.RECENT_DAYS_TO_EXCLUDE)
    return extract.extract_archives(due, new_work_dir(spark, "ingest_due_releases"), P.RUN_DATE, P.EARLIEST)
