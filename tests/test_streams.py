"""Streams give the batch result whatever the batch sizes, and survive a restart."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deedflow.jobs import params as P
from deedflow.plans import extract
from deedflow.sources.tables import read_release_lines
from deedflow.streaming import landing


def _land_in_files(lines, folder, pieces):
    """Write the lines as ``pieces`` files, in landing-time order, one file at a time."""
    order = Window.orderBy("landed_at", "archive", "member", "line_no")
    ranked = lines.withColumn("_piece", F.ntile(pieces).over(order))
    paths = []
    for i in range(1, pieces + 1):
        path = f"{folder}/part{i:03d}"
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landing_files(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    lines = read_release_lines(spark, sf001)
    parts = _land_in_files(lines, f"{folder}/parts", 6)
    return lines, parts


def _flat(spark, parts, folder):
    """Land the part files as plain files in one folder, as a landing zone would."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        for j, f in enumerate(sorted(glob.glob(f"{part}/*.parquet"))):
            shutil.copy(f, f"{folder}/lines_{i:03d}_{j}.parquet")
    return folder


@pytest.mark.parametrize("per_batch", [1, 4])
def test_incremental_ingest_equals_batch(spark, landing_files, scratch, per_batch):
    lines, parts = landing_files
    source = _flat(spark, parts, f"{scratch}/landing")
    landing.ingest_release_lines(spark, source, f"{scratch}/state", P.RUN_DATE, P.EARLIEST, per_batch)
    got = landing.current_sales(spark, f"{scratch}/state")
    want = extract.clean_sales(lines, P.RUN_DATE, P.EARLIEST)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_restart_from_checkpoint(spark, landing_files, scratch):
    lines, parts = landing_files
    source = f"{scratch}/landing"
    state = f"{scratch}/state"
    _flat(spark, parts[:2], source)
    landing.ingest_release_lines(spark, source, state, P.RUN_DATE, P.EARLIEST, 1)
    monthly_first = landing.monthly_sales_counts(spark, source, f"{scratch}/monthly", P.RUN_DATE, P.EARLIEST, 1)
    monthly_first.count()
    for i, part in enumerate(parts[2:], start=2):
        for j, f in enumerate(sorted(glob.glob(f"{part}/*.parquet"))):
            shutil.copy(f, f"{source}/lines_{i:03d}_{j}.parquet")
    landing.ingest_release_lines(spark, source, state, P.RUN_DATE, P.EARLIEST, 2)
    got = landing.current_sales(spark, state)
    want = extract.clean_sales(lines, P.RUN_DATE, P.EARLIEST)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    monthly = landing.monthly_sales_counts(spark, source, f"{scratch}/monthly", P.RUN_DATE, P.EARLIEST, 2)
    kept = extract.sale_outcomes(lines, P.RUN_DATE, P.EARLIEST).where("reason IS NULL")
    batch = kept.groupBy(F.last_day("contract_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("sales"), F.count("purchase_price").alias("priced_sales"))
    assert monthly.exceptAll(batch).count() == 0 and batch.exceptAll(monthly).count() == 0


def test_daily_landing_counts_equal_batch(spark, landing_files, scratch):
    lines, parts = landing_files
    source = _flat(spark, parts, f"{scratch}/landing")
    got = landing.landing_daily_counts(spark, source, f"{scratch}/daily", 2)
    want = landing.daily_landing_counts(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _batch_upsert(lines):
    from deedflow.operators import legal, records

    kept = extract.sale_outcomes(lines, P.RUN_DATE, P.EARLIEST).where(
        "reason IS NULL AND layout = 'current'")
    lookup = legal.last_legal_description(records.legal_records(lines))
    cleaned = extract.attach_and_finish(kept, lookup, keep=["district_code", *legal.LANDED_ORDER])
    return extract.upsert_latest_sales(cleaned)


@pytest.mark.parametrize("per_batch,buckets", [(1, 4), (4, 64)])
def test_merge_latest_sales_equals_batch(spark, landing_files, scratch, per_batch, buckets):
    lines, parts = landing_files
    source = _flat(spark, parts, f"{scratch}/landing")
    landing.merge_latest_sales(spark, source, f"{scratch}/merged", P.RUN_DATE, P.EARLIEST,
                               buckets=buckets, files_per_batch=per_batch)
    got = landing.latest_sales(spark, f"{scratch}/merged")
    want = _batch_upsert(lines)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_latest_sales_resumes(spark, landing_files, scratch):
    lines, parts = landing_files
    source = _flat(spark, parts[:3], f"{scratch}/landing")
    state = f"{scratch}/merged"
    landing.merge_latest_sales(spark, source, state, P.RUN_DATE, P.EARLIEST, buckets=8, files_per_batch=1)
    _flat(spark, parts, source)
    landing.merge_latest_sales(spark, source, state, P.RUN_DATE, P.EARLIEST, buckets=8, files_per_batch=2)
    got = landing.latest_sales(spark, state)
    want = _batch_upsert(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
