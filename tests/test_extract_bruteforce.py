"""The line extract against the plain-Python model, on the sf0.01 and odd tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedflow.jobs import extract as jobs
from deedflow.operators import legal, records
from deedflow.schema import RELEASE_LINES
from deedflow.sources.tables import read_release_lines


def _collected(spark, data_dir):
    rows = read_release_lines(spark, data_dir).collect()
    return [((r.landed_at, r.archive, r.member, r.line_no), r.line) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, _collected(spark, data_dir)


def test_rejected_lines_complete_the_sale_lines(spark, case):
    data_dir, rows = case
    sale_lines = sum(1 for _, line in rows if line.startswith("B;"))
    rejected = jobs.rejected_sale_lines(spark, data_dir)
    clean = jobs.clean_sales_from_lines(spark, data_dir)
    assert rejected.count() + clean.count() == sale_lines
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"too_few_fields", "no_valid_contract_date", "after_as_of", "before_earliest"}


def test_release_line_counts_add_up_to_audit(spark, case):
    data_dir, _ = case
    totals = jobs.release_line_counts(spark, data_dir).agg(
        F.sum("lines"), F.sum("parsed"), F.sum("exported"),
        F.max(F.col("exported") - F.col("parsed")), F.max(F.col("parsed") - F.col("sale_lines")),
    ).collect()[0]
    audit = jobs.cleaning_audit(spark, data_dir).collect()[0]
    assert (totals[0], totals[1], totals[2]) == (audit.lines_read, audit.records_parsed, audit.exported)
    assert totals[3] <= 0 and totals[4] <= 0


def test_conflicting_legal_descriptions(spark):
    # Made-up legal lines in the order in which they are read.
    written = [
        "C;042;7;1;x;LOT 1 DP 1;", "C;042;7;1;x; LOT 2 DP 1 ;", "C;042;7;1;x;LOT 1 DP 1;",
        "C;042;8;1;x;LOT 9 DP 9;", "C;042;8;1;x;LOT 9 DP 9 ;",
        "C;042;9;1;x;LOT 5 DP 5;", "C;042;9;1;x;;", "C;042;9;1;x",
        "C;042;7 ;1;x;LOT 3 DP 1;",
    ]
    landed = dt.datetime(2024, 1, 9)
    lines = spark.createDataFrame([("2023.zip", "a.DAT", i, line, landed) for i, line in enumerate(written)], RELEASE_LINES)
    got = legal.legal_description_conflicts(records.legal_records(lines)).collect()
    assert {tuple(r) for r in got} == {("042", "7", "1", 3, 2, "LOT 1 DP 1"), ("042", "9", "1", 2, 2, "")}
