"""Each single-stage extract job against the plain-Python model, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from deedflow.jobs import extract as jobs
from deedflow.sources.tables import read_release_lines
from tests.frames import assert_same_rows, spark_rows

PROV = ["archive", "member", "line_no", "landed_at"]


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return [
        ((r.landed_at, r.archive, r.member, r.line_no), r.line)
        for r in read_release_lines(spark, sf001).collect()
    ]


def _prov(order):
    landed_at, archive, member, line_no = order
    return (archive, member, line_no, landed_at)


def test_route_records(spark, sf001, rows):
    want = [_prov(o) + (line[0], line) for o, line in rows if line.startswith(("B;", "C;"))]
    assert_same_rows(spark_rows(jobs.route_records(spark, sf001)),
                     (PROV + ["record_type", "line"], want))


def test_split_fields(spark, sf001, rows):
    want = []
    for o, line in rows:
        if line.startswith("B;"):
            fields = [p.strip() for p in line.split(";")]
        elif line.startswith("C;"):
            fields = line.split(";")
        else:
            continue
        want.append(_prov(o) + (line[0], fields, len(fields)))
    assert_same_rows(spark_rows(jobs.split_fields(spark, sf001)),
                     (PROV + ["record_type", "fields", "n_fields"], want))


def test_detect_layout(spark, sf001, rows):
    want = []
    for o, line in rows:
        if line.startswith("B;"):
            parts = [p.strip() for p in line.split(";")]
            source = parts[2] if len(parts) > 2 else None
            layout = "archived" if source and source.isalpha() else "current"
            want.append(_prov(o) + (source, len(parts), layout))
    assert_same_rows(spark_rows(jobs.detect_layout(spark, sf001)),
                     (PROV + ["source", "n_fields", "layout"], want))
