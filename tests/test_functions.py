"""Column expressions against Python's own string and number rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deedflow.functions.calendar import first_weekly_release, provisional_cutoff
from deedflow.functions.text import strip_fields, strip_space, title_case
from deedflow.functions.values import (
    normalize_day_month_year, to_date_yyyymmdd, to_double_strict, to_int_strict,
)
from deedflow.sources.storage import plain_decimal

TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ \u00e9\u00c9'-3 ;\t\u00a0\u2003\x1cOo\u00fc\u01c6\u01c4")), max_size=20)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_title_case_matches_python(spark, values):
    assert _apply(spark, values, title_case) == [v.title() for v in values]


def test_title_case_examples(spark):
    values = ["O'DWYER ST", "3RD AVE", "de-la-vere rd", "BELLE ÉPINE", "", None, "st mary's"]
    assert _apply(spark, values, title_case) == [
        "O'Dwyer St", "3Rd Ave", "De-La-Vere Rd", "Belle Épine", "", None, "St Mary'S",
    ]


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_strip_matches_python(spark, values):
    assert _apply(spark, values, strip_space) == [v.strip() for v in values]
    joined = _apply(spark, values, strip_fields)
    assert joined == [";".join(p.strip() for p in v.split(";")) for v in values]


def test_dates(spark):
    values = ["20231102", "20231399", "20230231", "2023110", "", None, "2023-11-02", "00010101"]
    assert _apply(spark, values, to_date_yyyymmdd) == [
        dt.date(2023, 11, 2), None, None, None, None, None, None, dt.date(1, 1, 1),
    ]
    archived = ["5/3/1995", "05/03/1995", "31/02/1995", "19950305", "", "5/3/95"]
    assert _apply(spark, archived, normalize_day_month_year) == [
        "19950305", "19950305", "31/02/1995", "19950305", "", "5/3/95",
    ]


def test_numbers(spark):
    values = ["800000", "1.5", ".5", "-2e3", "POA", "1,234,000", "NA", "NaN", "inf", "12D",
              "0x1p3", "", None, "2783.0", "1e400"]
    assert _apply(spark, values, to_double_strict) == [
        800000.0, 1.5, 0.5, -2000.0, None, None, None, None, None, None, None, None, None,
        2783.0, None,
    ]
    assert _apply(spark, ["2783", "2783.0", "2783.5", "99999999999", "x"], to_int_strict) == [
        2783, 2783, None, None, None,
    ]


@pytest.mark.parametrize("value", [1.2e7, 12345678.9, -1.5e-5, 0.0, 2534.0000000000005, 1e21, 9.99e-7])
def test_plain_decimal_round_trips(spark, value):
    df = spark.createDataFrame([(value,)], "x double")
    text = df.select(plain_decimal(F.col("x"))).collect()[0][0]
    assert "E" not in text and float(text) == value


def test_calendar_rules():
    assert first_weekly_release(2024) == dt.date(2024, 1, 1)
    assert provisional_cutoff(dt.date(2024, 6, 12)) == dt.date(2024, 3, 5)
