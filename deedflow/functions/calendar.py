"""Date rules: the release calendar and the provisional-month cutoff.

``as_of`` is always an explicit argument so that a run is reproducible; nothing here
reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_weekly_release(year: int) -> dt.date:
    """First Monday of the weekly calendar: 7 January minus its weekday (Monday = 0)."""
    jan7 = dt.date(year, 1, 7)
    return jan7 - dt.timedelta(days=jan7.weekday())


def provisional_cutoff(as_of: dt.date) -> dt.date:
    """Last week's Monday minus 90 days; months ending after it are incomplete."""
    return as_of - dt.timedelta(days=as_of.weekday() + 7 + 90)


def provisional_cutoff_col(as_of: Column) -> Column:
    """``provisional_cutoff`` as a column expression (Spark's weekday is Monday = 0)."""
    return F.date_sub(as_of, F.weekday(as_of) + F.lit(97))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
