"""Search-area filters over the clean sales table.

Each filter is a plain predicate, so Catalyst fuses them into one ``Filter`` and pushes
the comparisons on plain columns into the Parquet scan. A criterion that is falsy
(``None``, ``0``, an empty list) is off and adds nothing to the plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def include_predicate(col: str, values) -> Column | None:
    """Exact, case-sensitive allow-list; a null value fails it."""
    if not values:
        return None
    return F.col(col).isin(list(values))


def exclude_predicate(col: str, values) -> Column | None:
    """Exact deny-list; a null value passes it (plain ``~isin`` would drop nulls)."""
    if not values:
        return None
    return ~F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def range_predicate(col: str, lo=None, hi=None) -> Column | None:
    """Inclusive bounds, each off when falsy; an active bound drops nulls."""
    parts = []
    if lo:
        parts.append(F.col(col) >= F.lit(lo))
    if hi:
        parts.append(F.col(col) <= F.lit(hi))
    return reduce(lambda a, b: a & b, parts) if parts else None


def _date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range_predicate(start=None, end=None, col: str = "contract_date") -> Column | None:
    return range_predicate(col, _date(start), _date(end))


def _apply(df: DataFrame, predicate: Column | None) -> DataFrame:
    return df if predicate is None else df.where(predicate)


def filter_include(df: DataFrame, col: str, values) -> DataFrame:
    return _apply(df, include_predicate(col, values))


def filter_exclude(df: DataFrame, col: str, values) -> DataFrame:
    return _apply(df, exclude_predicate(col, values))


def filter_numeric_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    return _apply(df, range_predicate(col, lo, hi))


def filter_date_range(df: DataFrame, start=None, end=None) -> DataFrame:
    return _apply(df, date_range_predicate(start, end))


@dataclass(frozen=True)
class SearchCriteria:
    """One buyer's search area. Every criterion is optional and off when falsy."""

    localities: tuple = ()
    streets: tuple = ()
    include_purposes: tuple = ()
    exclude_zonings: tuple = ()
    exclude_purposes: tuple = ()
    post_code_min: int | None = None
    post_code_max: int | None = None
    price_min: float | None = None
    price_max: float | None = None
    area_min: float | None = None
    area_max: float | None = None
    start_date: str | dt.date | None = None
    end_date: str | dt.date | None = None

    def predicate(self) -> Column | None:
        parts = [
            include_predicate("locality", self.localities),
            include_predicate("street_name", self.streets),
            range_predicate("area", self.area_min, self.area_max),
            range_predicate("post_code", self.post_code_min, self.post_code_max),
            range_predicate("purchase_price", self.price_min, self.price_max),
            exclude_predicate("zoning", self.exclude_zonings),
            date_range_predicate(self.start_date, self.end_date),
            exclude_predicate("primary_purpose", self.exclude_purposes),
            include_predicate("primary_purpose", self.include_purposes),
        ]
        parts = [p for p in parts if p is not None]
        return reduce(lambda a, b: a & b, parts) if parts else None


def search_area(df: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Rows meeting every active criterion, as one combined filter."""
    return _apply(df, criteria.predicate())
