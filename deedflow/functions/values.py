"""Strict conversions from record text to typed values.

Invalid text becomes null instead of failing the job. The guards are regular
expressions because Spark's own casts are either strict (ANSI mode throws) or too
lenient (``try_cast('12D' AS DOUBLE)`` gives 12).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional point and more digits (or a point and
# digits), then an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EIGHT_DIGITS = r"^[0-9]{8}$"
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

_INT_MIN = -(2 ** 31)
_INT_MAX = 2 ** 31 - 1


def to_date_yyyymmdd(c: Column) -> Column:
    """Exactly eight digits forming a valid calendar date, else null."""
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))


def normalize_day_month_year(c: Column) -> Column:
    """Rewrite ``D/M/YYYY`` (one or two digit day and month) as ``YYYYMMDD`` text.

    Anything that is not such a valid date passes through unchanged, including
    eight-digit text, impossible dates such as 31/02/1995 and empty text.
    """
    parsed = F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d/M/yyyy"))
    return F.coalesce(F.date_format(parsed, "yyyyMMdd"), c)


def to_double_strict(c: Column) -> Column:
    """A plain, finite number as a double, else null (``POA``, ``1,234,000``, ``NaN``)."""
    value = F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_int_strict(c: Column) -> Column:
    """A plain number that is whole and within int range as an int, else null."""
    value = to_double_strict(c)
    whole = (value == F.floor(value)) & value.between(_INT_MIN, _INT_MAX)
    return F.when(whole, value.cast("int"))
