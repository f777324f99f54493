"""Typing, date rules and normalisation of parsed sale records.

All steps are column expressions over the record table (no shuffles). The order of the
steps matters and follows the published extract: type values, apply the date rules,
convert hectares, title-case text, and only then turn empty strings into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.calendar import as_date
from deedflow.functions.text import empty_to_null, title_case
from deedflow.functions.values import (
    normalize_day_month_year, to_date_yyyymmdd, to_double_strict, to_int_strict,
)
from deedflow.schema import CLEAN_SALES, TITLE_CASE_COLUMNS

DATE_COLUMNS = ["contract_date", "settlement_date"]

# Reasons a sale line does not reach the clean table, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
NO_VALID_CONTRACT_DATE = "no_valid_contract_date"
AFTER_AS_OF = "after_as_of"
BEFORE_EARLIEST = "before_earliest"


def normalize_archived_date(df: DataFrame, col: str = "contract_date") -> DataFrame:
    """Rewrite ``D/M/YYYY`` contract dates as ``YYYYMMDD``; other text passes through."""
    return df.withColumn(col, normalize_day_month_year(F.col(col)))


def coerce_dates(df: DataFrame) -> DataFrame:
    """Contract and settlement dates from ``YYYYMMDD`` text; anything invalid is null."""
    return df.withColumns({c: to_date_yyyymmdd(F.col(c)) for c in DATE_COLUMNS})


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Price and area as doubles, post code as an int; text that is not a plain number is null."""
    return df.withColumns({
        "purchase_price": to_double_strict(F.col("purchase_price")),
        "area": to_double_strict(F.col("area")),
        "post_code": to_int_strict(F.col("post_code")),
    })


def hectares_to_sqm(df: DataFrame) -> DataFrame:
    """Multiply area by 10,000 where the area type is exactly 'H'. Apply once only:
    the area type is left as it was."""
    area = F.when(F.col("area_type") == "H", F.col("area") * F.lit(10000.0)).otherwise(F.col("area"))
    return df.withColumn("area", area)


def title_case_text(df: DataFrame, cols=TITLE_CASE_COLUMNS) -> DataFrame:
    return df.withColumns({c: title_case(F.col(c)) for c in cols})


def future_test(as_of) -> Column:
    """True when the contract is on or before the run date; null dates fail."""
    return F.coalesce(F.col("contract_date") <= F.lit(as_date(as_of)), F.lit(False))


def early_test(earliest) -> Column:
    """True when the contract is on or after ``earliest``; null dates pass."""
    return F.coalesce(F.col("contract_date") >= F.lit(as_date(earliest)), F.lit(True))


def drop_future_contracts(df: DataFrame, as_of) -> DataFrame:
    return df.where(future_test(as_of))


def drop_early_contracts(df: DataFrame, earliest) -> DataFrame:
    return df.where(early_test(earliest))


def rejection_reason(as_of, earliest, filter_future: bool = True, filter_early: bool = True) -> Column:
    """The first rule that removes a typed sale record, or null when it is kept.

    Needs ``parsed`` (enough fields) and a typed ``contract_date``.
    """
    reason = F.when(~F.col("parsed"), F.lit(TOO_FEW_FIELDS))
    if filter_future:
        reason = reason.when(F.col("contract_date").isNull(), F.lit(NO_VALID_CONTRACT_DATE))
        reason = reason.when(F.col("contract_date") > F.lit(as_date(as_of)), F.lit(AFTER_AS_OF))
    if filter_early:
        reason = reason.when(F.col("contract_date") < F.lit(as_date(earliest)), F.lit(BEFORE_EARLIEST))
    return reason


def nullify_empty(df: DataFrame) -> DataFrame:
    """Every empty string becomes null."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: empty_to_null(F.col(c)) for c in text})


def conform_columns(df: DataFrame, typed: bool = False, keep=()) -> DataFrame:
    """The 20 clean columns in order (plus ``keep``), adding absent ones as null.

    With ``typed`` the columns are cast to the clean table's types, otherwise they stay text.
    """
    cols = []
    for field in CLEAN_SALES.fields:
        dtype = field.dataType if typed else "string"
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(dtype).alias(field.name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(field.name))
    return df.select(*keep, *cols)


def type_records(records: DataFrame) -> DataFrame:
    return coerce_numbers(coerce_dates(records))


def normalise_records(typed: DataFrame) -> DataFrame:
    """Hectares, title case and empty-to-null, in that order."""
    return nullify_empty(title_case_text(hectares_to_sqm(typed)))

