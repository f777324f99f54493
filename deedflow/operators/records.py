"""Turning landed text lines into sale and legal-description records.

Lines are ``;``-separated with no quoting. Only lines starting with exactly ``B;``
(sale) or ``C;`` (legal description) are records. A sale line is in one of two
layouts, told apart by field 2: the archived layout (1990 to 2001) has a source code
made of letters there, the current layout a numeric property id.

Everything here is a projection or filter over the line table, so it runs as one
narrow, codegen'd stage right after the scan; ``startswith`` filters reach Parquet.
Every column of the input other than ``line`` is carried along as provenance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.barrier import materialize_columns
from deedflow.functions.text import split_semicolons, strip_fields, strip_space
from deedflow.functions.values import normalize_day_month_year

# Archived-layout test on field 2: only letters. The stated intent also counts codes
# such as VALNET1 as archived; ``LETTERS_AND_DIGITS`` recovers those.
LETTERS_ONLY = r"^\p{L}+$"
LETTERS_AND_DIGITS = r"^\p{L}[\p{L}\p{Nd}]*$"
HAS_DIGIT = r"\p{Nd}"

CURRENT_MIN_FIELDS = 25
ARCHIVED_MIN_FIELDS = 18
LEGAL_MIN_FIELDS = 6

# 0-based field positions of the current layout.
CURRENT_FIELDS = {
    "district_code": 1, "property_id": 2, "sale_counter": 3, "download_datetime": 4,
    "property_name": 5, "unit_number": 6, "house_number": 7, "street_name": 8,
    "locality": 9, "post_code": 10, "area": 11, "area_type": 12, "contract_date": 13,
    "settlement_date": 14, "purchase_price": 15, "zoning": 16, "nature_of_property": 17,
    "primary_purpose": 18, "strata_lot_number": 19, "dealing_number": 23,
}

# 0-based field positions of the archived layout; the other columns do not exist.
ARCHIVED_FIELDS = {
    "district_code": 1, "property_id": 4, "unit_number": 5, "house_number": 6,
    "street_name": 7, "locality": 8, "post_code": 9, "contract_date": 10,
    "purchase_price": 11, "legal_description": 12, "area": 13, "area_type": 14,
    "zoning": 17,
}

# Text columns of a parsed sale record, in the order of the union of both layouts.
RECORD_COLUMNS = [
    "district_code", "property_id", "sale_counter", "download_datetime", "property_name",
    "unit_number", "house_number", "street_name", "locality", "post_code", "area",
    "area_type", "contract_date", "settlement_date", "purchase_price", "zoning",
    "nature_of_property", "primary_purpose", "strata_lot_number", "dealing_number",
    "legal_description",
]

LEGAL_KEY = ["district_code", "property_id", "sale_counter"]


def _carried(df: DataFrame) -> list[str]:
    dropped = ("line", "record_type", "fields", "n_fields", "source", "layout")
    return [c for c in df.columns if c not in dropped]


def route_records(lines: DataFrame) -> DataFrame:
    """Keep lines starting with exactly ``B;`` or ``C;`` and tag their record type."""
    routed = lines.where(F.col("line").startswith("B;") | F.col("line").startswith("C;"))
    cols = [c for c in lines.columns if c != "line"]
    return routed.select(*cols, F.substring("line", 1, 1).alias("record_type"), "line")


def sale_fields(line: Column) -> Column:
    """Fields of a sale line, each stripped of surrounding white space."""
    return split_semicolons(strip_fields(line))


def split_fields(routed: DataFrame) -> DataFrame:
    """Split routed lines on ``;``; sale-line fields are stripped, legal-line fields not."""
    fields = F.when(F.col("record_type") == "B", sale_fields(F.col("line"))).otherwise(
        split_semicolons(F.col("line"))
    )
    cols = [c for c in routed.columns if c != "line"]
    return routed.select(*cols, fields.alias("fields")).withColumn(
        "n_fields", F.size("fields")
    )


def layout_of(fields: Column, archived_pattern: str = LETTERS_ONLY) -> Column:
    """'archived' when field 2 exists, is non-empty and matches the pattern, else 'current'."""
    archived = F.coalesce(F.get(fields, 2).rlike(archived_pattern), F.lit(False))
    return F.when(archived, F.lit("archived")).otherwise(F.lit("current"))


def detect_layout(split: DataFrame, archived_pattern: str = LETTERS_ONLY) -> DataFrame:
    sales = split.where(F.col("record_type") == "B")
    return sales.withColumn("source", F.get("fields", 2)).withColumn(
        "layout", layout_of(F.col("fields"), archived_pattern)
    )


def _current_columns(fields: Column) -> list[Column]:
    return [F.get(fields, CURRENT_FIELDS[c]).alias(c) for c in CURRENT_FIELDS]


def _archived_value(fields: Column, name: str) -> Column:
    if name not in ARCHIVED_FIELDS:
        return F.lit(None).cast("string")
    value = F.get(fields, ARCHIVED_FIELDS[name])
    return normalize_day_month_year(value) if name == "contract_date" else value


def parse_current_records(detected: DataFrame) -> DataFrame:
    """Current-layout sale lines with at least 25 fields, as named text columns."""
    rows = detected.where(
        (F.col("layout") == "current") & (F.col("n_fields") >= CURRENT_MIN_FIELDS)
    )
    return rows.select(*_carried(rows), *_current_columns(F.col("fields")))


def parse_archived_records(detected: DataFrame) -> DataFrame:
    """Archived-layout sale lines with at least 18 fields, as named text columns.

    The contract date is normalised from ``D/M/YYYY`` to ``YYYYMMDD``; columns the
    layout lacks are null.
    """
    rows = detected.where(
        (F.col("layout") == "archived") & (F.col("n_fields") >= ARCHIVED_MIN_FIELDS)
    )
    named = list(ARCHIVED_FIELDS) + [c for c in RECORD_COLUMNS if c not in ARCHIVED_FIELDS]
    return rows.select(
        *_carried(rows),
        *[_archived_value(F.col("fields"), c).alias(c) for c in named],
    )


def parse_legal_records(split: DataFrame) -> DataFrame:
    """Legal-description records from ``C`` lines with at least 6 fields.

    The key (fields 1 to 3) is kept exactly as written, untrimmed; the description
    (field 5) is stripped and may be empty.
    """
    rows = split.where((F.col("record_type") == "C") & (F.col("n_fields") >= LEGAL_MIN_FIELDS))
    f = F.col("fields")
    return rows.select(
        *_carried(rows),
        F.get(f, 1).alias("district_code"),
        F.get(f, 2).alias("property_id"),
        F.get(f, 3).alias("sale_counter"),
        strip_space(F.get(f, 5)).alias("legal_description"),
    )


def legal_records(lines: DataFrame) -> DataFrame:
    """``parse_legal_records`` straight from raw lines."""
    legal_lines = lines.where(F.col("line").startswith("C;"))
    return parse_legal_records(split_fields(route_records(legal_lines)))


def sale_records(lines: DataFrame, archived_pattern: str = LETTERS_ONLY,
                 all_lines: bool = False) -> DataFrame:
    """Every ``B`` line as one record of both layouts, in a single projection.

    Adds ``layout``, ``n_fields``, ``parsed`` (enough fields for its layout) and the
    21 text columns of ``RECORD_COLUMNS``; a column the layout lacks is null. This is
    the union of ``parse_current_records`` and ``parse_archived_records`` (plus the
    unparsed lines) without a second scan or a union. With ``all_lines`` every line
    is kept and ``is_sale`` tells the sale lines apart; the record columns of other
    lines are null.
    """
    is_sale = F.col("line").startswith("B;")
    sales = lines.withColumn("is_sale", is_sale) if all_lines else lines.where(is_sale)
    carried = [c for c in sales.columns if c != "line"]
    fields = sale_fields(F.col("line"))
    if all_lines:
        fields = F.when(F.col("is_sale"), fields)
    with_fields = materialize_columns(sales.select(*carried, "line", fields.alias("fields")))
    f = F.col("fields")
    layout = layout_of(f, archived_pattern)
    if all_lines:
        layout = F.when(F.col("is_sale"), layout)
    staged = with_fields.select(
        *carried, "line", "fields", layout.alias("layout"), F.size(f).alias("n_fields")
    )
    is_current = F.col("layout") == "current"
    enough = F.when(is_current, F.col("n_fields") >= CURRENT_MIN_FIELDS).otherwise(
        F.col("n_fields") >= ARCHIVED_MIN_FIELDS
    )
    cols = []
    for name in RECORD_COLUMNS:
        current = F.get(f, CURRENT_FIELDS[name]) if name in CURRENT_FIELDS else F.lit(None).cast("string")
        cols.append(F.when(is_current, current).otherwise(_archived_value(f, name)).alias(name))
    return staged.select(
        *carried, "line", F.get(f, 2).alias("source"), "layout", "n_fields",
        enough.alias("parsed"), *cols,
    )


def recovered_archived_records(lines: DataFrame) -> DataFrame:
    """Sale lines whose source code mixes letters and digits (such as ``VALNET1``).

    The letters-only layout test sends them to the current parser, which drops or
    misreads them; here they are read with the archived field map instead.
    """
    records = sale_records(lines, archived_pattern=LETTERS_AND_DIGITS)
    return records.where((F.col("layout") == "archived") & F.col("source").rlike(HAS_DIGIT))


def union_layouts(current: DataFrame, archived: DataFrame) -> DataFrame:
    """Stack current and archived records by column name, keeping every row.

    Columns a side lacks are null; ``layout`` tells the sides apart.
    """
    return current.withColumn("layout", F.lit("current")).unionByName(
        archived.withColumn("layout", F.lit("archived")), allowMissingColumns=True
    )
