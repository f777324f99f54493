"""Publishing the clean sales table: fully quoted CSV, and dated snapshots.

The CSV matches the published extract's dialect: a header, every field quoted, a quote
inside text doubled, numbers as plain decimals (never ``1.2E7``), dates as ISO dates
and nulls as empty fields. Spark writes a folder of part files, equal in values to a
single file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.calendar import as_date
from deedflow.functions.text import empty_to_null
from deedflow.functions.values import to_double_strict, to_int_strict
from deedflow.schema import CLEAN_SALES, CSV_HEADERS, SALE_COLUMNS

_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_decimal(c: Column) -> Column:
    """A double as plain decimal text: Spark's shortest digits, with the exponent undone."""
    text = c.cast("string")
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    digits = F.concat(F.regexp_extract(text, _SCIENTIFIC, 2), F.regexp_extract(text, _SCIENTIFIC, 3))
    exp = F.regexp_extract(text, _SCIENTIFIC, 4).cast("int")
    point = exp + F.lit(1)
    n = F.length(digits)
    positive = F.when(
        point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    ).otherwise(F.concat(F.left(digits, point), F.lit("."), F.right(digits, n - point)))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = F.concat(sign, F.when(point > 0, positive).otherwise(negative))
    return F.when(text.rlike(_SCIENTIFIC), expanded).otherwise(text)


def _csv_text(df: DataFrame) -> DataFrame:
    cols = []
    for field in CLEAN_SALES.fields:
        kind = field.dataType.simpleString()
        c = F.col(field.name)
        if kind == "double":
            c = plain_decimal(c)
        elif kind == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_sales_csv(df: DataFrame, path: str, compression: str | None = None,
                    published_headers: bool = False) -> bool:
    """Write the clean table as CSV to a new folder; writes nothing for an empty table.

    The header holds the column names, or with ``published_headers`` the headers of
    the published extract (``Property ID``, ...). Reading back is by position, so
    either header loads with ``read_sales_csv``.
    """
    if df.isEmpty():
        return False
    text = _csv_text(df)
    if published_headers:
        text = text.toDF(*CSV_HEADERS)
    writer = (
        text.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return True


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a clean-sales CSV folder and restore the declared types.

    Every field is read as text and converted with the strict rules, so a post code
    written as ``2780.0`` still loads; empty text comes back as null.
    """
    text_schema = ", ".join(f"{c} string" for c in SALE_COLUMNS)
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    cols = []
    for field in CLEAN_SALES.fields:
        kind = field.dataType.simpleString()
        c = empty_to_null(F.col(field.name))
        if kind == "double":
            c = to_double_strict(c)
        elif kind == "int":
            c = to_int_strict(c)
        elif kind == "date":
            c = F.try_to_date(c, "yyyy-MM-dd")
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def publish_snapshot(df: DataFrame, root: str, as_of, compression: str = "zstd") -> dict:
    """Publish ``df`` to ``root/snapshot_date=YYYYMMDD`` and ``root/latest``.

    Publishing replaces the same day's snapshot and the latest copy, by design (an
    empty input leaves two empty copies), and never touches the snapshots of other
    days. Returns the two folders.
    """
    stamp = as_date(as_of).strftime("%Y%m%d")
    folders = {
        "snapshot": f"{root.rstrip('/')}/snapshot_date={stamp}",
        "latest": f"{root.rstrip('/')}/latest",
    }
    df.write.mode("overwrite").option("compression", compression).parquet(folders["snapshot"])
    # The latest copy is made from the stored snapshot, so the input runs only once.
    dated = df.sparkSession.read.schema(df.schema).parquet(folders["snapshot"])
    dated.write.mode("overwrite").option("compression", compression).parquet(folders["latest"])
    return folders


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CLEAN_SALES).parquet(folder)
