"""Statistics and reports over the clean sales table.

Scalar statistics (mean, deviation, median) are computed as one-row aggregates and
joined back with an explicit broadcast: a one-row side has a proven size bound, and the
row side is never shuffled for it. Grouped statistics use partial (map-side)
aggregation, so a hot locality or month is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.schema import SALE_COLUMNS


def value_counts(df: DataFrame, keys, value: str) -> DataFrame:
    """How often each ``value`` occurs per group of ``keys``, as ``rows``.

    Exact medians start here: equal values, such as round prices, are merged in a shuffle
    spread over all values, so a hot group reaches its last task as one row per value.
    """
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows"))


def counted_median(value: str | Column) -> Column:
    """Exact median over the result of ``value_counts``; null if all values are null."""
    return F.percentile(value, F.lit(0.5), F.col("rows")).cast("double")


def fill_missing(df: DataFrame) -> DataFrame:
    """Null zoning becomes the text 'None'; null area and price become 0."""
    return df.fillna({"zoning": "None"}).fillna(0.0, subset=["area", "purchase_price"])


def zero_price_sales(df: DataFrame) -> DataFrame:
    return df.where(F.col("purchase_price") == 0)


def _with_price_z(df: DataFrame) -> DataFrame:
    moments = df.agg(
        F.avg("purchase_price").alias("_mean"), F.stddev_pop("purchase_price").alias("_sd")
    )
    z = F.try_divide(F.col("purchase_price") - F.col("_mean"), F.col("_sd"))
    return df.crossJoin(F.broadcast(moments)).withColumn("z_score", z).drop("_mean", "_sd")


def price_outliers(df: DataFrame, z: float = 3.0) -> DataFrame:
    """Rows whose price is ``z`` or more population deviations from the mean.

    A zero deviation gives a null score, so constant prices report nothing.
    """
    return _with_price_z(df).where(F.abs("z_score") >= z)


def drop_price_outliers(df: DataFrame, z: float = 3.0) -> DataFrame:
    """Rows within ``z`` population deviations of the mean; nothing if the deviation is 0."""
    return _with_price_z(df).where(F.abs("z_score") < z).drop("z_score")


def distinct_values(df: DataFrame, cols=("primary_purpose", "zoning")) -> DataFrame:
    """Distinct values of each column, null included, as (column_name, value) rows."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ])
    return df.select(F.inline(pairs)).distinct()


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, row count and cell count."""
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    n_cols = len(df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "cell_count", F.col("row_count") * F.lit(n_cols)
    )
    return columns.crossJoin(F.broadcast(counts)).orderBy("position")


def price_histogram(df: DataFrame, width: float = 50000.0) -> DataFrame:
    """Sales per fixed price bin ``[k * width, (k + 1) * width)``; empty bins omitted."""
    bin_start = (F.floor(F.col("purchase_price") / F.lit(width)) * F.lit(width)).cast("double")
    return (
        df.where(F.col("purchase_price").isNotNull())
        .groupBy(bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )


def median_area(df: DataFrame) -> DataFrame:
    return value_counts(df, [], "area").agg(counted_median("area").alias("median_area"))


def scale_area(df: DataFrame) -> DataFrame:
    """Add ``scaled_area = (area - m) / 1000 + m`` with ``m`` the exact median area."""
    m = median_area(df).withColumnRenamed("median_area", "_m")
    scaled = (F.col("area") - F.col("_m")) / F.lit(1000.0) + F.col("_m")
    return df.crossJoin(F.broadcast(m)).withColumn("scaled_area", scaled).drop("_m")


def address_label(house: Column, street: Column, locality: Column) -> Column:
    """``house street, locality``; null if any part is null."""
    return F.concat(house, F.lit(" "), street, F.lit(", "), locality)


def with_address(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "address", address_label(F.col("house_number"), F.col("street_name"), F.col("locality"))
    )


def tie_break(exclude=(), columns=SALE_COLUMNS) -> list[Column]:
    """All other sale columns ascending with nulls first: a total order up to identity."""
    return [F.col(c).asc_nulls_first() for c in columns if c not in exclude]


def top_sales(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive sales (a distributed top-k, no global sort)."""
    order = [F.col("purchase_price").desc_nulls_last()] + tie_break(("purchase_price",))
    return df.orderBy(*order).limit(k)


def top_sales_by_locality(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive priced sales per locality, ranked from 1.

    The ``rank <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so a hot locality ships at most ``k`` rows per task.
    """
    w = Window.partitionBy("locality").orderBy(
        F.col("purchase_price").desc(), *tie_break(("locality", "purchase_price"))
    )
    ranked = (
        df.where(F.col("locality").isNotNull() & F.col("purchase_price").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    return ranked.select(
        "locality", F.col("rank").cast("int"), "property_id", "sale_counter",
        "contract_date", "purchase_price",
    )


def locality_price_summary(df: DataFrame) -> DataFrame:
    priced = df.where(
        F.col("locality").isNotNull()
        & F.col("contract_date").isNotNull()
        & F.col("purchase_price").isNotNull()
    )
    counts = value_counts(priced, ["locality", F.year("contract_date").alias("contract_year")], "purchase_price")
    return counts.groupBy("locality", "contract_year").agg(
        F.sum("rows").alias("sales"),
        counted_median("purchase_price").alias("median_price"),
        F.min("purchase_price").alias("min_price"),
        F.max("purchase_price").alias("max_price"),
    )


def sales_by_zone_class(df: DataFrame, zone_codes: DataFrame) -> DataFrame:
    """Priced sales and median price per zone class and contract year.

    The zone table is a small fixed dimension; Catalyst broadcasts it from its measured
    size, and falls back to a shuffled join if it ever grows past the threshold.
    """
    priced = df.where(F.col("contract_date").isNotNull() & F.col("purchase_price").isNotNull())
    zones = zone_codes.select(F.col("zone_code"), F.col("zone_class"))
    joined = priced.join(zones, priced["zoning"] == zones["zone_code"], "left")
    counts = value_counts(joined, ["zone_class", F.year("contract_date").alias("contract_year")], "purchase_price")
    return counts.groupBy("zone_class", "contract_year").agg(
        F.sum("rows").alias("sales"),
        counted_median("purchase_price").alias("median_price"),
    )


def zoning_mix_by_locality(df: DataFrame, zone_codes: DataFrame) -> DataFrame:
    """Share of each zone class in the sales of a locality and year.

    Sales without a known zoning form a class of null. Repeated rows count each time.
    """
    known = df.where(F.col("locality").isNotNull() & F.col("contract_date").isNotNull())
    zones = zone_codes.select("zone_code", "zone_class")
    counts = (
        known.join(zones, known["zoning"] == zones["zone_code"], "left")
        .groupBy("locality", F.year("contract_date").alias("contract_year"), "zone_class")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    total = F.sum("sales").over(Window.partitionBy("locality", "contract_year"))
    return counts.withColumn("share", F.col("sales") / total)


def duplicate_sale_report(df: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls equal) that occur more than once."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def approx_distinct_properties(df: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct property ids per locality.

    By default the count is exact and still distributed: distinct (locality, property)
    pairs are removed in a shuffle keyed on the pair, then counted per locality with
    partial aggregation, so no locality's ids are gathered in one task. A HyperLogLog
    sketch (``rsd``) is cheaper but cannot bound the error of small localities, where
    one register collision already moves the count by more than 5%.
    """
    rows = df.where(F.col("locality").isNotNull() & F.col("property_id").isNotNull())
    if rsd is not None:
        return rows.groupBy("locality").agg(
            F.approx_count_distinct("property_id", rsd).alias("approx_properties")
        )
    pairs = rows.select("locality", "property_id").distinct()
    return pairs.groupBy("locality").agg(F.count(F.lit(1)).alias("approx_properties"))


def approx_price_deciles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Price deciles per contract year from a mergeable quantile sketch (rank error 1/accuracy)."""
    qs = F.array(*[F.lit(q / 10) for q in range(1, 10)])
    priced = df.where(F.col("contract_date").isNotNull() & F.col("purchase_price").isNotNull())
    return priced.groupBy(F.year("contract_date").alias("contract_year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("purchase_price", qs, accuracy).alias("deciles"),
    )
