"""Time series over sales: daily and monthly statistics, calendars and rolling windows.

Plan shape: one partial aggregation of the sale rows by day or month (the only step
whose cost grows with the data), the gaps filled from that result itself, and windows over
the resulting series. A monthly
series has a few hundred rows per key, so its windows are cheap. The only window over
individual sales, ``rolling_mean_price``, and the per-property lag of
``resale_intervals`` run in fixed-size blocks of one global order, so neither funnels
all sales, or all sales of a hot property, into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.calendar import as_date, provisional_cutoff_col
from deedflow.operators.stats import counted_median, tie_break, value_counts


def _dated(df: DataFrame, date_col: str = "contract_date") -> DataFrame:
    return df.where(F.col(date_col).isNotNull())


def month_calendar(df: DataFrame, date_col: str = "contract_date", keys=()) -> DataFrame:
    """Every month from the earliest to the latest date (per key), as month start and end.

    The calendar is built from month starts and only then mapped to month ends, so
    short months never skip. Per key, the span is bounded by the date range, not by
    the number of sales.
    """
    keys = list(keys)
    span = _dated(df, date_col).groupBy(*keys).agg(
        F.trunc(F.min(date_col), "month").alias("_lo"), F.trunc(F.max(date_col), "month").alias("_hi")
    )
    months = span.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return months.withColumn("month_end", F.last_day("month_start"))


def monthly_calendar(df: DataFrame) -> DataFrame:
    return month_calendar(df).select("month_start", "month_end")


def fill_calendar(aggregated: DataFrame, freq: str = "month", date_col: str | None = None,
                  keys=(), fill: dict | None = None) -> DataFrame:
    """Give a daily or monthly aggregate a row for every period between its first and last.

    ``aggregated`` has one row per period (``month_end`` for months, ``contract_date``
    for days), optionally per key; missing periods get null values, or ``fill``.
    """
    if freq == "month":
        col = date_col or "month_end"
        start, before, step = F.trunc(col, "month"), lambda c: F.add_months(c, -1), "INTERVAL 1 MONTH"
    elif freq == "day":
        col = date_col or "contract_date"
        start, before, step = F.col(col), lambda c: F.date_sub(c, 1), "INTERVAL 1 DAY"
    else:
        raise ValueError("freq must be 'month' or 'day'")
    # each period stands for itself and the empty ones up to the next, so the input runs once
    following = F.lead(start).over(Window.partitionBy(*keys).orderBy(col))
    periods = F.sequence(start, F.coalesce(before(following), start), F.expr(step))
    spread = aggregated.where(F.col(col).isNotNull()).select("*", periods.alias("_periods")).select(
        *aggregated.columns, F.posexplode("_periods").alias("_after", "_start"))
    values = [F.when(F.col("_after") == 0, F.col(c)).alias(c) for c in aggregated.columns if c not in (*keys, col)]
    period = F.last_day("_start") if freq == "month" else F.col("_start")
    out = spread.select(*keys, period.alias(col), *values)
    return out.fillna(fill) if fill else out


def monthly_aggregate(df: DataFrame, aggs: list[Column], keys=(), fill: dict | None = None,
                      counted: str | None = None) -> DataFrame:
    """Aggregate sales per (keys, month end) over a gap-free calendar.

    The calendar comes from the aggregate's own first and last month. Empty months get
    null aggregates unless ``fill`` gives a value. With ``counted``, ``aggs`` see the value
    counts of that column per month instead of the sales.
    """
    keys = list(keys)
    rows = _dated(df).withColumn("month_end", F.last_day("contract_date"))
    if counted:
        rows = value_counts(rows, [*keys, "month_end"], counted)
    return fill_calendar(rows.groupBy(*keys, "month_end").agg(*aggs), "month", keys=keys, fill=fill)


def monthly_median_price(df: DataFrame) -> DataFrame:
    """Exact median of non-null prices per month end; empty months are null."""
    return monthly_aggregate(
        df, [counted_median("purchase_price").alias("median_price")], counted="purchase_price"
    )


def monthly_sales_volume(df: DataFrame) -> DataFrame:
    """Number of non-null prices per month end; empty months are 0."""
    return monthly_aggregate(
        df, [F.count("purchase_price").alias("sales")], fill={"sales": 0}
    )


def monthly_price_stats(df: DataFrame) -> DataFrame:
    """Monthly median and mean side by side, from one aggregation."""
    return monthly_aggregate(df, [
        counted_median("purchase_price").alias("median_price"),
        (F.sum(F.col("purchase_price") * F.col("rows"))
         / F.sum(F.when(F.col("purchase_price").isNotNull(), F.col("rows")))).alias("mean_price"),
    ], counted="purchase_price")


def strata_price_gap(df: DataFrame) -> DataFrame:
    """Per locality and month, how far the median price of strata lots lies below the others'.

    A strata sale names its strata lot. Every month between a locality's first and last
    priced sale has a row, with counts of 0 and null medians where nothing sold.
    """
    priced = df.where(F.col("locality").isNotNull() & F.col("purchase_price").isNotNull())
    strata = F.coalesce(F.col("strata_lot_number") != "", F.lit(False))

    def of_kind(is_strata: bool, name: str) -> list[Column]:
        kind = F.col("strata") == is_strata
        return [F.sum(F.when(kind, F.col("rows")).otherwise(0)).alias(f"{name}_sales"),
                counted_median(F.when(kind, F.col("purchase_price"))).alias(f"{name}_median_price")]

    counts = value_counts(
        _dated(priced), ["locality", F.last_day("contract_date").alias("month_end"), strata.alias("strata")],
        "purchase_price")
    monthly = counts.groupBy("locality", "month_end").agg(*of_kind(True, "strata"), *of_kind(False, "other"))
    return fill_calendar(
        monthly, "month", keys=["locality"], fill={"strata_sales": 0, "other_sales": 0}
    ).withColumn("price_gap", F.col("other_median_price") - F.col("strata_median_price"))


def rolling_median(value: str, months: int = 6, keys=(), require_all: bool = True) -> Column:
    """Exact median over this and the previous ``months - 1`` rows of a monthly series.

    With ``require_all`` the result is null unless all of them are non-null; otherwise
    it is null only for the first ``months - 1`` rows. ``median`` is not allowed over
    an ordered frame, so ``percentile(x, 0.5)`` is used; it interpolates like median.
    """
    w = Window.partitionBy(*keys).orderBy("month_end").rowsBetween(-(months - 1), 0)
    present = F.count(value).over(w) if require_all else F.count(F.lit(1)).over(w)
    return F.when(present == months, F.percentile(value, F.lit(0.5)).over(w).cast("double"))


def rolling_median_price(monthly: DataFrame, months: int = 6) -> DataFrame:
    return monthly.withColumn("rolling_median_price", rolling_median("median_price", months))


def rolling_median_volume(monthly: DataFrame, months: int = 6) -> DataFrame:
    return monthly.withColumn(
        "rolling_median_sales", rolling_median("sales", months, require_all=False)
    )


def flag_provisional(monthly: DataFrame, as_of) -> DataFrame:
    """Flag months ending after last week's Monday minus 90 days."""
    cutoff = provisional_cutoff_col(F.lit(as_date(as_of)))
    return monthly.withColumn("cutoff", cutoff).withColumn(
        "provisional", F.col("month_end") > F.col("cutoff")
    )


def daily_median_price(df: DataFrame) -> DataFrame:
    """Exact median price and sale count for each contract date that has sales."""
    return value_counts(_dated(df), ["contract_date"], "purchase_price").groupBy("contract_date").agg(
        counted_median("purchase_price").alias("median_price"),
        F.sum("rows").alias("sales"),
    )


def daily_median_calendar(df: DataFrame) -> DataFrame:
    """``daily_median_price`` over every day from the first to the last sale."""
    return fill_calendar(daily_median_price(df), "day", fill={"sales": 0})


def data_horizon(df: DataFrame, days: int = 90) -> DataFrame:
    latest = F.max("contract_date")
    return df.agg(
        latest.alias("latest_contract_date"), F.date_sub(latest, days).alias("horizon_date")
    )


def add_global_position(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row in ``order``, without one-task windows.

    Rows are range-partitioned and sorted on ``order``, numbered inside their partition
    and checkpointed, so the per-partition counts and the row numbers come from one
    materialized copy (also after a lost executor). Each partition's count (one small
    row per partition) gives its starting offset. Ties are identical rows when
    ``order`` covers every column, so they are interchangeable.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Scan position as the last sort key: it lets the range partitioner split a hot
    # group of identical rows across tasks, and identical rows are interchangeable.
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    order = list(order) + [F.col("_salt")]
    ordered = salted.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33)
    tagged = ordered.select(
        *df.columns, F.spark_partition_id().alias("_part"), local.alias("_local")
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # One row per partition: a broadcast bounded by the partition count.
    return tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias("_pos")
    )


def trailing_mean(df: DataFrame, value: str, order: list[Column], rows: int = 45,
                  block: int = 1 << 16, out: str = "rolling_mean") -> DataFrame:
    """Mean of ``value`` over each row and the ``rows - 1`` rows before it in ``order``.

    Null for the first ``rows - 1`` rows. Rows are numbered globally and cut into
    blocks of ``block`` rows; the last ``rows - 1`` rows of each block also go to the
    next block (one ``explode``, no second pass), so every block is windowed
    independently and in parallel, and the copies are dropped afterwards.
    """
    if block < rows:
        raise ValueError("block must hold at least one full window")
    positioned = add_global_position(df, order)
    own = F.floor(F.col("_pos") / F.lit(block))
    tail = F.col("_pos") % F.lit(block) >= F.lit(block - (rows - 1))
    blocks = F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))
    spread = positioned.withColumn("_own", own).withColumn("_blk", F.explode(blocks))
    w = Window.partitionBy("_blk").orderBy("_pos").rowsBetween(-(rows - 1), 0)
    mean = F.when(F.count(F.lit(1)).over(w) == rows, F.avg(value).over(w))
    return (
        spread.withColumn(out, mean)
        .where(F.col("_blk") == F.col("_own"))
        .drop("_blk", "_own", "_pos")
    )


def previous_row(df: DataFrame, order: list[Column], group: list[str], cols: list[str],
                 block: int = 1 << 16) -> DataFrame:
    """Add ``previous_<col>`` from the row before in ``order`` when it has the same ``group``.

    A lag per group that never gathers a group in one task: rows are numbered in one
    global order (``order`` must start with the ``group`` columns), cut into blocks,
    and the last row of each block is also sent to the next block.
    """
    positioned = add_global_position(df, order)
    own = F.floor(F.col("_pos") / F.lit(block))
    tail = F.col("_pos") % F.lit(block) == F.lit(block - 1)
    blocks = F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))
    spread = positioned.withColumn("_own", own).withColumn("_blk", F.explode(blocks))
    w = Window.partitionBy("_blk").orderBy("_pos")
    same = F.lit(True)
    for g in group:
        same = same & F.lag(F.col(g)).over(w).eqNullSafe(F.col(g))
    prev = {f"previous_{c}": F.when(same, F.lag(F.col(c)).over(w)) for c in cols}
    return (
        spread.withColumns(prev)
        .where(F.col("_blk") == F.col("_own"))
        .drop("_blk", "_own", "_pos")
    )


def resale_intervals(df: DataFrame) -> DataFrame:
    """Consecutive distinct sales of each property: days between them and price change.

    Sales are distinct (property, contract date, price) triples with a known date and a
    price above zero, which stands for a missing one; the first sale of a property has no row.
    """
    sales = (
        df.where(F.col("property_id").isNotNull() & F.col("contract_date").isNotNull()
                 & (F.col("purchase_price") > 0))
        .select("property_id", "contract_date", "purchase_price")
        .distinct()
    )
    order = [F.col("property_id").asc(), F.col("contract_date").asc(),
             F.col("purchase_price").asc_nulls_first()]
    with_prev = previous_row(sales, order, ["property_id"], ["contract_date", "purchase_price"])
    return with_prev.where(F.col("previous_contract_date").isNotNull()).select(
        "property_id", "contract_date", "purchase_price", "previous_contract_date",
        F.col("previous_purchase_price").alias("previous_price"),
        F.datediff("contract_date", "previous_contract_date").alias("days_since_previous"),
        (F.col("purchase_price") - F.col("previous_purchase_price")).alias("price_change"),
    )


def rolling_mean_price(df: DataFrame, rows: int = 45, block: int = 1 << 16) -> DataFrame:
    """Trailing mean price of the last ``rows`` sales in contract-date order.

    Order: contract date, then every other sale column ascending with nulls first.
    """
    order = [F.col("contract_date").asc_nulls_first()] + tie_break(("contract_date",))
    return trailing_mean(df, "purchase_price", order, rows, block, out="rolling_mean_price")
