"""Comparable sales: for every sale, the earlier ones nearby that are like it.

A range join on date and area that never writes out its pairs. Both ranges are cut into a
grid: a year of contract dates by a doubling of the area. A sale stands in one cell and is
looked up there; as a comparable it is copied into the cells it can count for, at most two
years by three areas. Cells are dealt into buckets of about ``BUCKET_ROWS`` rows, so a
locality with a large share of all sales is spread over many tasks, and a cell with more
rows than that is cut again by date.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

DAYS = 365
BUCKET_ROWS = 50_000
#: Pairs that a task compares at a time.
_PAIRS = 1 << 22

_PLACE = ["locality", "primary_purpose", "year_cell", "area_cell", "slice"]
_CARRIED = ["property_id", "sale_counter", "locality", "contract_date", "purchase_price"]


def median_of_matches(days: np.ndarray, areas: np.ndarray, known_days: np.ndarray, known_areas: np.ndarray,
                      prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and the median price of each sale's comparables among the known ones.

    The median is NaN where there are none.
    """
    order = np.argsort(prices, kind="stable")
    known_days, known_areas, prices = known_days[order], known_areas[order], prices[order]
    counts, medians = np.zeros(len(days), np.int64), np.full(len(days), np.nan)
    for some in np.array_split(np.arange(len(days)), len(days) * len(prices) // _PAIRS + 1):
        age = days[some, None] - known_days
        area = areas[some, None]
        match = (age >= 1) & (age <= DAYS) & (known_areas >= area / 2) & (known_areas <= area * 2)
        found = np.nonzero(match)[1]  # for each sale in turn, by rising price
        counts[some] = number = match.sum(axis=1)
        first = np.cumsum(number) - number
        has, first, number = some[number > 0], first[number > 0], number[number > 0]
        medians[has] = (prices[found[first + (number - 1) // 2]] + prices[found[first + number // 2]]) / 2
    return counts, medians


def _cell_numbers(rows: pa.Table) -> np.ndarray:
    number = np.zeros(len(rows), np.int64)
    for name in _PLACE:
        codes = np.asarray(rows.column(name).combine_chunks().dictionary_encode(null_encoding="encode").indices)
        number = np.unique(number * (codes.max() + 1) + codes, return_inverse=True)[1]
    return number


def _compare_bucket(rows: pa.Table) -> pa.Table:
    known, days, areas, prices = (
        rows.column(name).to_numpy() for name in ("known", "day", "area", "purchase_price"))
    counts, medians = np.zeros(len(rows), np.int64), np.full(len(rows), np.nan)
    cells = _cell_numbers(rows)
    order = np.lexsort([known, cells])
    for cell in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        own, other = np.split(cell, [len(cell) - np.count_nonzero(known[cell])])
        if len(own) and len(other):
            counts[own], medians[own] = median_of_matches(days[own], areas[own], days[other], areas[other], prices[other])
    return (
        rows.select(_CARRIED).append_column("comparables", pa.array(counts))
        .append_column("comparable_median_price", pa.array(medians, from_pandas=True)).filter(pa.array(~known))
    )


def _cells(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each sale in its own cell, and each comparable in the cells that it can count for."""
    placed = sales.select(*_CARRIED, "primary_purpose", "area", F.unix_date("contract_date").alias("day")).select(
        "*", F.floor(F.col("day") / DAYS).alias("year_cell"), F.floor(F.log2("area")).alias("area_cell"))
    # log2 may round an area just below a power of two up to it: one more cell is harmless
    years = F.sequence(F.floor((F.col("day") + 1) / DAYS), F.floor((F.col("day") + DAYS) / DAYS))
    areas = F.sequence(F.floor(F.log2("area") - 1.000001), F.floor(F.log2("area") + 1.000001))
    known = (
        placed.where("purchase_price > 0").withColumn("year_cell", F.explode(years))
        .withColumn("area_cell", F.explode(areas))
    )
    return placed, known


def comparable_sales(sales: DataFrame) -> DataFrame:
    """Every sale with the number and exact median price of its comparables.

    Comparable are sales of the same locality and primary purpose (two missing purposes are
    the same), contracted 1 to 365 days earlier, of half to twice the area, at a price above
    zero. Every row of ``sales`` gives one row, repeated ones too, and each copy of a
    comparable counts. Sales without a locality, date or positive area have none; an area of
    zero is compared with areas of zero.
    """
    ranged = F.col("locality").isNotNull() & F.col("contract_date").isNotNull() & F.coalesce(
        (F.col("area") > 0) & (F.col("area") < float("inf")), F.lit(False))
    empty_area = F.col("locality").isNotNull() & F.col("contract_date").isNotNull() & F.coalesce(
        F.col("area") == 0, F.lit(False))
    # any area above zero serves to compare the empty ones with each other, in cells of their own
    positive, known = _cells(sales.where(ranged))
    empty, known_empty = _cells(sales.where(empty_area).withColumn("area", F.lit(1.0)))
    apart = F.lit(-(1 << 20)).cast("long")
    placed = positive.union(empty.withColumn("area_cell", apart))
    known = known.union(known_empty.where("area_cell = 0").withColumn("area_cell", apart))

    cell = _PLACE[:-1]
    crowded = write_table(
        known.groupBy(*cell).count().where(F.col("count") > BUCKET_ROWS)
        .select(*[F.col(c).alias(f"_{c}") for c in cell], F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("slices")),
        new_work_dir(sales.sparkSession, "crowded_cells"))

    def with_slices(rows: DataFrame) -> DataFrame:
        same = [rows[c].eqNullSafe(crowded[f"_{c}"]) for c in cell]
        return rows.join(crowded, same, "left").withColumn("slices", F.coalesce("slices", F.lit(1))).drop(
            *[f"_{c}" for c in cell])

    def slice_of(day: Column) -> Column:
        """The slice of the cell's year in which a day lies; days outside give the nearest one."""
        inside = F.least(F.greatest(day - F.col("year_cell") * DAYS, F.lit(0)), F.lit(DAYS - 1))
        return F.floor(inside * F.col("slices") / DAYS).cast("int")

    looked_up = with_slices(placed).withColumn("slice", slice_of(F.col("day"))).withColumn("known", F.lit(False))
    copied = with_slices(known).withColumn(
        "slice", F.explode(F.sequence(slice_of(F.col("day") + 1), slice_of(F.col("day") + DAYS)))
    ).withColumn("known", F.lit(True))
    columns = [*_CARRIED, "primary_purpose", "year_cell", "area_cell", "slice", "area", "day", "known"]
    schema = sales.select(*_CARRIED).schema.add("comparables", "long").add("comparable_median_price", "double")
    buckets = sales.count() // BUCKET_ROWS * 7 + 8
    compared = (
        looked_up.select(columns).union(copied.select(columns))
        .groupBy(F.pmod(F.xxhash64(*_PLACE), F.lit(buckets))).applyInArrow(_compare_bucket, schema)
    )
    alone = sales.where(~(ranged | empty_area)).select(
        *_CARRIED, F.lit(0).cast("long").alias("comparables"), F.lit(None).cast("double").alias("comparable_median_price"))
    return compared.union(alone)
