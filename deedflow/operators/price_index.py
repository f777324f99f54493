"""Price index from properties sold more than once.

The model is ln(price) = level of the property + level of the year, by least squares over
all sales. With the property levels removed by algebra, what remains is one equation per
year: its matrix has a row and a column per year and is summed over the properties by
aggregation, so only that matrix reaches the driver, whatever the number of sales.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def year_equations(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The equations' matrix as (contract_year, other_year, weight) and their right sides.

    ``sales`` has one row per sale: property_id, contract_year, log_price. Only properties
    sold in two or more years take part. The right sides come with the number of sales.
    """
    yearly = sales.groupBy("property_id", "contract_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_price").alias("total"))
    # a property's years are few, whatever the number of its sales
    resold = yearly.groupBy("property_id").agg(
        F.collect_list(F.struct("contract_year", "n", "total")).alias("years"),
        F.sum("n").alias("sales"), (F.sum("total") / F.sum("n")).alias("mean"),
    ).where(F.size("years") > 1)
    own = resold.select("years", "sales", "mean", F.explode("years").alias("own"))
    sides = own.groupBy("own.contract_year").agg(
        F.sum("own.n").alias("sales"), F.sum(F.col("own.total") - F.col("own.n") * F.col("mean")).alias("excess"))
    pairs = own.select("own", "sales", F.explode("years").alias("other"))
    same = F.when(F.col("own.contract_year") == F.col("other.contract_year"), F.col("own.n")).otherwise(0)
    matrix = pairs.groupBy("own.contract_year", F.col("other.contract_year").alias("other_year")).agg(
        F.sum(same - F.col("own.n") * F.col("other.n") / F.col("sales")).alias("weight"))
    return matrix, sides


def solve_levels(matrix: np.ndarray, excess: np.ndarray) -> list[float | None]:
    """The level of each year above the first; None for years that no chain of resales links to it."""
    linked = np.zeros(len(excess), bool)
    linked[0] = True
    for _ in excess:
        linked |= (matrix[linked] != 0).any(axis=0)
    levels = np.full(len(excess), np.nan)
    levels[0] = 0.0
    rest = np.flatnonzero(linked)[1:]
    levels[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], excess[rest])
    return [None if np.isnan(level) else float(level) for level in levels]


def repeat_sale_index(sales: DataFrame) -> DataFrame:
    """contract_year, sales and price_index, 100 in the first year with a resold property.

    Sales need a property, a date and a price above zero; rows equal in these are one sale.
    A year that no chain of resales links to the first one has a null index. Without any
    resold property there are no rows.
    """
    known = sales.where("property_id IS NOT NULL AND contract_date IS NOT NULL AND purchase_price > 0").select(
        "property_id", "contract_date", "purchase_price").distinct()
    matrix, sides = year_equations(known.select(
        "property_id", F.year("contract_date").alias("contract_year"), F.log("purchase_price").alias("log_price")))
    years = sorted(sides.collect())
    place = {row.contract_year: i for i, row in enumerate(years)}
    weights = np.zeros((len(years), len(years)))
    for row in matrix.collect():
        weights[place[row.contract_year], place[row.other_year]] = row.weight
    levels = solve_levels(weights, np.array([row.excess for row in years])) if years else []
    return sales.sparkSession.createDataFrame(
        [(row.contract_year, row.sales, None if level is None else 100 * float(np.exp(level)))
         for row, level in zip(years, levels)], "contract_year int, sales long, price_index double")
