"""Turning points of price trends: the straight stretches that fit a series best.

A locality's monthly medians are at most a few hundred numbers, whatever the number of its
sales, so each series is cut in one task by trying all places to cut (dynamic programming).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.stats import counted_median, value_counts

SHORTEST = 12


def stretch_costs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The squared deviations from the best line through the points i to j, for all i <= j."""
    n = len(x)
    costs = np.full((n, n), np.inf)
    for i in range(n):
        a, b = x[i:] - x[i], y[i:] - y[i]
        count = np.arange(1, n - i + 1)
        xx, yy = np.cumsum(a * a) - np.cumsum(a) ** 2 / count, np.cumsum(b * b) - np.cumsum(b) ** 2 / count
        xy = np.cumsum(a * b) - np.cumsum(a) * np.cumsum(b) / count
        costs[i, i:] = np.maximum(yy - np.divide(xy * xy, xx, out=np.zeros(n - i), where=xx > 0), 0)
    return costs


def cut_series(x: np.ndarray, y: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the stretches of the cheapest cut start.

    A stretch costs its squared deviations plus 3 v ln(n), with v half the mean squared
    difference of neighbours; of equal cuts the one with the fewest stretches counts. Series
    of under twice ``shortest`` points stay whole.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    price = 3 * np.mean(np.diff(y) ** 2) / 2 * np.log(n)
    costs = stretch_costs(x, y)
    costs[np.subtract.outer(np.arange(n), np.arange(n)) > 1 - shortest] = np.inf
    best, came_from, totals = costs[0], [], [costs[0, -1] + price]
    while len(totals) < n // shortest:
        # the best way to end at j with one more stretch, which starts right after i
        ways = best[:-1, None] + costs[1:]
        came_from.append(ways.argmin(axis=0))
        best = ways.min(axis=0)
        totals.append(best[-1] + (len(totals) + 1) * price)
    same = 1e-12 * (1 + np.sum((y - y[0]) ** 2))
    starts, end = [], n - 1
    for step in reversed(came_from[:next(i for i, total in enumerate(totals) if total <= min(totals) + same)]):
        starts.append(int(step[end]) + 1)
        end = int(step[end])
    return [0, *reversed(starts)]


def _cut_locality(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("month")
    x, y = rows.column("month").to_numpy().astype(float), np.log(rows.column("price").to_numpy())
    starts = cut_series(x, y)
    ends = [*(s - 1 for s in starts[1:]), len(x) - 1]
    growth = [float(np.expm1(12 * np.polyfit(x[s:e + 1] - x[s], y[s:e + 1] - y[s], 1)[0])) if e > s else None
              for s, e in zip(starts, ends)]
    months = rows.column("month_end")
    return pa.table({
        "locality": rows.column("locality").take(pa.array(starts)), "first_month": months.take(pa.array(starts)),
        "last_month": months.take(pa.array(ends)), "points": pa.array([e - s + 1 for s, e in zip(starts, ends)], pa.int32()),
        "yearly_growth": pa.array(growth, pa.float64()),
    })


def trend_turning_points(sales: DataFrame) -> DataFrame:
    """The stretches of each locality's price trend, and the yearly growth within them.

    Points are the months with a sale at a price above zero, by their exact median price;
    repeated rows count each time. ``yearly_growth`` is null for a single point.
    """
    known = sales.where("locality IS NOT NULL AND contract_date IS NOT NULL AND purchase_price > 0")
    counts = value_counts(known, ["locality", F.last_day("contract_date").alias("month_end")], "purchase_price")
    monthly = counts.groupBy("locality", "month_end").agg(counted_median("purchase_price").alias("price"))
    month = (F.year("month_end") * 12 + F.month("month_end")).alias("month")
    return monthly.select("locality", "month_end", month, "price").groupBy("locality").applyInArrow(
        _cut_locality, "locality string, first_month date, last_month date, points int, yearly_growth double")
