"""Whitening of embeddings, from an exact covariance.

Entries become whole numbers first, so every sum is exact and no order of summing changes
the result. Covariances come from variances alone: the variance of a sum of two dimensions
exceeds the sum of their variances by twice their covariance. One pass therefore adds up
squares, of every centred dimension and of every pair's sum; the eigenvectors follow from a
matrix as large as one vector squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS, SHIFT = 1024, 100_000
#: Entries up to this size are used; beyond it a double cannot hold every whole number.
LARGEST_ENTRY = float(1 << 42)


class Whitening(NamedTuple):
    """What turns a vector of whole numbers into its whitened components."""

    n: int
    sums: list[int]
    variances: np.ndarray  # of the components, falling
    total_variance: float
    components: np.ndarray  # one column per component


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN, infinite or immense entries; false for null ones."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(
        F.abs(c.cast("double")) <= LARGEST_ENTRY, F.lit(False))), F.lit(False)) & (F.size(vector) > 0)


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("bigint") + SHIFT)


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum per dimension, for the most common length.

    ``vectors`` has the one column ``x``. Of equally common lengths the longest counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = {}, {}
        for batch in batches:
            lengths = np.diff(batch.column("x").offsets.to_numpy())
            for length in np.unique(lengths):
                x = _matrix(batch.column("x").filter(pa.array(lengths == length)), length)
                counts[length] = counts.get(length, 0) + len(x)
                sums[length] = sums.get(length, 0) + x.sum(axis=0).astype(object)
        for length, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "length": pa.array(np.full(length, length, np.int32)),
                "place": pa.array(np.arange(length, dtype=np.int32)),
                "n": pa.array(np.full(length, counts[length], np.int64)),
                "total": pa.array([str(int(t)) for t in total]),
            })

    rows = (
        vectors.mapInArrow(run, "length int, place int, n long, total string")
        .groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        .orderBy(F.desc("n"), F.desc("length"), "place")
    )
    best = rows.first()
    if best is None:
        return 0, []
    found = rows.where(F.col("length") == best["length"]).collect()
    return best["n"], [int(row["total"]) for row in sorted(found, key=lambda row: row["place"])]


def centred_squares(vectors: DataFrame, n: int, sums: list[int]) -> list[int]:
    """The sums of (n*x - S)^2 for every dimension, then those of every pair's sum.

    Pairs follow in the order (0,1), (0,2), ..., (1,2), ... Values are centred on the mean
    rounded down, which keeps them small whole numbers; what the rounding leaves is the same
    for all vectors and is taken off the totals exactly.
    """
    length = len(sums)
    middle = np.array([s // n for s in sums])
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    left, right = np.triu_indices(length, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + len(left), object)
        for batch in batches:
            y = _matrix(batch.column("x"), length) - middle
            if len(y) * (2 * int(np.abs(y).max(initial=0))) ** 2 >= 1 << 63:
                y = y.astype(object)  # squares past 64 bits
            squares = [(y * y).sum(axis=0)]
            for i in range(length - 1):
                both = y[:, i + 1:] + y[:, i:i + 1]
                squares.append((both * both).sum(axis=0))
            total += np.concatenate(squares).astype(object)
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(np.arange(len(total), dtype=np.int32)), "total": pa.array([str(int(t)) for t in total])})

    rows = (
        vectors.where(F.size("x") == length).mapInArrow(run, "place int, total string")
        .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    )
    total = [int(row["total"]) for row in sorted(rows, key=lambda row: row["place"])]
    offsets = rest + [rest[i] + rest[j] for i, j in zip(left, right)]
    return [n * n * t - n * r * r for t, r in zip(total, offsets)]


def covariance(n: int, squares: list[int], length: int) -> np.ndarray:
    """Covariances, with divisor n, from the result of ``centred_squares``."""
    own, pairs = squares[:length], squares[length:]
    matrix = np.diag([s / n**3 for s in own])
    for i, j, both in zip(*np.triu_indices(length, 1), pairs):
        matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n**3)
    return matrix


def fit_whitening(vectors: DataFrame, most: int) -> Whitening | None:
    """Fit on all of ``vectors`` (the one column ``x``); None without any vector."""
    n, sums = column_sums(vectors)
    if not n:
        return None
    matrix = covariance(n, centred_squares(vectors, n, sums), len(sums))
    variances, components = np.linalg.eigh(matrix)
    return Whitening(n, sums, variances[::-1][:most], float(np.trace(matrix)), components[:, ::-1][:, :most])


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``rows`` (vec_id, x) with ``deviation`` and ``whitened``, one entry per component.

    A component without variance has no whitened value: null. ``deviation`` is the exact sum
    of (n*x - S)^2 over the dimensions, null where it passes 64 bits.
    """
    n, length = fitted.n, len(fitted.sums)
    middle = np.array([s // n for s in fitted.sums])
    rest = np.array([s - n * int(m) for s, m in zip(fitted.sums, middle)])
    spread = fitted.variances > 1e-13 * fitted.total_variance
    scale = fitted.components / np.sqrt(np.where(spread, fitted.variances, np.nan))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = _matrix(batch.column("x"), length) - middle
            exact = y.astype(object) if len(y) and length * (n * int(np.abs(y).max() + 1)) ** 2 >= 1 << 63 else y
            deviation = ((n * exact - rest) ** 2).sum(axis=1).tolist()
            whitened = ((y - rest / n) @ scale).ravel()
            places = np.arange(0, whitened.size + 1, scale.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64()),
                pa.ListArray.from_arrays(places, pa.array(whitened, from_pandas=True)),
            ], names=["vec_id", "deviation", "whitened"])

    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    return rows.where(F.size("x") == length).select("vec_id", "x").mapInArrow(run, schema)


def identity_error(whitened: DataFrame, fitted: Whitening) -> float | None:
    """How far the covariance of the whitened rows is from the identity matrix, at most.

    Measured on the rows themselves; components without variance are left out.
    """
    count = len(fitted.variances)
    products = [
        F.avg(F.col("whitened")[i] * F.col("whitened")[j]).alias(f"p{i}_{j}") for i in range(count) for j in range(i, count)
    ]
    found = whitened.agg(*products, *[F.avg(F.col("whitened")[i]).alias(f"m{i}") for i in range(count)]).first()
    errors = [abs(found[f"p{i}_{j}"] - found[f"m{i}"] * found[f"m{j}"] - (i == j))
              for i in range(count) for j in range(i, count) if found[f"p{i}_{j}"] is not None]
    return max(errors, default=None)


def whitened_components(embeddings: DataFrame, vector: str = "embedding", most: int = 8) -> DataFrame:
    """The whitened values of every embedding on the ``most`` strongest components, a row for each.

    Columns: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.
    Entries count in steps of 1/``STEPS``. Left out are vectors that are null or empty, that
    hold a null, non-finite or immense entry, or whose length is not the most common one.
    Repeated rows count each time. Without any usable vector the result is empty.
    """
    rows = embeddings.where(usable(F.col(vector))).select("vec_id", whole_numbers(F.col(vector)).alias("x"))
    fitted = fit_whitening(rows.select("x"), most)
    if fitted is None:
        return rows.selectExpr(
            "vec_id", "1 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained",
            "0D AS identity_error").where("false")
    whitened = whiten(rows, fitted)
    shares = fitted.variances / fitted.total_variance if fitted.total_variance else np.zeros(len(fitted.variances))
    error = identity_error(whitened, fitted)
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(s)) for s in shares])[F.col("place")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
