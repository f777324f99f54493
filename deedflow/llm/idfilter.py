"""Joining whole texts to few ids without moving the other texts.

The ids are packed into a table of bits with at most 2^``WORD_BITS`` rows, whatever their
number, so it can always be broadcast. A document whose bit is not set is surely not among
them and stays where it is. With very many ids more documents pass the test, which costs
time but changes no result, as an exact join follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 18


def _word(ids: Column) -> Column:
    return F.shiftright(F.xxhash64(ids), 64 - WORD_BITS)


def _bit(ids: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(ids).bitwiseAND(F.lit(63)).cast("int"))


def split_by_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: those that may have an id of ``ids`` (its one column), and the rest.

    Rows with a null id are among the rest.
    """
    known = F.col(ids.columns[0])
    bits = ids.where(known.isNotNull()).groupBy(_word(known).alias("_word")).agg(F.bit_or(_bit(known)).alias("_bits"))
    own = F.col(column)
    marked = docs.join(F.broadcast(bits), _word(own) == F.col("_word"), "left").withColumn(
        "_possible", F.coalesce(own.isNotNull() & (F.col("_bits").bitwiseAND(_bit(own)) != 0), F.lit(False)))
    return tuple(marked.where(part).select(*docs.columns) for part in (F.col("_possible"), ~F.col("_possible")))


def drop_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``docs`` without those that have an id of ``ids`` (its one column)."""
    possible, others = split_by_ids(docs, ids, column)
    listed = ids.toDF("_listed")
    return possible.join(listed.hint("merge"), F.col(column) == F.col("_listed"), "left_anti").union(others)
