"""The legal-description lookup and its join onto sale records.

A sale key is (district, property id, sale counter). Several ``C`` lines may describe
one key; the one read last replaces the others, even when its text is empty. The
lookup is built with one partial aggregation (``max_by`` on the read order). Neither
side is broadcast: the lookup grows with the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.records import LEGAL_KEY

# Read order of landed lines: when they landed, then file, member and line number.
LANDED_ORDER = ("landed_at", "archive", "member", "line_no")
# Read order of lines decoded from zip files: file path, member position, line number.
ARCHIVE_ORDER = ("archive", "member_seq", "line_no")


def last_legal_description(legal: DataFrame, order=LANDED_ORDER) -> DataFrame:
    """One description per untrimmed key: that of the record read last."""
    last = F.max_by("legal_description", F.struct(*order))
    return legal.groupBy(*LEGAL_KEY).agg(last.alias("legal_description"))


def _lookup_side(lookup: DataFrame) -> DataFrame:
    return lookup.select(*[F.col(k).alias(f"_lk_{k}") for k in LEGAL_KEY],
                         F.col("legal_description").alias("_lk_text"))


def _left_join(records: DataFrame, right: DataFrame) -> DataFrame:
    cond = [records[k] == right[f"_lk_{k}"] for k in LEGAL_KEY]
    return records.join(right, cond, "left").drop(*[f"_lk_{k}" for k in LEGAL_KEY])


def attach_legal_description(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join: each record gets its key's description, or null; no record is lost.

    Record keys are stripped text and lookup keys untrimmed, compared exactly, so a
    padded ``C`` key never matches and empty keys match each other. With a stored lookup
    both sides are plain shuffle reads, and Spark's skew join splits a key that holds a
    large share of the records.
    """
    return _left_join(records, _lookup_side(lookup))


def legal_description_conflicts(legal: DataFrame, order=LANDED_ORDER) -> DataFrame:
    """Keys with more than one distinct description, with the one that wins."""
    summary = legal.groupBy(*LEGAL_KEY).agg(
        F.count(F.lit(1)).alias("c_lines"),
        F.count_distinct("legal_description").alias("texts"),
        F.max_by("legal_description", F.struct(*order)).alias("final_text"),
    )
    return summary.where(F.col("texts") > 1)
