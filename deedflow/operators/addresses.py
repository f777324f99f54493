"""Linking addresses despite misspellings.

Two texts at most ``edits`` edits apart agree in one of ``edits + 1`` segments, which has
moved by no more than the edits around it. Addresses therefore meet by house number and
segment, an equality join, and only those that meet are compared. Most misspellings are a
single edit, which leaves half of the text as it was: few others share such a half. Only
addresses without so close a match are looked up again by the shorter segments of two edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

EDITS = 2
ADDRESS = ["house_number", "street_name", "locality"]


def _whole(street: str, locality: str) -> Column:
    return F.lower(F.concat(street, F.lit(", "), locality))


def _key(length: Column, segment: int, text: Column) -> Column:
    return F.xxhash64("house_number", length, F.lit(segment), text)


def _bounds(length: Column, segment: int, edits: int) -> tuple[Column, Column]:
    """Start and size of a segment of a text of ``length`` characters."""
    start = F.floor(length * segment / (edits + 1))
    return start, F.floor(length * (segment + 1) / (edits + 1)) - start


def own_segments(text: Column, edits: int) -> Column:
    length = F.length(text).cast("long")
    found = []
    for segment in range(edits + 1):
        start, size = _bounds(length, segment, edits)
        found.append(_key(length, segment, F.substring(text, start + 1, size)))
    return F.array(*found)


def possible_segments(text: Column, edits: int) -> Column:
    """The segments that a text within ``edits`` edits could have, by its length and their place."""
    found = []
    for longer in range(-edits, edits + 1):
        length = F.length(text).cast("long") + longer
        for segment in range(edits + 1):
            start, size = _bounds(length, segment, edits)
            after = edits - segment
            for moved in range(-segment, segment + 1):
                # what is inserted or removed behind the segment takes edits as well
                if abs(moved + longer) <= after:
                    inside = (length >= 0) & (start + moved >= 0) & (start + moved + size <= F.length(text))
                    found.append(F.when(inside, _key(length, segment, F.substring(text, start + moved + 1, size))))
    return F.array_compact(F.array_distinct(F.array(*found)))


def _nearest(unsure: DataFrame, known: DataFrame, edits: int, unsure_segments: Callable[[Column, int], Column],
             known_segments: Callable[[Column, int], Column]) -> DataFrame:
    """The closest of ``known`` for each of ``unsure`` that has any within ``edits`` edits."""
    text = _whole("street_name", "locality")
    left = unsure.select(
        "house_number", F.col("street_name").alias("archived_street_name"), F.col("locality").alias("archived_locality"),
        F.explode(unsure_segments(text, edits)).alias("segment"))
    right = known.select(F.col("house_number").alias("known_number"), "street_name", "locality",
                         F.explode(known_segments(text, edits)).alias("segment"))
    away = F.levenshtein(_whole("archived_street_name", "archived_locality"), text, edits)
    met = (
        left.join(right, "segment").where(F.col("house_number") == F.col("known_number"))
        .withColumn("edits", away).where(F.col("edits") >= 0).drop("segment", "known_number")
    )
    least = F.min("edits").over(Window.partitionBy("house_number", "archived_street_name", "archived_locality"))
    return met.withColumn("least", least).where(F.col("edits") == F.col("least")).drop("least").distinct()


def link_addresses(unsure: DataFrame, known: DataFrame) -> DataFrame:
    """Each address of ``unsure`` with the closest ones of ``known``, at most ``EDITS`` edits away.

    Both need the columns of ``ADDRESS``; rows with a null in them are left out and repeated
    rows count once. House numbers must be equal. Edits are counted in small letters over
    street and locality together. Several known addresses at the same distance give a row each.
    """
    spark = unsure.sparkSession
    unsure, known = (write_table(rows.select(*ADDRESS).na.drop().distinct(), new_work_dir(spark, "addresses"))
                     for rows in (unsure, known))
    # a known address has several misspellings, so the larger number of segments is on its side
    close = write_table(_nearest(unsure, known, 1, own_segments, possible_segments), new_work_dir(spark, "close_addresses"))
    linked = close.select("house_number", F.col("archived_street_name").alias("street_name"),
                          F.col("archived_locality").alias("locality"))
    left_over = unsure.join(linked, ADDRESS, "left_anti")
    return close.union(_nearest(left_over, known, EDITS, possible_segments, own_segments))
