"""Removing lines that many sites repeat: menus, notices, licence lines.

A line's spread is the number of distinct sites it stands on. It is estimated for every
line with HyperLogLog sketches, which merge by partial aggregation, so a line on a third of
all pages is no burden; only lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.idfilter import split_by_ids
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table


def line_key(line: Column) -> Column:
    """Lines that differ only in outer white space are the same line."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    """The distinct non-blank lines of each document, as hashes."""
    keys = F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\r"))) > 0), line_key
    )
    return docs.select(*columns, F.explode(F.array_distinct(keys)).alias("line"))


def spread_lines(docs: DataFrame, site: str, min_sites: int, precision: int = 12) -> DataFrame:
    """The hashes of lines on at least ``min_sites`` distinct sites; a null site is none.

    ``precision`` is the sketch's size (2 to this power registers). Estimates within four
    standard errors of the threshold, and at least one site from it, are replaced by
    exact counts.
    """
    return _on_many_sites(_lines(docs.where(F.col(site).isNotNull()), F.col(site).alias("site")), min_sites, precision)


def _on_many_sites(lines: DataFrame, min_sites: int, precision: int = 12) -> DataFrame:
    """The lines of ``lines`` (site, line) that stand on at least ``min_sites`` sites."""
    margin = max(1.0, 4 * 1.04 / math.sqrt(2**precision) * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), precision))
    likely = write_table(
        lines.groupBy("line").agg(estimate.alias("sites")).where(F.col("sites") >= min_sites - margin),
        new_work_dir(lines.sparkSession, "line_spread"),
    )
    near = likely.where(F.col("sites") <= min_sites + margin).select("line")
    exact = (
        lines.join(near, "line", "left_semi").distinct()
        .groupBy("line").count().where(F.col("count") >= min_sites)
    )
    return likely.where(F.col("sites") > min_sites + margin).select("line").union(exact.select("line"))


def remove_spread_lines(
    docs: DataFrame, site: str = "source", min_sites: int = 5, most: float = 0.5
) -> DataFrame:
    """``docs`` without the lines found on at least ``min_sites`` sites, and ``lines_removed``.

    A document that spread lines fill to more than the share ``most`` of its characters may
    be a copy of another one rather than a page with a frame around it. It loses only the
    lines that stand on as many sites in documents with more text of their own, since copies
    add nothing to that count. What else it holds stays, to be judged by near-duplicate
    detection. Null and empty texts stay as they are, as do documents without an id.
    Repeated rows are treated alike.

    What a document holds is judged by hashes and lengths of its lines. Only documents that
    lose a line are shuffled with their text.
    """
    spark = docs.sparkSession
    page = ["doc_id", "site", "version", "size"]
    placed = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.col(site).alias("site"), F.xxhash64("text").alias("version"), F.length("text").alias("size"),
        F.posexplode(F.split("text", "\n")).alias("at", "written"),
    ).select(*page, "at", line_key(F.col("written")).alias("line"), (F.length("written") + 1).alias("chars"))
    pages = write_table(
        placed.join(spread_lines(docs, site, min_sites), "line").distinct()
        .groupBy(*page).agg(F.collect_set("line").alias("_spread"), F.sum("chars").alias("chars"))
        .withColumn("_framed", F.col("size") - F.col("chars") >= (1 - most) * F.col("size")),
        new_work_dir(spark, "pages_with_spread_lines"),
    )
    frame = _on_many_sites(
        pages.where("_framed AND site IS NOT NULL").select("site", F.explode("_spread").alias("line")), min_sites
    )
    in_copies = (
        pages.where("NOT _framed").select("doc_id", F.explode("_spread").alias("line")).join(frame, "line")
        .select("doc_id", "line")
    )
    removed = write_table(
        pages.where("_framed").select("doc_id", F.explode("_spread").alias("line")).union(in_copies)
        .groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("line").alias("_removed")),
        new_work_dir(spark, "removed_lines"),
    )
    docs = docs.drop("lines_removed")
    cut, whole = split_by_ids(docs, removed.select("_doc_id"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x: ~F.array_contains(F.coalesce("_removed", F.array().cast("array<bigint>")), line_key(x)))
    cut = (
        cut.join(removed.hint("merge"), F.col("doc_id") == F.col("_doc_id"), "left").withColumn("_left", left)
        .withColumn("lines_removed", F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)))
        .withColumn("text", F.when(F.col("lines_removed") > 0, F.array_join("_left", "\n")).otherwise(F.col("text")))
    )
    return cut.select(*docs.columns, "lines_removed").union(whole.withColumn("lines_removed", F.lit(0)))
