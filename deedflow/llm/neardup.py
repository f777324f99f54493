"""Exact similarity join of documents on the Jaccard distance of their word shingles.

Unrelated texts all lie at distance 1 of each other, where the triangle inequality says
nothing. Therefore pivots are found first: for each of many random orders of all shingles,
the documents with the same first shingle gather around one of them, the pivot. Documents
within the radius of each other meet in at least one pivot's region, as each is copied into
every region that it touches. A region splits again around documents of its own, with a
window as wide as the radius on both sides of the cut, until the parts are small enough to
compare exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from deedflow.llm.columns import add_columns, each_text
from deedflow.llm.idfilter import drop_ids, split_by_ids
from deedflow.llm.wordhash import shingle_set
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

#: Random orders of the shingles. Documents with a similarity of 0.75 agree on the first
#: shingle in 30 of 40 on average, and in fewer than ``AGREEING`` with a chance below 1e-9.
ORDERS, AGREEING = 40, 11
#: Shingles in the largest part of a region that one task compares with another part.
PART = 500_000
_ORDER = np.random.default_rng(11).integers(1, 2**63, (ORDERS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and the first shingle in each order."""
    added = StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType()),
                        StructField("firsts", ArrayType(LongType()))])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, ids, firsts = [], [], np.zeros((batch.num_rows, ORDERS), np.int64)
        for i, text in enumerate(each_text(batch.column("text"))):
            found = shingle_set(text, width)
            sizes.append(len(found))
            ids.append(int((found * (found >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
            if len(found):
                firsts[i] = (found * _ORDER).min(axis=1).view(np.int64)
        offsets = np.arange(0, firsts.size + 1, ORDERS, dtype=np.int32)
        return [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                pa.ListArray.from_arrays(offsets, firsts.ravel())]

    return add_columns(docs.select("doc_id", "text"), added, compute).drop("text")


def regions(sets: DataFrame) -> DataFrame:
    """Which pivots' regions each set belongs to: set_id, pivot. Only sets that may have partners."""
    touches = sets.select("set_id", F.posexplode("firsts").alias("turn", "first"))
    pivots = (
        touches.groupBy("turn", "first").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("other"))
        .where("pivot <> other").drop("other")
    )
    return (
        touches.join(pivots, ["turn", "first"]).groupBy("set_id", "pivot").count()
        .groupBy("set_id").agg(F.sum("count").alias("agreeing"), F.collect_list("pivot").alias("pivots"))
        .where(F.col("agreeing") >= AGREEING)
        .select("set_id", F.explode("pivots").alias("pivot"))
    )


def close_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number per set; sets with ``percent`` similarity or more share one.

    Each cut takes a pivot, joins what lies within the radius, and splits the rest into
    those within two radii and those beyond one: a close pair is never torn apart.
    """
    radius = 1 - percent / 100 + 1e-12
    group = np.arange(len(sets))
    stack = [group.copy()]
    while stack:
        members = stack.pop()
        if len(members) < 2:
            continue
        codes, counts = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True,
                                  return_counts=True)[1:]
        size = np.array([len(sets[i]) for i in members])
        start = np.cumsum(size) - size
        # a partner shares so many of a set's shingles that they cannot be unique here
        possible = 100 * np.add.reduceat(counts[codes] > 1, start, dtype=np.int64) >= percent * size
        if possible.sum() < 0.7 * len(members):
            stack.append(members[possible])
            continue
        marked = np.zeros(len(counts), bool)
        waiting = possible.copy()
        while waiting.any():
            if (group[members[waiting]] == group[members[waiting][0]]).all():
                break  # all pairs that are left are joined already
            at = int(waiting.argmax())
            waiting[at] = False
            own = codes[start[at]:start[at] + size[at]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], start, dtype=np.int64)
            marked[own] = False
            away = 1 - shared / (size[at] + size - shared)
            for other in np.unique(group[members[away <= radius]]):
                group[group == other] = group[members[at]]
            near, far = waiting & (away <= 2 * radius), waiting & (away > radius)
            if near.sum() ** 2 + far.sum() ** 2 < 0.7 * waiting.sum() ** 2:
                stack += [members[near], members[far]]
                break
    return group


def link_regions(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between sets of one region: a, b. Rows of ``texts``: region, part, set_id, text."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows.column("set_id").to_numpy()
        linked = close_groups([shingle_set(text, width) for text in each_text(rows.column("text"))], percent)
        joined = np.flatnonzero(linked != np.arange(len(ids)))
        return pa.table({"a": ids[joined], "b": ids[linked[joined]]})

    return texts.groupBy("region", "part").applyInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    Every round passes the smallest known id on to all neighbours and then to theirs.
    """
    spark = links.sparkSession
    edges = write_table(
        links.union(links.select("b", "a")).toDF("id", "other").distinct(), new_work_dir(spark, "links"))
    known = edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component"))
    while True:
        known = write_table(known, new_work_dir(spark, "components"))
        passed = edges.join(known.withColumnRenamed("id", "other"), "other").select("id", "component")
        hop = known.select(F.col("id").alias("component"), F.col("component").alias("further"))
        shorter = known.join(hop, "component").select("id", F.col("further").alias("component"))
        new = write_table(
            passed.union(shorter).union(known.select("id", "component")).groupBy("id").agg(F.min("component").alias("component")),
            new_work_dir(spark, "components"))
        if not new.join(known, ["id", "component"], "left_anti").head(1):
            return new
        known = new


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id.

    Two documents are linked when their shingle sets share at least ``percent`` of their
    union; ``component_id`` is the smallest doc_id reachable by links. Null and blank texts
    have no shingles and are linked with nothing. Equal sets are compared once, whatever
    the number of copies. Rows without a doc_id form a component of null.
    """
    spark = docs.sparkSession
    sets = write_table(describe_sets(docs, width), new_work_dir(spark, "shingle_sets"))
    distinct = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("firsts").alias("firsts"), F.first("n_shingles").alias("n_shingles")).where("doc_id IS NOT NULL")
    placed = write_table(
        regions(distinct).join(distinct.select("set_id", "doc_id", "n_shingles"), "set_id"), new_work_dir(spark, "regions"))
    parts = placed.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / PART).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high")))
    tasks = placed.join(parts, "pivot").select(
        "set_id", "doc_id", F.col("pivot").alias("region"), F.explode(pairs).alias("part"))
    tasks = write_table(
        tasks.groupBy("doc_id", "set_id").agg(F.collect_list(F.struct("region", "part")).alias("tasks")),
        new_work_dir(spark, "comparisons"))
    likely, _ = split_by_ids(docs.select("doc_id", "text"), tasks.select("doc_id"))
    texts = likely.dropDuplicates(["doc_id"]).join(tasks.hint("merge"), "doc_id")
    links = link_regions(texts.select("set_id", "text", F.explode("tasks").alias("t")).select("set_id", "text", "t.*"), percent, width)
    groups = components(links).withColumnRenamed("id", "set_id")
    heads = (
        distinct.select("set_id", "doc_id").join(groups, "set_id", "left")
        .withColumn("group", F.coalesce("component", "set_id"))
    )
    smallest = heads.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = heads.join(smallest, "group").select("set_id", "component_id")
    return (
        sets.join(named, "set_id", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each near-duplicate group."""
    dropped = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return drop_ids(docs, write_table(dropped, new_work_dir(docs.sparkSession, "near_copies")))
