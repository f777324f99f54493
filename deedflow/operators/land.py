"""Property numbers that stand for the same land, by the parcels that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

_PARCEL = r"^((?:[A-Z0-9]+[\s/]+)+)(DP|SP)[\s/]*([0-9]+)\z"


def parcels(description: Column) -> Column:
    """The parcels that a legal description names, each in one way of writing.

    A parcel is a part between commas: lot, perhaps section, and plan, such as
    ``LOT 3 SEC 4 DP 44`` or ``3/4/dp44``. Other parts are left out.
    """
    def normal(part: Column) -> Column:
        words = F.filter(F.split(F.upper(part), r"[\s/]+"), lambda w: ~w.isin("LOT", "SEC", ""))
        text = F.array_join(words, " ")
        lot = F.btrim(F.regexp_extract(text, _PARCEL, 1))
        return F.when(text.rlike(_PARCEL), F.concat_ws(
            " ", lot, F.regexp_extract(text, _PARCEL, 2), F.regexp_extract(text, _PARCEL, 3)))

    return F.array_distinct(F.array_compact(F.transform(F.split(description, ","), normal)))


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (id, other) reaches: id, land_id.

    Every step passes the smallest known id on to all neighbours and then on to theirs, so
    long chains shrink by half. Steps are stored, which keeps a restart short.
    """
    spark = links.sparkSession
    edges = write_table(links.union(links.select("other", "id")).distinct(), new_work_dir(spark, "land_links"))
    known = write_table(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("land_id")), new_work_dir(spark, "land_ids"))
    while True:
        passed = edges.join(known.withColumnRenamed("id", "other"), "other").select("id", "land_id")
        further = known.select(F.col("id").alias("land_id"), F.col("land_id").alias("next"))
        jumped = known.join(further, "land_id").select("id", F.col("next").alias("land_id"))
        new = write_table(
            passed.union(jumped).union(known).groupBy("id").agg(F.min("land_id").alias("land_id")),
            new_work_dir(spark, "land_ids"))
        if new.exceptAll(known).isEmpty():
            return new
        known = new


def same_land_properties(sales: DataFrame) -> DataFrame:
    """Each property with the land it stands for: property_id, land_id, properties.

    Properties that share a parcel are the same land, also through a chain of others.
    ``land_id`` is the smallest property_id of the land and ``properties`` their number.
    Properties without a parcel are lands of their own; repeated rows change nothing.
    """
    named = sales.where("property_id IS NOT NULL")
    owned = named.select("property_id", F.explode(parcels(F.col("legal_description"))).alias("parcel")).distinct()
    # one link from each property to the first of its parcel, so a parcel of many makes no crowd
    firsts = owned.groupBy("parcel").agg(F.min("property_id").alias("other"))
    links = owned.join(firsts, "parcel").where("property_id <> other").select(F.col("property_id").alias("id"), "other")
    land = smallest_linked(links)
    found = named.select("property_id").distinct().join(
        land.withColumnRenamed("id", "property_id"), "property_id", "left").withColumn(
        "land_id", F.coalesce("land_id", "property_id"))
    sizes = found.groupBy("land_id").agg(F.count(F.lit(1)).alias("properties"))
    return found.join(sizes, "land_id").select("property_id", "land_id", "properties")
