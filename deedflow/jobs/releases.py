"""Jobs that watch over the landed releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.jobs import params as P
from deedflow.plans import releases
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table
from deedflow.sources.tables import read_release_lines


def release_summary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and approximate median price from a stored summary per release.

    Yearly releases are added first and then the weekly ones, which reads no yearly one again.
    """
    store = f"{new_work_dir(spark, 'release_summaries')}/store"
    lines = read_release_lines(spark, data_dir)
    yearly = F.col("archive").rlike(r"^[0-9]{4}\.")
    for some in (lines.where(yearly), lines):
        releases.add_release_summaries(spark, some, store, P.RUN_DATE, P.EARLIEST)
    return releases.summary_trend(spark, store)


def release_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file checked against its trailer; the incomplete ones are also written
    to the job's folder under ``fetch_again``."""
    work = new_work_dir(spark, "release_completeness")
    checked = write_table(releases.release_completeness(read_release_lines(spark, data_dir)), f"{work}/checked")
    write_table(checked.where("NOT complete").select("archive", "member", "landed_at"), f"{work}/fetch_again")
    return checked


def expected_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales that each recent month will have once late ones have landed."""
    return releases.expected_monthly_volume(read_release_lines(spark, data_dir), P.VOLUME_DATE, P.EARLIEST)


RELEASE_COMPLETENESS_SQL = """
WITH l AS (SELECT DISTINCT archive, member, landed_at, line_no, line FROM release_lines),
t AS (SELECT archive, member, landed_at, max(line_no) AS last, arg_max(line, line_no) AS trailer
      FROM l WHERE line LIKE 'Z;%' GROUP BY ALL),
f AS (
  SELECT archive, member, landed_at, any_value(trailer) AS trailer, count(*) AS found_lines,
         count(*) FILTER (line LIKE 'B;%') AS found_sales
  FROM l LEFT JOIN t USING (archive, member, landed_at)
  WHERE last IS NULL OR line_no <= last GROUP BY ALL
),
s AS (
  SELECT *, CASE WHEN regexp_full_match(trim(split_part(trailer, ';', 2)), '[0-9]+')
                 THEN CAST(trim(split_part(trailer, ';', 2)) AS BIGINT) END AS stated_lines,
            CASE WHEN regexp_full_match(trim(split_part(trailer, ';', 3)), '[0-9]+')
                 THEN CAST(trim(split_part(trailer, ';', 3)) AS BIGINT) END AS stated_sales
  FROM f
)
SELECT archive, member, landed_at, stated_lines, stated_sales, found_lines, found_sales,
       coalesce(stated_lines = found_lines AND stated_sales = found_sales, false) AS complete
FROM s
"""
