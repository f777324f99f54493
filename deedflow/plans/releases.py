"""Reports on the releases themselves: summaries kept per release, gaps and differences.

The price trend can be kept current from stored summaries: a release is read once, when it
is added, and leaves one small row per month with its number of sales and a quantile sketch
of its prices. Sketches merge, so the trend never reads the sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.functions.calendar import as_date
from deedflow.operators import legal, records
from deedflow.operators.trends import fill_calendar
from deedflow.plans.extract import sale_outcomes

#: Accuracy of the price sketches: the median's rank is off by 0.3% of the sales on average.
SKETCH_SIZE = 1000
SUMMARY = "month_end date, sales long, prices binary, archive string"


def add_release_summaries(spark: SparkSession, lines: DataFrame, store: str, as_of, earliest) -> None:
    """Summarise the releases of ``lines`` that ``store`` has no summary of, and add theirs.

    The store has a folder per release, so the names of known releases are read off the
    folders, and lines of known releases are filtered out where they are read.
    """
    spark.createDataFrame([], SUMMARY).write.mode("append").partitionBy("archive").parquet(store)
    known = [row.archive for row in spark.read.schema(SUMMARY).parquet(store).select("archive").distinct().collect()]
    new = lines.where(~F.col("archive").isin(known)) if known else lines
    sales = sale_outcomes(new, as_of, earliest).where("reason IS NULL")
    summaries = sales.groupBy("archive", F.last_day("contract_date").alias("month_end")).agg(
        F.count("purchase_price").alias("sales"),
        F.kll_sketch_agg_double("purchase_price", SKETCH_SIZE).alias("prices"))
    summaries.select("month_end", "sales", "prices", "archive").write.mode("append").partitionBy("archive").parquet(store)


def summary_trend(spark: SparkSession, store: str) -> DataFrame:
    """month_end, sales and approx_median_price of every month, from the stored summaries alone."""
    monthly = spark.read.schema(SUMMARY).parquet(store).groupBy("month_end").agg(
        F.sum("sales").alias("sales"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    median = F.when(F.col("sales") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
    return fill_calendar(
        monthly.select("month_end", "sales", median.alias("approx_median_price")), "month", fill={"sales": 0})


def release_completeness(lines: DataFrame) -> DataFrame:
    """Every landed file with the counts that its trailer states and those found.

    A file is what landed for one archive and member at one time; lines landed twice in it
    count once. Its trailer is its last ``Z`` line: it states the number of lines up to
    itself and of sale lines. Without a trailer, or if a stated count is not a number, the
    file is incomplete.
    """
    file = ["archive", "member", "landed_at"]
    is_trailer = F.col("line").startswith("Z;")
    last = F.max(F.when(is_trailer, F.struct("line_no", "line"))).over(Window.partitionBy(*file))
    counted = lines.withColumn("trailer", last).where(
        F.col("trailer").isNull() | (F.col("line_no") <= F.col("trailer.line_no")))
    # a file's lines are together already, so copies go without another shuffle
    once = counted.groupBy(*file, "line_no").agg(
        F.max(F.col("line").startswith("B;")).alias("is_sale"), F.first("trailer.line").alias("trailer"))

    def stated(field: int):
        text = F.btrim(F.get(F.split("trailer", ";"), F.lit(field)))
        return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))

    return once.groupBy(*file).agg(
        F.first("trailer").alias("trailer"), F.count(F.lit(1)).alias("found_lines"),
        F.count_if("is_sale").alias("found_sales"),
    ).select(
        *file, stated(1).alias("stated_lines"), stated(2).alias("stated_sales"), "found_lines", "found_sales"
    ).withColumn("complete", F.coalesce(
        (F.col("stated_lines") == F.col("found_lines")) & (F.col("stated_sales") == F.col("found_sales")), F.lit(False)))


def release_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The records that two releases of one table hold in different numbers.

    Records are equal if all columns are, nulls included. ``earlier_copies`` and
    ``later_copies`` count them; a correction shows as one record gone and one new.
    """
    columns = earlier.columns
    both = earlier.withColumn("earlier", F.lit(1)).unionByName(later.select(columns).withColumn("earlier", F.lit(0)))
    return both.groupBy(*columns).agg(
        F.sum("earlier").alias("earlier_copies"), F.sum(1 - F.col("earlier")).alias("later_copies")
    ).where("earlier_copies <> later_copies")


def first_landings(lines: DataFrame, as_of, earliest) -> DataFrame:
    """contract_date and landed_at of each current-layout sale, from the line that landed first."""
    sales = sale_outcomes(lines, as_of, earliest).where("reason IS NULL AND layout = 'current'")
    return sales.groupBy(*records.LEGAL_KEY).agg(
        F.min_by(F.struct("contract_date", "landed_at"), F.struct(*legal.LANDED_ORDER)).alias("sale")).select("sale.*")


def expected_monthly_volume(lines: DataFrame, as_of, earliest, months: int = 12) -> DataFrame:
    """How many sales each of the last ``months`` months will have once late ones have landed.

    The sales of a month that have landed so far grow by the same factors as those of
    earlier months did at the same age. Only lines landed up to ``as_of`` count; without any
    sale there are no rows.
    """
    as_of = as_date(as_of)
    landed = lines.where(F.to_date("landed_at") <= F.lit(as_of))

    def month(day):
        return (F.year(day) * 12 + F.month(day)).cast("int")

    counts = first_landings(landed, as_of, earliest).groupBy(
        month("contract_date").alias("month"), month("landed_at").alias("landed")).agg(F.count(F.lit(1)).alias("sales"))
    span = counts.agg(F.min("landed").alias("first")).where("first IS NOT NULL")
    last = as_of.year * 12 + as_of.month
    age = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    aged = counts.crossJoin(F.broadcast(span)).withColumn("age", age)  # one row with the first landing
    at = F.col("month") + F.col("age")
    seen = (at >= F.col("first")) & (at < last)

    def known(by):
        return F.sum(F.when(seen & (F.col("landed") <= by), F.col("sales")).otherwise(0))

    growth = aged.groupBy("age").agg((F.coalesce(F.try_divide(known(at + 1), known(at)), F.lit(1.0))).alias("growth"))
    recent = span.select(F.explode(F.sequence(F.lit(last - months + 1), F.lit(last))).alias("month"))
    reported = recent.join(counts, "month", "left").groupBy("month").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    factors = reported.join(growth, F.col("age") >= last - F.col("month")).groupBy("month", "sales").agg(
        F.product("growth").alias("factor"))
    year, number = F.floor((F.col("month") - 1) / 12), (F.col("month") - 1) % 12 + 1
    return factors.select(
        F.last_day(F.make_date(year.cast("int"), number.cast("int"), F.lit(1))).alias("month_end"),
        F.col("sales").cast("long").alias("reported_sales"), (F.col("sales") * F.col("factor")).alias("expected_sales"))
