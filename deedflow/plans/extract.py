"""The extract job: landed release lines to the clean, typed sales table.

Plan shape, for one run over all landed lines:

* one narrow stage over the ``B`` lines: split, detect layout, map fields, type
  values and decide each line's fate (``sale_outcomes``);
* one partial aggregation of the ``C`` lines into the legal-description lookup, which
  leaves the lookup hash-partitioned on the sale key;
* one left join of the kept records to the lookup (only the record side shuffles);
  the writing job first stores both sides, so that Spark can split a hot sale key;
* a final narrow stage: hectares, title case, empty-to-null, fixed 20 columns.

Counts for the audit, the per-file report and the reject table come from the same
``sale_outcomes`` projection, so they agree with the clean table by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.functions.barrier import materialize_columns
from deedflow.operators import cleaning, legal, records
from deedflow.operators.cleaning import conform_columns, normalise_records, rejection_reason
from deedflow.operators.stats import counted_median, value_counts
from deedflow.schema import SALE_COLUMNS
from deedflow.sources import archives
from deedflow.sources.publish import write_table


def sale_outcomes(lines: DataFrame, as_of, earliest, filter_future: bool = True,
                  filter_early: bool = True, archived_pattern: str = records.LETTERS_ONLY,
                  all_lines: bool = False) -> DataFrame:
    """Sale records typed, with ``reason`` the first rule that rejects them (null: kept)."""
    recs = records.sale_records(lines, archived_pattern, all_lines=all_lines)
    typed = cleaning.type_records(recs)
    reason = rejection_reason(as_of, earliest, filter_future, filter_early)
    if all_lines:
        reason = F.when(F.col("is_sale"), reason)
    return materialize_columns(typed.withColumn("reason", reason))


def attach_and_finish(kept: DataFrame, lookup: DataFrame, keep=()) -> DataFrame:
    """Legal descriptions for current records, then hectares, title case and nulls."""
    joined = legal.attach_legal_description(kept, lookup)
    text = F.when(F.col("layout") == "current", F.col("_lk_text")).otherwise(F.col("legal_description"))
    finished = normalise_records(joined.withColumn("legal_description", text).drop("_lk_text"))
    return conform_columns(finished, typed=True, keep=keep)


def clean_sales(lines: DataFrame, as_of, earliest, filter_future: bool = True,
                filter_early: bool = True, archived_pattern: str = records.LETTERS_ONLY,
                order=legal.LANDED_ORDER, keep=()) -> DataFrame:
    """The clean sales table from landed lines: 20 typed columns (plus ``keep``)."""
    kept = sale_outcomes(lines, as_of, earliest, filter_future, filter_early,
                         archived_pattern).where(F.col("reason").isNull())
    lookup = legal.last_legal_description(records.legal_records(lines), order)
    return attach_and_finish(kept, lookup, keep)


def union_layouts(lines: DataFrame, order=legal.LANDED_ORDER) -> DataFrame:
    """Parsed records of both layouts as text, current ones with their legal description."""
    parsed = records.sale_records(lines).where(F.col("parsed"))
    lookup = legal.last_legal_description(records.legal_records(lines), order)
    joined = legal.attach_legal_description(parsed, lookup)
    text = F.when(F.col("layout") == "current", F.col("_lk_text")).otherwise(F.col("legal_description"))
    return joined.withColumn("legal_description", text).drop("_lk_text")


def cleaning_audit(lines: DataFrame, as_of, earliest, filter_future: bool = True,
                   filter_early: bool = True) -> DataFrame:
    """Lines read, records parsed, removed by each date rule and exported, in one pass."""
    out = sale_outcomes(lines, as_of, earliest, filter_future, filter_early, all_lines=True)
    reason = F.col("reason")
    return out.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("is_sale") & F.col("parsed")).alias("records_parsed"),
        F.count_if(reason.isin(cleaning.NO_VALID_CONTRACT_DATE, cleaning.AFTER_AS_OF)).alias("removed_future"),
        F.count_if(reason == cleaning.BEFORE_EARLIEST).alias("removed_early"),
        F.count_if(F.col("is_sale") & F.col("parsed") & reason.isNull()).alias("exported"),
    )


def release_line_counts(lines: DataFrame, as_of, earliest) -> DataFrame:
    """Per release file: lines, sale and legal lines, parsed and exported records."""
    out = sale_outcomes(lines, as_of, earliest, all_lines=True)
    parsed = F.col("is_sale") & F.col("parsed")
    return out.groupBy("archive").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_sale")).alias("sale_lines"),
        F.count_if(F.col("line").startswith("C;")).alias("legal_lines"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(parsed & F.col("reason").isNull()).alias("exported"),
    )


def rejected_sale_lines(lines: DataFrame, as_of, earliest, filter_future: bool = True,
                        filter_early: bool = True) -> DataFrame:
    """Every sale line that does not reach the clean table, with the rule that removed it."""
    out = sale_outcomes(lines, as_of, earliest, filter_future, filter_early)
    carried = [c for c in lines.columns if c != "line"]
    return out.where(F.col("reason").isNotNull()).select(*carried, "layout", "reason", "line")


def district_monthly_volume(lines: DataFrame, districts: DataFrame, as_of, earliest) -> DataFrame:
    """Clean sales per district and contract month, with district name and region.

    Counts need no legal descriptions, so this skips the lookup join entirely and
    aggregates before joining the small district table.
    """
    kept = sale_outcomes(lines, as_of, earliest).where(F.col("reason").isNull())
    counts = kept.groupBy("district_code", F.last_day("contract_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("purchase_price").alias("priced_sales"),
    )
    names = districts.select("district_code", "district_name", "region_name")
    return counts.join(names, "district_code", "left").select(
        "district_code", "month_end", "district_name", "region_name", "sales", "priced_sales"
    )


def sales_by_region(lines: DataFrame, districts: DataFrame, as_of, earliest) -> DataFrame:
    """Priced clean sales and their exact median price per region and contract year.

    Needs no legal descriptions, so it skips the lookup join. The district table is a
    small fixed dimension that Catalyst broadcasts from its measured size; a district
    missing from it gives a null region, which forms its own group.
    """
    kept = sale_outcomes(lines, as_of, earliest).where(
        F.col("reason").isNull() & F.col("purchase_price").isNotNull()
    )
    regions = districts.select("district_code", "region_name")
    joined = kept.select("district_code", "contract_date", "purchase_price").join(
        regions, "district_code", "left"
    )
    counts = value_counts(joined, ["region_name", F.year("contract_date").alias("contract_year")], "purchase_price")
    return counts.groupBy("region_name", "contract_year").agg(
        F.sum("rows").alias("sales"), counted_median("purchase_price").alias("median_price"),
    )


def late_arrival_profile(lines: DataFrame, as_of, earliest, late_days: int = 90) -> DataFrame:
    """How late clean sales land: per contract month, the sales, those landing more than
    ``late_days`` after the month ended, their share, and the exact median lag in days.

    Sizes the window in which recent months are still incomplete.
    """
    kept = sale_outcomes(lines, as_of, earliest).where(F.col("reason").isNull())
    month_end = F.last_day("contract_date")
    lag = F.datediff(F.to_date("landed_at"), F.col("contract_date"))
    late = F.datediff(F.to_date("landed_at"), month_end) > late_days
    counts = value_counts(
        kept.select(month_end.alias("month_end"), late.alias("late"), lag.alias("lag")), ["month_end", "late"], "lag")
    late_sales = F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0))
    return counts.groupBy("month_end").agg(
        F.sum("rows").alias("sales"),
        late_sales.alias("late_sales"),
        (late_sales / F.sum("rows")).alias("late_share"),
        counted_median("lag").alias("median_lag_days"),
    )


def recover_valnet_sales(lines: DataFrame, as_of, earliest) -> DataFrame:
    """Clean rows for archived lines whose source code holds digits (such as VALNET1)."""
    recs = cleaning.type_records(records.recovered_archived_records(lines).where(F.col("parsed")))
    kept = recs.withColumn("reason", rejection_reason(as_of, earliest)).where(F.col("reason").isNull())
    return conform_columns(normalise_records(kept), typed=True)


def upsert_latest_sales(cleaned_current: DataFrame, order=legal.LANDED_ORDER) -> DataFrame:
    """One row per sale key: the version whose line was read last.

    ``cleaned_current`` holds clean current-layout rows plus ``district_code`` and the
    read-order columns. ``max_by`` combines map-side, so a hot key costs one row per
    task in the shuffle.
    """
    value_cols = ["district_code", *SALE_COLUMNS]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_v")
    return cleaned_current.groupBy(*records.LEGAL_KEY).agg(latest).select("_v.*")


def sale_version_history(lines: DataFrame, as_of, earliest) -> DataFrame:
    """Every published version of each re-issued sale, with the period in which it was the newest.

    Of the lines of a sale that land together, the one read last counts. Landing again
    unchanged starts no version. ``valid_to`` is null for the version that still holds.
    """
    kept = sale_outcomes(lines, as_of, earliest).where(F.col("reason").isNull() & (F.col("layout") == "current"))
    sales = conform_columns(normalise_records(kept), typed=True, keep=["district_code", *legal.LANDED_ORDER])
    key = records.LEGAL_KEY
    values = [c for c in SALE_COLUMNS if c not in key and c != "legal_description"]
    # one row per sale and landing, combined before the shuffle
    states = sales.groupBy(*key, "landed_at").agg(
        F.max_by(F.struct(*values), F.struct(*legal.LANDED_ORDER)).alias("state"))
    in_time = Window.partitionBy(*key).orderBy("landed_at")
    versions = (
        states.withColumn("unchanged", F.lag("state").over(in_time).eqNullSafe(F.col("state")))
        .where(~F.col("unchanged"))
        .withColumn("valid_to", F.lead("landed_at").over(in_time))
        .select(*key, "state.*", F.col("landed_at").alias("valid_from"), "valid_to")
    )
    columns = [c for c in SALE_COLUMNS if c != "legal_description"]
    return versions.select("district_code", *columns, "valid_from", "valid_to")


def write_clean_extract(lines: DataFrame, out_dir: str, as_of, earliest, filter_future: bool = True,
                        filter_early: bool = True, order=legal.LANDED_ORDER) -> tuple[DataFrame, DataFrame]:
    """Write the clean table to ``out_dir/sales`` and its audit counts to ``out_dir/audit``.

    The kept records are first written to ``out_dir/records``, with the audit counts
    observed during that write, so the lines are parsed once. The legal lookup is stored
    too, which lets Spark split the join for a sale key with a large share of the
    records. Returns the clean table and the audit, read back.
    """
    observation = Observation("cleaning_audit")
    outcomes = sale_outcomes(lines, as_of, earliest, filter_future, filter_early,
                             all_lines=True)
    reason = F.col("reason")
    parsed = F.col("is_sale") & F.col("parsed")
    observed = outcomes.observe(
        observation,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(parsed).alias("records_parsed"),
        F.count_if(reason.isin(cleaning.NO_VALID_CONTRACT_DATE, cleaning.AFTER_AS_OF)).alias("removed_future"),
        F.count_if(reason == cleaning.BEFORE_EARLIEST).alias("removed_early"),
        F.count_if(parsed & reason.isNull()).alias("exported"),
    )
    kept = observed.where(parsed & reason.isNull()).select("layout", *records.RECORD_COLUMNS)
    stored = write_table(kept, f"{out_dir}/records")
    counts = observation.get
    lookup = write_table(
        legal.last_legal_description(records.legal_records(lines), order), f"{out_dir}/legal"
    )
    sales = write_table(attach_and_finish(stored, lookup), f"{out_dir}/sales")
    names = ["lines_read", "records_parsed", "removed_future", "removed_early", "exported"]
    audit_rows = lines.sparkSession.createDataFrame(
        [tuple(int(counts[n]) for n in names)], ", ".join(f"{n} bigint" for n in names)
    )
    audit = write_table(audit_rows.coalesce(1), f"{out_dir}/audit")
    return sales, audit


def extract_archives(files: DataFrame, out_dir: str, as_of, earliest) -> DataFrame:
    """The clean table from landed zip files (``path``, ``content``), written to ``out_dir``.

    Each file is unzipped once, into ``out_dir/unpacked``. Files and members that cannot be
    read go to ``out_dir/rejects`` and the others are extracted.
    """
    unpacked = write_table(archives.unpack_archives(files), f"{out_dir}/unpacked", partition_by=["kind"])
    write_table(archives.quarantine_inputs(unpacked), f"{out_dir}/rejects")
    lines = archives.decode_lines(unpacked).select(
        F.col("path").alias("archive"), "member_seq", "member", "line_no", "line")
    sales, _ = write_clean_extract(lines, f"{out_dir}/extract", as_of, earliest, order=legal.ARCHIVE_ORDER)
    return sales


def ingest_landing_folder(spark: SparkSession, root: str, out_dir: str, as_of, earliest,
                          years: int = 35, lag_days: int = 14) -> DataFrame:
    """The clean table from a landing folder's zip files that are due on ``as_of``.

    Files are listed first, and only those that the release calendar asks for are opened.
    """
    listed = archives.scan_archives(archives.list_landed_files(spark, root), root)
    due = archives.due_releases(listed, as_of, years, lag_days)
    return extract_archives(archives.read_listed_files(due), out_dir, as_of, earliest)
