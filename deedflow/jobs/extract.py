"""Extract jobs over the landed release lines (``release_lines``).

The step-by-step jobs expose each stage of the extract on its own; the composed ones
(``clean_sales_from_lines`` and friends) write their tables into a fresh folder under
the checkpoint root and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.values import normalize_day_month_year
from deedflow.jobs import params as P
from deedflow.operators import cleaning, legal, records
from deedflow.plans import extract
from deedflow.schema import PROVENANCE
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table
from deedflow.sources.tables import read_districts, read_release_lines, table_path
from deedflow.streaming import landing


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_release_lines(spark, data_dir)


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and legal-description lines with their record type."""
    return records.route_records(_lines(spark, data_dir)).select(*PROVENANCE, "record_type", "line")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed lines split into fields."""
    routed = records.route_records(_lines(spark, data_dir))
    return records.split_fields(routed).select(*PROVENANCE, "record_type", "fields", "n_fields")


def _detected(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = records.route_records(_lines(spark, data_dir)).where(F.col("record_type") == "B")
    return records.detect_layout(records.split_fields(routed))


def detect_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout of every sale line."""
    return _detected(spark, data_dir).select(*PROVENANCE, "source", "n_fields", "layout")


def parse_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-layout sale lines as named text columns."""
    return records.parse_current_records(_detected(spark, data_dir))


def parse_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived-layout sale lines as named text columns."""
    return records.parse_archived_records(_detected(spark, data_dir))


def normalize_archived_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived contract dates before and after normalising."""
    detected = _detected(spark, data_dir).where(
        (F.col("layout") == "archived") & (F.col("n_fields") >= records.ARCHIVED_MIN_FIELDS)
    )
    raw = F.get("fields", records.ARCHIVED_FIELDS["contract_date"])
    return detected.select(
        *PROVENANCE, raw.alias("raw_contract_date"), normalize_day_month_year(raw).alias("contract_date")
    )


def parse_legal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal-description records with their untrimmed key."""
    return records.legal_records(_lines(spark, data_dir))


def last_legal_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legal-description lookup: last text read per key."""
    return legal.last_legal_description(records.legal_records(_lines(spark, data_dir)))


def legal_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose legal descriptions disagree, with the winner."""
    return legal.legal_description_conflicts(records.legal_records(_lines(spark, data_dir)))


def attach_legal_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-layout records with their legal description."""
    lines = _lines(spark, data_dir)
    current = records.parse_current_records(
        records.detect_layout(records.split_fields(
            records.route_records(lines).where(F.col("record_type") == "B")))
    )
    lookup = legal.last_legal_description(records.legal_records(lines))
    joined = legal.attach_legal_description(current, lookup)
    return joined.select(*PROVENANCE, *records.LEGAL_KEY, F.col("_lk_text").alias("legal_description"))


def _union(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.union_layouts(_lines(spark, data_dir))


def union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records of both layouts as one text table."""
    return _union(spark, data_dir).select(*PROVENANCE, "layout", *records.RECORD_COLUMNS)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract and settlement dates typed."""
    return cleaning.coerce_dates(_union(spark, data_dir)).select(
        *PROVENANCE, "property_id", "contract_date", "settlement_date"
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post code, area and price typed."""
    return cleaning.coerce_numbers(_union(spark, data_dir)).select(
        *PROVENANCE, "property_id", "post_code", "area", "purchase_price"
    )


def hectares_to_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas in square metres."""
    typed = cleaning.coerce_numbers(_union(spark, data_dir))
    return cleaning.hectares_to_sqm(typed).select(*PROVENANCE, "property_id", "area_type", "area")


def title_case_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, street, locality and purpose title-cased."""
    return cleaning.title_case_text(_union(spark, data_dir)).select(
        *PROVENANCE, "property_name", "street_name", "locality", "primary_purpose"
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records shaped to the 20 output columns, as text."""
    return cleaning.conform_columns(_union(spark, data_dir), typed=False)


def drop_future_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records contracted on or before the run date."""
    typed = cleaning.coerce_dates(_union(spark, data_dir))
    kept = cleaning.drop_future_contracts(typed, P.RUN_DATE)
    return kept.select(*PROVENANCE, "property_id", "contract_date")


def drop_early_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records not contracted before the earliest date."""
    typed = cleaning.coerce_dates(_union(spark, data_dir))
    kept = cleaning.drop_early_contracts(typed, P.EARLIEST)
    return kept.select(*PROVENANCE, "property_id", "contract_date")


def sales_by_district_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced clean sales and exact median price per region and contract year."""
    return extract.sales_by_region(
        _lines(spark, data_dir), read_districts(spark, data_dir), P.RUN_DATE, P.EARLIEST
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late clean sales land after their contract month."""
    return extract.late_arrival_profile(_lines(spark, data_dir), P.RUN_DATE, P.EARLIEST, late_days=90)


def recover_valnet_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of archived lines whose source code holds digits."""
    return extract.recover_valnet_sales(_lines(spark, data_dir), P.RUN_DATE, P.EARLIEST)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, records parsed, removed and exported in one run."""
    return extract.cleaning_audit(_lines(spark, data_dir), P.RUN_DATE, P.EARLIEST)


def release_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, records and exports contributed by each release file."""
    return extract.release_line_counts(_lines(spark, data_dir), P.RUN_DATE, P.EARLIEST)


def district_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per district and month, with district names."""
    return extract.district_monthly_volume(
        _lines(spark, data_dir), read_districts(spark, data_dir), P.RUN_DATE, P.EARLIEST
    )


def clean_sales_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table from the landed lines, written and read back."""
    out_dir = new_work_dir(spark, "clean_sales")
    sales, _ = extract.write_clean_extract(_lines(spark, data_dir), out_dir, P.RUN_DATE, P.EARLIEST)
    return sales


def clean_sales_keep_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with the future-date rule off."""
    out_dir = new_work_dir(spark, "clean_sales_keep_undated")
    sales, _ = extract.write_clean_extract(_lines(spark, data_dir), out_dir, P.RUN_DATE, P.EARLIEST,
                                 filter_future=False)
    return sales


def rejected_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines that do not reach the clean table, with the reason."""
    rejected = extract.rejected_sale_lines(_lines(spark, data_dir), P.RUN_DATE, P.EARLIEST)
    return write_table(rejected, new_work_dir(spark, "rejected_sale_lines"))


def upsert_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed lines, batch after batch, into the table of newest sales per key."""
    work = new_work_dir(spark, "upsert_latest_sales")
    source = table_path(data_dir, "release_lines")
    landing.merge_latest_sales(spark, source, work, P.RUN_DATE, P.EARLIEST)
    return landing.latest_sales(spark, work)


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of each sale and when it was the newest."""
    return extract.sale_version_history(_lines(spark, data_dir), P.RUN_DATE, P.EARLIEST)
