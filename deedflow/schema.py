"""Declared schemas of the tables the jobs read and write.

Every input is read with one of these schemas instead of inferring it, and every
output table is shaped by ``CLEAN_SALES`` so that its columns and types never depend
on the data that happened to arrive.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed text lines of release files, one row per line.
RELEASE_LINES = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Landed release files, one row per file, with the raw bytes.
RELEASE_ARCHIVES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("drop_id", T.LongType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ZONE_CODES = T.StructType([
    T.StructField("zone_code", T.StringType()),
    T.StructField("zone_class", T.StringType()),
    T.StructField("description", T.StringType()),
])

DISTRICTS = T.StructType([
    T.StructField("district_code", T.StringType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

# The clean sales table: 20 columns in publication order.
CLEAN_SALES = T.StructType([
    T.StructField("property_id", T.StringType()),
    T.StructField("sale_counter", T.StringType()),
    T.StructField("download_datetime", T.StringType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("unit_number", T.StringType()),
    T.StructField("house_number", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("post_code", T.IntegerType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("area_type", T.StringType()),
    T.StructField("contract_date", T.DateType()),
    T.StructField("settlement_date", T.DateType()),
    T.StructField("purchase_price", T.DoubleType()),
    T.StructField("zoning", T.StringType()),
    T.StructField("nature_of_property", T.StringType()),
    T.StructField("primary_purpose", T.StringType()),
    T.StructField("strata_lot_number", T.StringType()),
    T.StructField("dealing_number", T.StringType()),
    T.StructField("legal_description", T.StringType()),
])

SALE_COLUMNS = [f.name for f in CLEAN_SALES.fields]

# Column headers of the published extract's CSV, in the same order as ``SALE_COLUMNS``.
CSV_HEADERS = [
    "Property ID", "Sale counter", "Download date / time", "Property name",
    "Property unit number", "Property house number", "Property street name",
    "Property locality", "Property post code", "Area", "Area type",
    "Contract date", "Settlement date", "Purchase price", "Zoning",
    "Nature of property", "Primary purpose", "Strata lot number",
    "Dealing number", "Property legal description",
]

# Text columns that the cleaning step title-cases.
TITLE_CASE_COLUMNS = ["property_name", "street_name", "locality", "primary_purpose"]

# Provenance carried by every line-derived row.
PROVENANCE = ["archive", "member", "line_no", "landed_at"]
