"""CSV export and snapshots: exact round trips, empty input, same-day replacement."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from deedflow.schema import CLEAN_SALES, SALE_COLUMNS
from deedflow.sources import storage
from deedflow.sources.tables import read_sale_extract


def _expected_after_csv(df):
    return df.select([
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f.name) for f in CLEAN_SALES.fields
    ])


def _odd_rows(spark):
    # Made-up rows with quotes, padding, commas, huge and tiny numbers and nulls.
    base = [None] * len(SALE_COLUMNS)
    a = list(base)
    a[0], a[3], a[6], a[7] = "1", 'Say "Hi", Ltd', "  12 ", ""
    a[8], a[9], a[11], a[13] = 2783, 0.2534 * 10000, dt.date(2023, 11, 2), 1.2e7
    b = list(base)
    b[0], b[9], b[13], b[19] = "2", 1e-7, 123456789012.5, "LOT 1\nDP 2"
    return spark.createDataFrame([tuple(a), tuple(b), tuple(a)], CLEAN_SALES)


def test_csv_round_trip_odd_rows(spark, scratch):
    df = _odd_rows(spark)
    folder = f"{scratch}/csv"
    assert storage.write_sales_csv(df, folder)
    back = storage.read_sales_csv(spark, folder)
    expected = _expected_after_csv(df)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder))
                   if f.startswith("part-"))
    assert '"12000000.0"' in text and "E7" not in text
    assert '"Say ""Hi"", Ltd"' in text and '"  12 "' in text


def test_csv_round_trip_sale_extract(spark, sf001, scratch):
    df = read_sale_extract(spark, sf001)
    folder = f"{scratch}/csv"
    storage.write_sales_csv(df, folder)
    back = storage.read_sales_csv(spark, folder)
    expected = _expected_after_csv(df)
    assert back.count() == df.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_empty_table_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], CLEAN_SALES)
    assert not storage.write_sales_csv(empty, f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")


def test_snapshot_same_day_replaces_other_days_kept(spark, sf001, scratch):
    df = read_sale_extract(spark, sf001)
    root = f"{scratch}/published"
    first = storage.publish_snapshot(df.limit(10), root, dt.date(2024, 6, 5))
    storage.publish_snapshot(df.limit(3), root, dt.date(2024, 6, 12))
    again = storage.publish_snapshot(df, root, dt.date(2024, 6, 12))
    latest = storage.read_snapshot(spark, again["latest"])
    dated = storage.read_snapshot(spark, again["snapshot"])
    assert latest.count() == df.count() == dated.count()
    assert latest.exceptAll(df).count() == 0 and df.exceptAll(latest).count() == 0
    assert storage.read_snapshot(spark, first["snapshot"]).count() == 10
    empty = storage.publish_snapshot(spark.createDataFrame([], CLEAN_SALES), root, dt.date(2024, 6, 12))
    assert storage.read_snapshot(spark, empty["latest"]).count() == 0
    assert storage.read_snapshot(spark, empty["snapshot"]).count() == 0
    assert storage.read_snapshot(spark, first["snapshot"]).count() == 10


def test_published_headers_load_by_position(spark, scratch):
    df = _odd_rows(spark)
    folder = f"{scratch}/published_csv"
    assert storage.write_sales_csv(df, folder, published_headers=True)
    first = sorted(f for f in os.listdir(folder) if f.startswith("part-"))[0]
    assert open(os.path.join(folder, first)).readline().startswith('"Property ID","Sale counter"')
    back = storage.read_sales_csv(spark, folder)
    expected = _expected_after_csv(df)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
