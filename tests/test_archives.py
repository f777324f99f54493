"""Landed zip files: listing, calendar, unzip semantics, rejects, and the whole extract."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F
from deedflow.plans.extract import extract_archives, ingest_landing_folder
from deedflow.schema import RELEASE_ARCHIVES
from deedflow.sources import archives
from deedflow.sources.tables import read_release_archives
from tests.frames import assert_same_rows, spark_rows

# Made-up sale line for the archive tests.
SALE = "B;216;1001;1;20240108 01:00;;;12;HIGH ST;LAWSON;2783;650;M;20231102;;800000;R2;R;RESIDENCE;;;;;AT1;"


def _zip(members) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def landed():
    nested = _zip([("b.dat", f"{SALE}\n"), ("deep.zip", _zip([("x.dat", SALE)]))])
    files = {
        "/landing/releases/1/20240108.zip": _zip([("a.DAT", f"{SALE}\r\n{SALE}\r\n"), ("notes.txt", "x")]),
        "/landing/releases/1/2023.ZIP": _zip([("w1.zip", nested)]),
        "/landing/releases/1/2022.zip": _zip([("bad.dat", b"B;\xff\n"), ("good.dat", f"{SALE}\n")]),
        "/landing/releases/1/2021.zip": _zip([("a.dat", f"{SALE}\n"), ("x.zip", b"not a zip"), ("z.dat", SALE)]),
        "/landing/releases/1/2020.zip": b"<html>error page</html>",
        "/landing/releases/1/2019.zip": b"",
        "/landing/releases/1/sub/2019.zip": _zip([("s.dat", SALE)]),
        "/landing/releases/1/readme.txt": b"text",
    }
    return files


@pytest.fixture(scope="module")
def files_df(spark, landed):
    rows = [(p, 1, dt.datetime(2024, 1, 9), len(c), bytearray(c)) for p, c in landed.items()]
    return spark.createDataFrame(rows, RELEASE_ARCHIVES)


def test_scan_lists_zip_names_one_level_deep(files_df):
    names = sorted(r.archive for r in archives.scan_archives(files_df).collect())
    assert names == ["2019.zip", "2020.zip", "2021.zip", "2022.zip", "2023.ZIP", "20240108.zip"]


def test_members_lines_and_rejects(files_df):
    unpacked = archives.unpack_archives(archives.scan_archives(files_df)).cache()
    members = sorted(
        (r.path.rsplit("/", 1)[1], r.member_seq, r.member, r.valid_utf8)
        for r in archives.expand_archives(unpacked).collect()
    )
    assert members == [
        ("2021.zip", 1, "a.dat", True),
        ("2022.zip", 1, "bad.dat", False),
        ("2022.zip", 2, "good.dat", True),
        ("2023.ZIP", 1, "w1.zip/b.dat", True),
        ("20240108.zip", 1, "a.DAT", True),
    ]
    rejects = sorted(
        (r.path.rsplit("/", 1)[1], r.member, r.reason)
        for r in archives.quarantine_inputs(unpacked).collect()
    )
    assert rejects == [
        ("2019.zip", None, "bad_zip"), ("2020.zip", None, "bad_zip"),
        ("2021.zip", "x.zip", "bad_zip"), ("2022.zip", "bad.dat", "bad_utf8"),
    ]
    lines = archives.decode_lines(unpacked).groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    assert dict(lines.collect()) == {"a.DAT": 2, "w1.zip/b.dat": 1, "good.dat": 1, "a.dat": 1}
    unpacked.unpersist()


def test_landing_folder_gives_only_due_releases(spark, landed, scratch):
    late = {"/landing/releases/2/20240603.zip": b"damaged, but not due", "/landing/releases/2/1980.zip": b"",
            "/landing/releases/2/20240108.zip": landed["/landing/releases/1/20240108.zip"]}
    for path, content in (landed | late).items():
        local = scratch + path
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as fh:
            fh.write(content)
    root = f"{scratch}/landing/releases"
    sales = ingest_landing_folder(spark, root, f"{scratch}/out", dt.date(2024, 6, 12), dt.date(1990, 1, 1))
    # two lines in each drop's weekly file, and one each from 2021, 2022 and 2023
    assert sales.count() == 7
    rejects = spark.read.parquet(f"{scratch}/out/rejects").collect()
    assert {(os.path.basename(r.path), r.member, r.reason) for r in rejects} == {
        ("2019.zip", None, "bad_zip"), ("2020.zip", None, "bad_zip"), ("2021.zip", "x.zip", "bad_zip"),
        ("2022.zip", "bad.dat", "bad_utf8")}


def test_files_that_are_not_due_change_nothing(spark, files_df, scratch):
    def ingest(files, name):
        due = archives.due_releases(archives.scan_archives(files), dt.date(2024, 6, 12))
        return spark_rows(extract_archives(due, f"{scratch}/{name}", dt.date(2024, 6, 12), dt.date(1990, 1, 1)))

    more = spark.createDataFrame(
        [(f"/landing/releases/9/{name}", 9, dt.datetime(2024, 1, 9), 3, bytearray(b"bad"))
         for name in ("20240610.zip", "1900.zip", "other.zip")], RELEASE_ARCHIVES)
    assert_same_rows(ingest(files_df, "a"), ingest(files_df.union(more), "b"))
    assert spark.read.parquet(f"{scratch}/a/rejects").count() == spark.read.parquet(f"{scratch}/b/rejects").count()


def test_line_splitting_matches_python(spark):
    text = "a\r\nb\rc\nd\x0be\x1cf\x85g h \n\nlast\r"
    content = _zip([("m.dat", text.encode("utf-8"))])
    df = spark.createDataFrame(
        [("/landing/releases/1/1999.zip", 1, dt.datetime(2024, 1, 1), len(content), bytearray(content))],
        RELEASE_ARCHIVES,
    )
    got = archives.decode_lines(archives.unpack_archives(df, chunk_bytes=3)).orderBy("line_no")
    assert [r.line for r in got.collect()] == text.splitlines()


def test_select_releases_calendar(spark):
    names = [f"2024{m:02d}{d:02d}.zip" for m in range(1, 7) for d in range(1, 32)
             if _valid(2024, m, d)] + [f"{y}.zip" for y in range(1985, 2025)] + ["2024011.zip"]
    rows = [(f"/landing/releases/1/{n}", 1, dt.datetime(2024, 1, 1), 1, bytearray(b"x")) for n in names]
    scanned = archives.scan_archives(spark.createDataFrame(rows, RELEASE_ARCHIVES))
    out = archives.select_releases(scanned, dt.date(2024, 6, 12)).collect()
    weekly = sorted(r.release_date for r in out if r.kind == "weekly")
    yearly = sorted(r.release_year for r in out if r.kind == "yearly")
    assert len(weekly) == 22 and weekly[0] == dt.date(2024, 1, 1) and weekly[-1] == dt.date(2024, 5, 27)
    assert yearly == list(range(1989, 2024))
    early = archives.select_releases(scanned, dt.date(2024, 1, 15)).where("kind = 'weekly'")
    assert early.count() == 0


def _valid(y, m, d):
    try:
        dt.date(y, m, d)
        return True
    except ValueError:
        return False


def _dat_members(content, nested=False):
    """The bytes of each data member up to the first damage, one level of zips deep."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for name in archive.namelist():
                kind = name.lower()[-4:]
                if kind == ".dat":
                    yield archive.read(name)
                elif kind == ".zip" and not nested:
                    yield from _dat_members(archive.read(name), nested=True)
    except zipfile.BadZipFile:
        if nested:
            raise


def _python_lines(spark, data_dir):
    """Lines of the landed zips, numbered as they are read, without undecodable members."""
    landed = re.compile(r"/landing/releases/[^/]+/[^/]+\.zip", re.IGNORECASE)
    rows = []
    for file in read_release_archives(spark, data_dir).collect():
        members = _dat_members(bytes(file.content)) if landed.fullmatch(file.path) else ()
        for seq, data in enumerate(members, 1):
            with contextlib.suppress(UnicodeDecodeError):
                rows += [((file.path, seq, no), line) for no, line in enumerate(data.decode().splitlines(), 1)]
    return rows


def test_damaged_data_is_rejected_and_other_files_are_read(spark):
    """Made-up zips: one with a damaged member, one with a damaged zip inside, one sound."""
    def zipped(name, data):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(name, data)
        return out.getvalue()

    def damaged(content):
        at = content.index(b"PK\x01\x02") // 2
        return content[:at] + bytes(b ^ 0xFF for b in content[at:at + 20]) + content[at + 20:]

    text = "".join(f"B;{i * 7919 % 1000};{i}\n" for i in range(400))
    files = [("a.zip", damaged(zipped("X.DAT", text))), ("b.zip", zipped("IN.zip", damaged(zipped("Y.DAT", text)))),
             ("c.zip", zipped("Z.DAT", text))]
    unpacked = archives.unpack_archives(spark.createDataFrame(files, "path string, content binary"))
    rejects = archives.quarantine_inputs(unpacked).collect()
    assert {(r.path, r.reason) for r in rejects} == {("a.zip", "bad_zip"), ("b.zip", "bad_zip")}
    assert {r.path for r in archives.decode_lines(unpacked).collect()} >= {"c.zip"}
