"""Landed release files: listing, release calendar, unzipping and decoding.

A release is a zip file in a landing drop folder (``<root>/<drop>/<name>.zip``). It
holds ``.dat`` members at the top level and, for yearly releases, nested zips of
``.dat`` members. Unzipping is the one step that runs Python on executors: it is a
``mapInArrow`` over the file rows that streams each member, so memory stays bounded by
a read chunk plus one line no matter how large a member is. It emits three kinds of
rows into one table (member listing, decoded lines and rejected inputs), so a file is
opened once for all three.

A zip cannot be split, so one file is one task's work; the extract job writes the
unpacked lines to a staging table, and reading that back spreads the lines evenly
over tasks for everything downstream.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.functions.calendar import as_date, first_weekly_release

LANDING_ROOT = "/landing/releases"

UNPACKED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member_seq", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("valid_utf8", T.BooleanType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

MEMBER = "member"
LINE = "line"
REJECT = "reject"
BAD_ZIP = "bad_zip"
BAD_UTF8 = "bad_utf8"


def list_landed_files(spark: SparkSession, root: str = LANDING_ROOT) -> DataFrame:
    """Every file one folder below ``root``, empty ones included, without opening any.

    Rows are shaped like ``release_archives`` without ``content``. Spark's own file sources
    leave out empty files, which are to be rejected visibly, so the listing asks the file
    system itself.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/*")
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [
        (re.sub(r"^file:/+", "/", f.getPath().toString()), f.getPath().getParent().getName(),
         f.getModificationTime() / 1000, f.getLen())
        for f in system.globStatus(pattern) or [] if f.isFile()
    ]
    return spark.createDataFrame(found, "path string, folder string, modified double, length long").select(
        "path", F.col("folder").try_cast("bigint").alias("drop_id"),
        F.timestamp_seconds("modified").cast("timestamp_ntz").alias("modification_time"), "length")


def read_listed_files(listed: DataFrame) -> DataFrame:
    """``listed`` with the ``content`` of its files; no other file is opened."""
    names = [row.path for row in listed.where("length > 0").select("path").collect()]
    contents = listed.sparkSession.createDataFrame([], "_path string, content binary")
    if names:
        escaped = [re.sub(r"([\[\]{}*?\\])", r"\\\1", name) for name in names]
        contents = listed.sparkSession.read.format("binaryFile").load(escaped).select(
            F.regexp_replace("path", "^file:/+", "/").alias("_path"), "content")
    return (
        listed.join(contents, F.col("path") == F.col("_path"), "left").drop("_path")
        .withColumn("content", F.coalesce("content", F.lit(b"")))
    )


def scan_archives(files: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Files directly inside a drop folder of ``root`` whose name ends in ``.zip`` (any case).

    Every such file is listed whatever its content: empty, non-zip and ``_``-prefixed
    ones too, so that the unzip step can reject them visibly.
    """
    pattern = "^" + re.escape(root.rstrip("/")) + r"/[^/]+/([^/]+)$"
    name = F.regexp_extract("path", pattern, 1)
    return (
        files.where(F.col("path").rlike(pattern))
        .withColumn("archive", name)
        .where(F.lower(F.col("archive")).endswith(".zip"))
    )


def due_releases(scanned: DataFrame, as_of, years: int = 35, lag_days: int = 14) -> DataFrame:
    """``scanned`` without the files that the release calendar does not ask for on ``as_of``.

    Due are weekly ``YYYYMMDD.zip`` files dated on a Monday from the year's first weekly
    release up to strictly before ``as_of - lag_days``; yearly ``YYYY.zip`` files of the
    ``years`` years before ``as_of``'s year. Adds ``kind``, ``release_date`` and
    ``release_year``.
    """
    as_of = as_date(as_of)
    first = first_weekly_release(as_of.year)
    before = as_of - dt.timedelta(days=lag_days)
    weekly_digits = F.regexp_extract("archive", r"^([0-9]{8})\.(?i:zip)$", 1)
    yearly_digits = F.regexp_extract("archive", r"^([0-9]{4})\.(?i:zip)$", 1)
    weekly_date = F.when(weekly_digits != "", F.try_to_date(weekly_digits, "yyyyMMdd"))
    yearly = F.when(yearly_digits != "", yearly_digits.cast("int"))
    is_weekly = (
        weekly_date.isNotNull()
        & (F.weekday(weekly_date) == 0)
        & (weekly_date >= F.lit(first))
        & (weekly_date < F.lit(before))
    )
    is_yearly = yearly.between(as_of.year - years, as_of.year - 1)
    kind = F.when(is_weekly, F.lit("weekly")).when(is_yearly, F.lit("yearly"))
    return scanned.where(is_weekly | is_yearly).withColumns({
        "kind": kind,
        "release_date": F.when(is_weekly, weekly_date),
        "release_year": F.when(is_weekly, F.year(weekly_date)).when(is_yearly, yearly),
    })


def select_releases(scanned: DataFrame, as_of, years: int = 35, lag_days: int = 14) -> DataFrame:
    """The listing of the releases due for ingest on ``as_of``, without their content."""
    return due_releases(scanned, as_of, years, lag_days).select(
        "path", "archive", "kind", "release_date", "release_year")


def _make_unpacker(with_lines: bool, batch_rows: int, chunk_bytes: int):
    """Build the per-partition unzip function; self-contained so it ships by value."""

    def unpack(batches):
        import codecs
        import io
        import lzma
        import zipfile
        import zlib

        import pyarrow as pa

        names = [f.name for f in UNPACKED.fields]
        arrow_schema = pa.schema([
            ("path", pa.string()), ("member_seq", pa.int32()), ("member", pa.string()),
            ("kind", pa.string()), ("size", pa.int64()), ("valid_utf8", pa.bool_()),
            ("line_no", pa.int32()), ("line", pa.string()), ("reason", pa.string()),
        ])
        terminators = ("\r\n", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e",
                       "\x85", "\u2028", "\u2029")
        buffer = {n: [] for n in names}

        def emit(path, seq, member, kind, size=None, valid=None, line_no=None, line=None, reason=None):
            for n, v in zip(names, (path, seq, member, kind, size, valid, line_no, line, reason)):
                buffer[n].append(v)

        def flush():
            batch = pa.RecordBatch.from_pydict(buffer, schema=arrow_schema)
            for n in names:
                buffer[n] = []
            return batch

        def chunks(open_member):
            with open_member() as fh:
                while True:
                    block = fh.read(chunk_bytes)
                    if not block:
                        return
                    yield block

        def is_utf8(open_member):
            decoder = codecs.getincrementaldecoder("utf-8")("strict")
            try:
                for block in chunks(open_member):
                    decoder.decode(block)
                decoder.decode(b"", final=True)
                return True
            except UnicodeDecodeError:
                return False

        def strip_end(text):
            for t in terminators:
                if text.endswith(t):
                    return text[: -len(t)]
            return text

        def lines_of(open_member):
            # str.splitlines() over a stream: hold back a last piece that has no
            # terminator yet, or ends in CR that a following LF may complete.
            decoder = codecs.getincrementaldecoder("utf-8")("strict")
            pending = ""
            for block in chunks(open_member):
                text = pending + decoder.decode(block)
                pieces = text.splitlines(keepends=True)
                pending = ""
                if pieces and (pieces[-1] == strip_end(pieces[-1]) or pieces[-1].endswith("\r")):
                    pending = pieces.pop()
                for piece in pieces:
                    yield strip_end(piece)
            text = pending + decoder.decode(b"", final=True)
            for piece in text.splitlines():
                yield piece

        def handle_dat(path, seq, label, size, open_member):
            valid = is_utf8(open_member)
            emit(path, seq, label, MEMBER, size=size, valid=valid)
            if not valid:
                emit(path, None, label, REJECT, reason=BAD_UTF8)
                return
            if not with_lines:
                return
            for no, text in enumerate(lines_of(open_member), start=1):
                emit(path, seq, label, LINE, line_no=no, line=text)
                if len(buffer["path"]) >= batch_rows:
                    yield flush()

        def handle_file(path, content):
            try:
                outer = zipfile.ZipFile(io.BytesIO(content or b""))
            except (zipfile.BadZipFile, OSError, ValueError, EOFError):
                emit(path, None, None, REJECT, reason=BAD_ZIP)
                return
            seq = 0
            with outer:
                for info in outer.infolist():
                    name = info.filename
                    lower = name.lower()
                    try:
                        if lower.endswith(".dat"):
                            seq += 1
                            yield from handle_dat(
                                path, seq, name, info.file_size,
                                lambda info=info: outer.open(info),
                            )
                        elif lower.endswith(".zip"):
                            inner = zipfile.ZipFile(io.BytesIO(outer.read(info)))
                            with inner:
                                for inner_info in inner.infolist():
                                    if not inner_info.filename.lower().endswith(".dat"):
                                        continue
                                    seq += 1
                                    yield from handle_dat(
                                        path, seq, f"{name}/{inner_info.filename}",
                                        inner_info.file_size,
                                        lambda inner=inner, i=inner_info: inner.open(i),
                                    )
                    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, ValueError, EOFError, RuntimeError):
                        # The rest of this file is abandoned; earlier members stand.
                        emit(path, None, name, REJECT, reason=BAD_ZIP)
                        return

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                yield from handle_file(path, content)
                if len(buffer["path"]) >= batch_rows:
                    yield flush()
        if buffer["path"]:
            yield flush()

    return unpack


def unpack_archives(files: DataFrame, with_lines: bool = True, batch_rows: int = 8192,
                    chunk_bytes: int = 1 << 20) -> DataFrame:
    """Open every file and emit member, line and reject rows (``kind`` tells them apart).

    ``files`` needs ``path`` and ``content``. Members are read in stored order and
    numbered per file by ``member_seq``; a nested member is named ``INNER.zip/NAME``.
    """
    return files.select("path", "content").mapInArrow(
        _make_unpacker(with_lines, batch_rows, chunk_bytes), UNPACKED
    )


def expand_archives(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("kind") == MEMBER).select(
        "path", "member_seq", "member", "size", "valid_utf8"
    )


def decode_lines(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("kind") == LINE).select(
        "path", "member_seq", "member", "line_no", "line"
    )


def quarantine_inputs(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("kind") == REJECT).select("path", "member", "reason")
