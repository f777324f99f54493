"""Structured Streaming over landed release lines.

All three streams read the line table as a file stream and run the same per-row
parsing as the batch extract (it is stateless, so it streams as it is). State lives in
the checkpoint; results are written by ``foreachBatch`` into one folder per batch id.
A batch replayed after a failure skips folders it already committed and replaces only
its own uncommitted writes, so a restart neither loses nor doubles a row.

* ``landing_daily_counts`` and ``monthly_sales_counts`` are aggregations in update
  mode with no watermark: a late row still updates its day or month. Their state is
  one row per day or month, which stays small however much data arrives.
* ``ingest_release_lines`` appends kept sale records and legal records per batch. The
  current clean table is their join (``current_sales``), so a ``C`` line that lands
  after its sale, or replaces an earlier text, changes rows written long before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow import schema as S
from deedflow.operators import legal, records
from deedflow.plans import extract
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

BATCH = "batch_id"
# Landed files per micro-batch: bounds the work and memory of one batch, however
# much has landed since the last run.
FILES_PER_BATCH = 1000


def _file_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def _is_directory(spark: SparkSession, path: str) -> bool:
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream the line table at ``path``: a folder that files land in, or a single file.

    New files in the folder are picked up in modification-time order; with
    ``files_per_batch`` each micro-batch takes at most that many files.
    """
    reader = spark.readStream.schema(S.RELEASE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _committed(spark: SparkSession, folder: str) -> bool:
    return _file_status(spark, f"{folder}/_SUCCESS") is not None


def _write_batch_output(df: DataFrame, folder: str, partition_by=()) -> None:
    """Write one batch's output folder exactly once.

    A batch replayed after its output was committed finds the folder's success
    marker and writes nothing, but is still evaluated: a stateful stream has to commit
    its state again. Only a write of this job's own that failed before committing is
    replaced.
    """
    if _committed(df.sparkSession, folder):
        df.write.format("noop").mode("overwrite").save()
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def _batch_folder_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_output(batch, f"{out_dir}/{BATCH}={batch_id}")

    return write


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    full = f"{schema}, {BATCH} bigint"
    if _file_status(spark, folder) is None:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def latest_per_key(spark: SparkSession, folder: str, keys: list[str], values: list[str],
                   schema: str) -> DataFrame:
    """Final state of an update-mode result: each key's row from its latest batch."""
    batches = _read_batches(spark, folder, schema)
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[f"_v.{v}" for v in values])


def daily_landing_counts(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(line.startswith("B;")).alias("sale_lines"),
        F.count_if(line.startswith("C;")).alias("legal_lines"),
    )


def monthly_clean_counts(lines: DataFrame, as_of, earliest) -> DataFrame:
    kept = extract.sale_outcomes(lines, as_of, earliest).where(F.col("reason").isNull())
    return kept.groupBy(F.last_day("contract_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("purchase_price").alias("priced_sales"),
    )


def landing_daily_counts(spark: SparkSession, source: str, work_dir: str,
                         files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Run the landing monitor over everything available and return its final counts."""
    counts = daily_landing_counts(read_line_stream(spark, source, files_per_batch))
    _run(counts, _batch_folder_writer(f"{work_dir}/result"), f"{work_dir}/checkpoint")
    return latest_per_key(
        spark, f"{work_dir}/result", ["landed_date"], ["lines", "sale_lines", "legal_lines"],
        "landed_date date, lines bigint, sale_lines bigint, legal_lines bigint",
    )


def monthly_sales_counts(spark: SparkSession, source: str, work_dir: str, as_of, earliest,
                         files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Run the monthly clean-sales counter over everything available; return its counts."""
    counts = monthly_clean_counts(read_line_stream(spark, source, files_per_batch), as_of, earliest)
    _run(counts, _batch_folder_writer(f"{work_dir}/result"), f"{work_dir}/checkpoint")
    return latest_per_key(
        spark, f"{work_dir}/result", ["month_end"], ["sales", "priced_sales"],
        "month_end date, sales bigint, priced_sales bigint",
    )


_RECORD_SCHEMA = ", ".join(
    [f"{c} string" for c in ("archive", "member")]
    + ["line_no int", "landed_at timestamp_ntz", "layout string", "district_code string"]
    + [f"{f.name} {f.dataType.simpleString()}" for f in S.CLEAN_SALES.fields]
)
_LEGAL_SCHEMA = (
    "archive string, member string, line_no int, landed_at timestamp_ntz, "
    "district_code string, property_id string, sale_counter string, legal_description string"
)
_RECORD_COLUMNS = [c.split(" ")[0] for c in _RECORD_SCHEMA.split(", ")]
_LEGAL_COLUMNS = [c.split(" ")[0] for c in _LEGAL_SCHEMA.split(", ")]


def ingest_release_lines(spark: SparkSession, source: str, work_dir: str, as_of, earliest,
                         files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Append each landing batch's kept sale records and legal records to the tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        kept = extract.sale_outcomes(batch, as_of, earliest).where(F.col("reason").isNull())
        typed = kept.select(*_RECORD_COLUMNS)
        _write_batch_output(typed, f"{work_dir}/records/{BATCH}={batch_id}")
        legal_rows = records.legal_records(batch).select(*_LEGAL_COLUMNS)
        _write_batch_output(legal_rows, f"{work_dir}/legal/{BATCH}={batch_id}")
        batch.unpersist()

    stream = read_line_stream(spark, source, files_per_batch)
    _run(stream, write, f"{work_dir}/checkpoint", output_mode="append")


def current_sales(spark: SparkSession, work_dir: str) -> DataFrame:
    """The clean table as of the last ingested batch: records joined to the newest
    legal description of their key, whichever batch either came in."""
    recs = _read_batches(spark, f"{work_dir}/records", _RECORD_SCHEMA).drop(BATCH)
    legal_rows = _read_batches(spark, f"{work_dir}/legal", _LEGAL_SCHEMA).drop(BATCH)
    lookup = write_table(
        legal.last_legal_description(legal_rows), new_work_dir(spark, "legal_lookup")
    )
    return extract.attach_and_finish(recs, lookup)


def _bucket_of(columns: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


_VERSION_SCHEMA = f"{_RECORD_SCHEMA}, bucket int"


def _newest_versions(spark: SparkSession, folder: str, below: int | None = None) -> DataFrame:
    """Rows of the newest version of every bucket (optionally written before ``below``)."""
    rows = _read_batches(spark, folder, _VERSION_SCHEMA)
    if below is not None:
        rows = rows.where(F.col(BATCH) < below)
    newest = rows.groupBy("bucket").agg(F.max(BATCH).alias(BATCH))
    # One row per bucket, so the broadcast is bounded by the bucket count.
    return rows.join(F.broadcast(newest), ["bucket", BATCH], "left_semi")


def merge_latest_sales(spark: SparkSession, source: str, work_dir: str, as_of, earliest,
                       buckets: int = 64, files_per_batch: int | None = FILES_PER_BATCH) -> None:
    """Merge each landing batch into a keyed table of the newest current-layout sales.

    The table is hash-bucketed on the sale key. A batch rewrites only the buckets its
    sales fall in: their newest version plus the batch's candidates, reduced to the
    version read last per key, written as a new version of those buckets. Untouched
    buckets keep their version. Versions are folders per batch id, replaced if a batch
    is replayed, and a replay reads only versions of earlier batches, so a restart
    resumes from the last committed batch with no key lost or doubled.
    """
    versions = f"{work_dir}/versions"
    key = records.LEGAL_KEY

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        kept = extract.sale_outcomes(batch, as_of, earliest).where(
            F.col("reason").isNull() & (F.col("layout") == "current")
        )
        candidates = kept.select(*_RECORD_COLUMNS).withColumn("bucket", _bucket_of(key, buckets))
        touched = candidates.select("bucket").distinct()
        existing = _newest_versions(spark, versions, below=batch_id).drop(BATCH).join(
            F.broadcast(touched), "bucket", "left_semi"
        )
        value_cols = [c for c in candidates.columns if c not in key]
        newest = F.max_by(F.struct(*value_cols), F.struct(*legal.LANDED_ORDER)).alias("_v")
        # Reduce to one row per key first (partial aggregation absorbs hot keys), then
        # gather each bucket into one task so a version is one file per bucket.
        merged = (
            existing.unionByName(candidates)
            .groupBy(*key).agg(newest)
            .select(*key, "_v.*")
            .repartition("bucket")
        )
        _write_batch_output(merged, f"{versions}/{BATCH}={batch_id}", partition_by=["bucket"])
        legal_rows = records.legal_records(batch).select(*_LEGAL_COLUMNS)
        _write_batch_output(legal_rows, f"{work_dir}/legal/{BATCH}={batch_id}")
        batch.unpersist()

    stream = read_line_stream(spark, source, files_per_batch)
    _run(stream, write, f"{work_dir}/checkpoint", output_mode="append")


def latest_sales(spark: SparkSession, work_dir: str) -> DataFrame:
    """The merged table: one clean row per sale key, with its newest legal description."""
    rows = _newest_versions(spark, f"{work_dir}/versions").drop(BATCH, "bucket")
    legal_rows = _read_batches(spark, f"{work_dir}/legal", _LEGAL_SCHEMA).drop(BATCH)
    lookup = legal.last_legal_description(legal_rows)
    return extract.attach_and_finish(rows, lookup, keep=["district_code"])
