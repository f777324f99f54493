"""From raw documents to token ids: toxic, repeated and leaked text goes, the rest is encoded.

Every stage takes (spark, docs, data_dir) and works on all that the one before it kept. Its
result is written as Parquet and read again, so a lost executor never costs more than the
running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm import boilerplate, bpe, contamination, neardup, toxicity
from deedflow.llm.queries import table, tokenizer_file
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    kept = boilerplate.remove_spread_lines(docs.drop("lines_removed"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return kept.drop("lines_removed")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return neardup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return contamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encode_texts(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's documents with their token ids."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), new_work_dir(spark, "pipeline"))
    return docs
