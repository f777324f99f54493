"""Corpus jobs over the tables of a data folder, each a function of (spark, data_dir).

Tables are ``<data_dir>/<name>.parquet``. The tokenizer's vocabulary file is looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deedflow.llm import (
    boilerplate, bpe, collocations, contamination, language, neardup, pseudonyms, repetition, sharding, substrings,
    toxicity, whitening, winnowing,
)

#: Setting that holds the secret key of the pseudonyms; without it a public key is used,
#: which keeps the format but protects nobody.
KEY_SETTING = "spark.deedflow.pseudonymKey"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms, and how many there were."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, spark.conf.get(KEY_SETTING, "public"))


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites repeat, and how many were removed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_spread_lines(docs).select("doc_id", "text", "lines_removed")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, with a quarter held out from learning."""
    return language.held_out_languages(table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents are cut."""
    return substrings.repeat_digests(table(spark, data_dir, "documents"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return winnowing.compare_with_edit(table(spark, data_dir, "documents"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and their decoded text."""
    return bpe.token_digests(table(spark, data_dir, "documents"), tokenizer_file())


def place_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.balanced_shards(table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and where."""
    return contamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with a fifth of the labels held out from learning."""
    return toxicity.held_out_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def judge_document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbols and repetition of every document, and whether it is worth keeping."""
    judged = repetition.judge_repetition(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened values of every embedding on its eight strongest components."""
    return whitening.whitened_components(table(spark, data_dir, "embeddings"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(table(spark, data_dir, "documents"))
