"""Finding benchmark passages in a corpus.

Item-sized windows of the documents are compared with the items by SimHash: fingerprints
within the Hamming radius agree in at least one of ``radius + 1`` blocks, so a join on blocks
finds all of them. An exact weighted shingle similarity then decides.

Only windows that can be similar enough get a fingerprint. They hold the asked share of an
item's runs of words, and the best of them begins with such a run: moving a window on to the
first run that it shares loses none and may gain some.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.idfilter import drop_ids, split_by_ids
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

SPACE = r"[\x20\x09-\x0D]+"
#: Benchmarks of up to this many distinct shingles are sent to every executor (some MB).
BROADCAST_SHINGLES = 500_000


def words(text: Column) -> Column:
    """The hashes of a text's words in small letters; none for a null or blank text."""
    found = F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")
    return F.coalesce(F.transform(found, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def shingles(of: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order; a shorter text is one run."""
    full = F.slice(of, 1, F.greatest(F.size(of) - width + 1, F.lit(1)))
    return F.transform(full, lambda w, i: F.xxhash64(w, *[F.get(of, i + k) for k in range(1, width)]))


def simhash(hashes: Column) -> Column:
    """A 64-bit fingerprint of a bag of word hashes: similar bags differ in few bits."""
    def bit(total: Column, b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda s, h: s + F.getbit(h, b))
        return F.shiftleft(total, 1).bitwiseOR((ones * 2 > F.size(hashes)).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def block_masks(radius: int) -> list[int]:
    """The 64 bits cut into ``radius + 1`` blocks, as signed numbers."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def blocks(fingerprint: Column, radius: int) -> Column:
    """The blocks of a fingerprint, each with its place."""
    return F.array(*[F.struct(F.lit(i).alias("place"), fingerprint.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(block_masks(radius))])


def first_common_block(a: Column, b: Column, radius: int) -> Column:
    """The place of the first block in which two fingerprints agree."""
    return F.coalesce(*[F.when(a.bitwiseXOR(b).bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(block_masks(radius))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared weight over total weight, a shingle weighing as often as it occurs."""
    def count(of: Column, h: Column) -> Column:
        return F.size(F.filter(of, lambda x: x == h))

    shared = F.aggregate(F.array_distinct(a), F.lit(0),
                         lambda s, h: s + F.least(count(a, h), count(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.75, width: int = 5, radius: int = 24
) -> DataFrame:
    """Where documents hold benchmark items: doc_id, item_id, n_words, first_word and similarity.

    One row per document and item, with the item's length and the best window. Texts that are
    null or blank hold nothing and are found nowhere; rows without an id are not reported.
    Repeated rows count once. An item of fewer than ``width`` words is one run of its own length.
    """
    items = (
        benchmark.where("item_id IS NOT NULL").select("item_id", words(F.col("text")).alias("words"))
        .where(F.size("words") > 0).dropDuplicates()
        .select("item_id", F.size("words").alias("n_words"), simhash(F.col("words")).alias("item_print"),
                shingles(F.col("words"), width).alias("item_shingles"))
    )
    starts = items.select("item_id", "n_words", F.least("n_words", F.lit(width)).alias("run"),
                          F.explode("item_shingles").alias("shingle")).distinct()
    n_starts, runs = starts.agg(F.count("*"), F.collect_set("run")).first()

    def sized(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if n_starts <= BROADCAST_SHINGLES else table

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")

    def shared_runs(run: int) -> DataFrame:
        return (
            texts.select("doc_id", words(F.col("text")).alias("words"))
            .select("doc_id", F.posexplode(shingles(F.col("words"), run)).alias("at", "shingle"))
            .join(sized(starts.where(F.col("run") == run)), "shingle")
            .select(F.col("doc_id").alias("found_in"), "item_id", "n_words", "at")
        )

    n_runs = F.greatest(F.col("n_words") - width + 1, F.lit(1))
    least = F.ceil(similarity * n_runs - 1e-6).cast("int")
    places = F.col("places")
    full = F.filter(places, lambda p, i: F.get(places, i + least - 1) < p + n_runs)
    shared = write_table(
        reduce(DataFrame.union, [shared_runs(run) for run in sorted(runs) or [width]])
        .groupBy("found_in", "item_id", "n_words").agg(F.sort_array(F.collect_set("at")).alias("places"))
        .where(F.size("places") >= least)
        .select("found_in", "item_id", "n_words", F.when(n_runs == 1, F.slice("places", 1, 1)).otherwise(full).alias("windows"))
        .where(F.size("windows") > 0),
        new_work_dir(docs.sparkSession, "shared_passages"),
    )
    likely, _ = split_by_ids(texts, shared.select("found_in"))
    window = F.slice("words", F.col("first_word") + 1, F.col("n_words"))
    prints = (
        likely.join(shared.hint("merge"), F.col("doc_id") == F.col("found_in"))
        .select("doc_id", "item_id", "n_words", words(F.col("text")).alias("words"), "windows")
        .select("doc_id", "item_id", "n_words", "words", F.explode("windows").alias("first_word"))
        .select("doc_id", "item_id", "n_words", "first_word", window.alias("words"))
        .select("doc_id", "item_id", "n_words", "first_word", simhash(F.col("words")).alias("print"),
                shingles(F.col("words"), width).alias("shingles"))
    )
    keys = ["item_id", "n_words", "block"]  # the item is known from the shared runs, so wide radii stay selective
    index = items.select("item_id", "n_words", "item_print", F.explode(blocks(F.col("item_print"), radius)).alias("block"))
    a, b = F.col("print"), F.col("item_print")
    return (
        prints.withColumn("block", F.explode(blocks(a, radius)))
        .join(sized(index.distinct()), keys)
        .where((F.bit_count(a.bitwiseXOR(b)) <= radius) & (F.col("block.place") == first_common_block(a, b, radius)))
        .drop("block", "print")
        .join(sized(items), ["item_id", "n_words", "item_print"])
        .withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("n_words", "first_word"), F.struct("similarity", -F.col("first_word"))).alias("best"),
             F.max("similarity").alias("similarity"))
        .select("doc_id", "item_id", "best.n_words", "best.first_word", "similarity")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Items of fewer than ``least_words`` words are phrases that clean documents hold as well,
    so they prove nothing.
    """
    found = find_passages(docs, benchmark).where(F.col("n_words") >= least_words).select("doc_id").distinct()
    return drop_ids(docs, write_table(found, new_work_dir(docs.sparkSession, "contaminated")))
