"""Phrases whose words stand together far more often than chance would have it.

Most word sequences of a corpus are rare, and counting all of them exactly would shuffle
many times the corpus. Therefore two passes find the frequent ones. In the first, counts of
hashed phrases are dealt to hash partitions, where a Misra-Gries summary with more counters
than the partition's mass divided by the threshold takes them in: every phrase that reaches
the threshold keeps a counter. The second pass counts the survivors exactly, by their text.

Survivors are passed on as bitmaps of a fixed size. A fuller bitmap lets more rare phrases
through to the exact count, which drops them, so results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.llm.wordscan import Block, blocks, bytes_except, run_hashes, scramble, span_hashes, word_spans
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

#: Size of a bitmap of survivors: 2 to this power bits, 16 MB.
FILTER_BITS = 27
#: Bytes of text per hash partition for each length of phrase.
PARTITION_BYTES = 1 << 24
#: Counters of a summary for each phrase that could reach the threshold.
SPARE = 4
#: A task merges its phrase counts whenever it holds so many.
HELD = 1 << 21

_BREAKS = ".,;:!?\n\v\f\r"
_WORD, _BREAK = bytes_except(" \t" + _BREAKS), ~bytes_except(_BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Phrases:
    """The words of a block of texts in small letters, and where each run of words stands."""

    def __init__(self, block: Block, groups: np.ndarray):
        """``groups`` has a number per row of the batch; phrases of different groups differ."""
        self.data = _LOWER[block.data]
        self.starts, self.ends = word_spans(self.data, _WORD)
        self.rows = block.first_row + block.text_of(self.starts)
        self.piece = np.searchsorted(np.flatnonzero(_BREAK[self.data]), self.starts)
        self.words = scramble(span_hashes(self.data, self.starts, self.ends) ^ scramble(groups[self.rows]))

    def runs(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per length: the length, the first word of each run inside a piece, and its hash."""
        for length, runs in run_hashes(self.words, longest):
            whole = np.flatnonzero(self.piece[:len(runs)] == self.piece[length - 1:])
            yield length, whole, scramble(runs[whole] + np.uint64(length))

    def written(self, first: int, length: int) -> str:
        return b" ".join(self.data[self.starts[first]:self.ends[first + length - 1]].tobytes().split()).decode()


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, pa.RecordBatch]]:
    for batch in batches:
        groups = batch.column("lang_hash").to_numpy().view(np.uint64)
        for block in blocks(batch.column("text")):
            yield Phrases(block, groups), batch


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of ``counts`` for each distinct key, in the order of keys."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def merge_summaries(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of at most ``capacity`` counters from several, laid end to end.

    If there are more counters, the largest one beyond the capacity is taken off all of
    them, and the last number returned; a phrase has lost at most that much.
    """
    keys, counts = totals(keys, counts)
    if len(keys) <= capacity:
        return keys, counts, 0
    taken = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    left = counts > taken
    return keys[left], counts[left] - taken, taken


def bitmap(keys: DataFrame) -> Broadcast:
    """The hashes of the column ``key`` as a broadcast bitmap of ``FILTER_BITS``, whatever their number."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * len(part):][:len(part)] = part
    return keys.sparkSession.sparkContext.broadcast(bits)


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def frequent_words(texts: DataFrame, threshold: int) -> Broadcast:
    """A bitmap with every word that occurs ``threshold`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, _ in scan(batches):
            keys, counts = np.unique(next(phrases.runs(1))[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "count"])

    counts = texts.mapInArrow(run, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    return bitmap(counts.where(F.col("count") >= threshold))


def frequent_phrases(
    texts: DataFrame, lengths: range, threshold: int, known: dict[int, Broadcast], size: int
) -> Broadcast:
    """A bitmap with every phrase of ``lengths`` words that occurs ``threshold`` times.

    ``known`` has such bitmaps of shorter phrases by length; a phrase with a part that is
    too rare is too rare itself and not counted. ``size`` is that of all texts in bytes.
    """
    parts = len(lengths) * size // PARTITION_BYTES + 1

    def deal(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        merged, sums = totals(np.concatenate(keys), np.concatenate(counts))
        part = (scramble(merged) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        used, first = np.unique(part[order], return_index=True)
        places = np.append(first, len(order)).astype(np.int32)
        mass = np.add.reduceat(sums[order], first) if len(first) else sums
        return pa.RecordBatch.from_arrays([
            pa.array(used), pa.array(mass),
            pa.ListArray.from_arrays(places, pa.array(merged[order].view(np.int64))),
            pa.ListArray.from_arrays(places, pa.array(sums[order].astype(np.int32))),
        ], names=["part", "mass", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for phrases, _ in scan(batches):
            possible = {}
            for length, whole, runs in phrases.runs(max(lengths)):
                shorter = max(n for n in known if n < length or n == 1)
                if length in known:
                    possible[length] = np.zeros(len(phrases.words) + 1, bool)
                    possible[length][whole] = marked(known[length].value, runs)
                if length not in lengths:
                    continue
                likely = np.ones(len(whole), bool)
                for k in range(length - shorter + 1):
                    likely &= possible[shorter][whole + k]
                found = np.unique(runs[likely], return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
                held += len(found[0])
            if held > HELD:
                yield deal(keys, counts)
                keys, counts, held = [], [], 0
        if held:
            yield deal(keys, counts)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, lost, capacity = np.empty(0, np.uint64), np.empty(0, np.int64), 0, 0
        waiting = []
        for batch in batches:
            capacity = SPARE * batch.column("total_mass")[0].as_py() // threshold + 1
            waiting.append((batch.column("keys").flatten().to_numpy().view(np.uint64),
                            batch.column("counts").flatten().to_numpy().astype(np.int64)))
            if sum(len(k) for k, _ in waiting) > capacity:
                keys, counts, taken = merge_summaries(*map(np.concatenate, zip((keys, counts), *waiting)), capacity)
                lost, waiting = lost + taken, []
        keys, counts, taken = merge_summaries(*map(np.concatenate, zip((keys, counts), *waiting)), capacity)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[counts + lost + taken >= threshold].view(np.int64))], names=["key"])

    dealt = texts.mapInArrow(count, "part long, mass long, keys array<long>, counts array<int>")
    weighed = dealt.withColumn("total_mass", F.sum("mass").over(Window.partitionBy("part")))
    return bitmap(weighed.groupBy("part").applyInArrow(summarise, "key long"))


def exact_counts(texts: DataFrame, known: list[Broadcast], threshold: int) -> DataFrame:
    """lang, phrase, count of all phrases that occur ``threshold`` times, by their text.

    ``known`` has a bitmap of the survivors for each length from 1. The empty phrase counts
    all words of a language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, batch in scan(batches):
            rows, written, counts = [], [], []
            for length, whole, runs in phrases.runs(len(known)):
                hits = np.flatnonzero(marked(known[length - 1].value, runs))
                _, first, count = np.unique(runs[hits], return_index=True, return_counts=True)
                first = whole[hits[first]]
                rows.append(phrases.rows[first])
                written += [phrases.written(i, length) for i in first.tolist()]
                counts.append(count)
            used, every = np.unique(phrases.rows, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                batch.column("lang").take(pa.array(np.concatenate([*rows, used]))),
                pa.array(written + [""] * len(used), pa.string()),
                pa.array(np.concatenate([*counts, every])),
            ], names=["lang", "phrase", "count"])

    return (
        texts.mapInArrow(run, "lang string, phrase string, count long")
        .groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        .where((F.col("count") >= threshold) | (F.col("phrase") == ""))
    )


def count_phrases(docs: DataFrame, longest: int, threshold: int) -> DataFrame:
    """``exact_counts`` of the phrases of up to ``longest`` words, stored."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = {1: frequent_words(texts, threshold)}
    known[2] = frequent_phrases(texts, range(2, 3), threshold, known, size)
    longer = frequent_phrases(texts, range(3, longest + 1), threshold, known, size)
    survivors = [known[1], known[2], *[longer] * (longest - 2)]
    return write_table(exact_counts(texts, survivors, threshold), new_work_dir(docs.sparkSession, "phrase_counts"))


def _joined(words: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of every phrase of ``counts`` (lang, phrase, count).

    The score compares the count of a phrase with what its two parts, counted on their own,
    would give by chance, times 1000 and rounded down. Of all places to cut, the one with
    the lowest score counts, of equals the first.
    """
    words = F.split("phrase", " ")
    cuts = counts.where(F.size(words) > 1).select(
        "lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")
    ).select("*", _joined(words, F.lit(1), F.col("k")).alias("first"),
             _joined(words, F.col("k") + 1, F.size(words)).alias("rest"))
    lefts = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    sizes = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    # products of counts pass 64 bits; DIV keeps the whole quotient of decimals
    score = F.expr("(1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0)))"
                   " DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    return (
        cuts.join(lefts, ["lang", "first"]).join(rights, ["lang", "rest"]).join(sizes, "lang")
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def without_parts(scored: DataFrame, percent: int = 100) -> DataFrame:
    """``scored`` without phrases that stand inside a longer one with ``percent`` of their count."""
    words = F.split("phrase", " ")
    spans = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size(words) - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: _joined(words, i, length))))
    inside = (
        scored.where(F.size(words) > 2).select("lang", "a", F.explode(spans).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    covered = F.coalesce(100 * F.col("longer") >= percent * F.col("a"), F.lit(False))
    return scored.join(inside, ["lang", "phrase"], "left").where(~covered).drop("longer")


def best_of_each(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language, ranked from 1.

    Each language is ranked in 32 parts first, so no task sorts all its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(32))
    leading = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return leading.where(F.col("place") <= most).drop("place").withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)


def find_collocations(docs: DataFrame, longest: int = 5, threshold: int = 100, most: int = 2000) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``longest`` words (at least 3 must be allowed) without punctuation or a
    line break between them, in small letters, and occur ``threshold`` times or more in the
    language. A null language counts as ``und``; null and empty texts have no words.
    Repeated rows count each time.
    """
    scored = score_phrases(count_phrases(docs, longest, threshold))
    return best_of_each(without_parts(scored), most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
