"""Toxicity scores from weak supervision.

Many small voters (word stems mined from labelled documents, and patterns of writing) each
point to toxic text now and then. A generative model estimates how often each voter fires
on toxic and on clean documents, with correlated voters sharing their weight, and gives
every training document a posterior label. A linear classifier trained on those scores
all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from deedflow.llm.columns import add_columns, each_text
from deedflow.llm.idfilter import split_by_ids
from deedflow.llm.wordhash import scramble
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

#: A word's features are the hashes of its first 4 to 9 bytes, and of the whole word up to 9.
STEMS = range(4, 10)
_seed = np.random.default_rng(7)
_PLACE = _seed.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _seed.integers(1, 2**63, 256, dtype=np.uint64)
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
BLOCK = 1 << 20
#: A task merges its counts of stems whenever it holds so many.
HELD = 1 << 19
#: Least log-likelihood ratio of a stem's counts in both classes; chance rarely gets there.
SURPRISE = 20


def stem_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all word stems and short words of a text, with repeats.

    The second array has the hash of each one's next shorter stem, 0 where there is none.
    """
    raw = text.lower().encode("utf-8", "replace")
    found, above = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for start in range(0, len(raw), BLOCK):  # words cut by a block's edge count in pieces
        data = np.frombuffer(raw, np.uint8, min(BLOCK, len(raw) - start), start)
        edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        running = shorter = np.zeros(len(starts), np.uint64)
        for k in range(STEMS.stop):
            longer = lengths > k
            found.append(running[~longer] + _PLACE[32 + k])
            above.append(shorter[~longer])
            starts, lengths, running, shorter = starts[longer], lengths[longer], running[longer], shorter[longer]
            if k in STEMS:
                found.append(running)
                above.append(shorter)
                shorter = scramble(running)
            running = running + _BYTE[data[starts + k]] * _PLACE[k]
    return scramble(np.concatenate(found)), np.concatenate(above)


def patterns(text: str) -> list[bool]:
    """Voters on the way of writing: all in capitals, and many exclamation marks."""
    return [text.isupper(), text.count("!") * 100 > len(text)]


def one_per_word(stems: list[tuple[int, int]], parents: dict[int, int], voters: int) -> list[int]:
    """The first ``voters`` of ``stems`` (hash, toxic documents), without other stems of their words.

    A stem is left out if a shorter one is kept, or if kept longer ones account for at least
    half of its toxic documents.
    """
    kept, covered = set(), {}
    for stem, toxic in stems:
        shorter, above = [], parents[stem]
        while above and len(shorter) < len(STEMS):
            shorter.append(above)
            above = parents.get(above, 0)
        if len(kept) < voters and kept.isdisjoint(shorter) and 2 * covered.get(stem, 0) < toxic:
            kept.add(stem)
            for above in shorter:
                covered[above] = covered.get(above, 0) + toxic
    return [stem for stem, _ in stems if stem in kept]


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """Rows of stem, parent, toxic and clean documents, one for each stem of ``parts``."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.argsort(rows[0])]
    first = np.flatnonzero(np.diff(rows[0], prepend=~rows[0, :1]))
    return np.stack([*rows[:2, first], *np.add.reduceat(rows[2:], first, axis=1)]) if len(first) else rows


def mine_stems(labelled: DataFrame, voters: int) -> list[int]:
    """The hashes of the stems, at most ``voters``, that tell toxic from clean documents best."""

    def batch_of(parts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(row) for row in _summed(parts).view(np.int64)],
                                          names=["stem", "parent", "toxic", "clean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for text, toxic in zip(each_text(batch.column("text")), batch.column("toxic").to_pylist()):
                hashes, parents = stem_hashes(text)
                stems, first = np.unique(hashes, return_index=True)
                parts.append(np.stack([stems, parents[first], *np.full((2, len(stems)), [[toxic], [1 - toxic]], np.uint64)]))
                held += len(stems)
                if held > HELD:
                    parts = [_summed(parts)]
                    held = parts[0].shape[1]
                    if 2 * held > HELD:
                        yield batch_of(parts)
                        parts, held = [], 0
        if parts:
            yield batch_of(parts)
        del parts
        pa.default_memory_pool().release_unused()

    totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    toxics, cleans = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    toxic, clean = F.col("toxic") + 0.01, F.col("clean") + 0.01
    expected = (toxic + clean) / (toxics + cleans)
    surprise = 2 * (toxic * F.log(toxic / (expected * toxics)) + clean * F.log(clean / (expected * cleans)))
    best = (
        labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "stem long, parent long, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.max("parent").alias("parent"))
        .where((surprise >= SURPRISE) & (toxic / toxics > 3 * clean / cleans))
        .orderBy(surprise.desc(), "stem").select("stem", "toxic", "parent")
    ).collect()
    return one_per_word([(row["stem"], row["toxic"]) for row in best], {row["stem"]: row["parent"] for row in best}, voters)


class Voters:
    """Which voters fire on a text: one per mined stem, then the patterns."""

    def __init__(self, stems: list[int]):
        self.stems = np.sort(np.array(stems, np.int64).view(np.uint64))
        self.size = len(stems) + len(patterns(""))

    def firing(self, text: str) -> np.ndarray:
        hashes = stem_hashes(text)[0]
        fired = np.unique(hashes[np.isin(hashes, self.stems)])
        return np.concatenate([np.searchsorted(self.stems, fired), len(self.stems) + np.flatnonzero(patterns(text))])


def _parts(votes: np.ndarray) -> list[slice]:
    """The rows of the vote matrix in parts, which bounds the memory of its sums."""
    return [slice(first, first + 1000) for first in range(0, len(votes), 1000)]


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability that each document is toxic, from all voters and the given label.

    The given label is a voter too. Each round estimates how often every voter fires on
    either class, then how strongly voters still move together within the classes: a
    voter's evidence is divided by the number of voters it duplicates.
    """
    toxic = 0.05 + 0.9 * given
    every = np.column_stack([votes, given]).astype(np.uint8)
    count = len(every)
    for _ in range(rounds):
        fired = sum(every[part].T @ np.column_stack([toxic, 1 - toxic])[part] for part in _parts(every))
        rates = ((fired + 0.1) / (np.array([toxic.sum(), (1 - toxic).sum()]) + 1)).T
        together = np.zeros((every.shape[1],) * 2)
        for part in _parts(every):
            rest = every[part] - np.outer(toxic[part], rates[0]) - np.outer(1 - toxic[part], rates[1])
            together += rest.T @ rest
        spread = np.sqrt(np.diag(together) / count) + 1e-9
        shared = (together / count / np.outer(spread, spread)) ** 2
        weight = 1 / np.maximum(shared.sum(axis=1), 1)
        weight[-1] = 1
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = np.log((toxic.mean() + 1e-6) / (1 - toxic.mean() + 1e-6)) + silent @ weight + np.concatenate(
            [every[part] @ (weight * (fires - silent)) for part in _parts(every)])
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last (Newton's method)."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(np.uint8)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        slope, curve = penalty * weights, np.diag(penalty)
        for part in _parts(x):
            p = 1 / (1 + np.exp(-np.clip(x[part] @ weights, -30, 30)))
            slope = slope + x[part].T @ (p - target[part])
            curve = curve + (x[part] * (p * (1 - p) + 1e-6)[:, None]).T @ x[part]
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(labelled: DataFrame, most_rows: int, voters: int) -> tuple[Voters, np.ndarray]:
    """Find voters in all of ``labelled`` (doc_id, text, toxic) and fit them on ``most_rows`` by hash order."""
    known = write_table(labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "text", "toxic"),
                        new_work_dir(labelled.sparkSession, "toxicity_labelled"))
    panel = Voters(mine_stems(known, voters))
    place = F.xxhash64("doc_id")
    last = known.select(place.alias("place")).orderBy("place").limit(most_rows).agg(F.max("place")).first()[0]
    sample = known.where(place <= F.lit(last))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = [panel.firing(text).tolist() for text in each_text(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int32())), batch.column("toxic")],
                                             names=["fired", "toxic"])

    rows = sample.select("text", F.col("toxic").cast("int")).mapInArrow(run, "fired array<int>, toxic int").collect()
    votes = np.zeros((len(rows), panel.size), np.uint8)
    for i, row in enumerate(rows):
        votes[i, row["fired"]] = 1
    given = np.array([row["toxic"] for row in rows], np.float64)
    if not len(rows):
        return panel, np.append(np.zeros(panel.size), -3.0)
    return panel, fit_classifier(votes, posterior_labels(votes, given))


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, most_rows: int = 20_000, voters: int = 1000
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``, learned from ``labelled``.

    All labelled documents count when the telling word stems are chosen. The classifier is
    fitted on at most ``most_rows`` of them, a fixed pseudo-random choice; rows without a text or a label of 0 or 1 are not used. Every
    text is scored whole; null and empty texts get the score of a text without any sign.
    Without labelled rows every score is low.
    """
    panel, weights = train(labelled, most_rows, voters)
    shared = docs.sparkSession.sparkContext.broadcast((panel, weights))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        panel, weights = shared.value
        odds = np.array([weights[panel.firing(text or "")].sum() + weights[-1]
                         for text in each_text(batch.column("text"))])
        return [pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())]

    return add_columns(docs, StructType([StructField("toxicity", DoubleType())]), compute)


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and toxic of the labelled documents; the other texts are not moved."""
    labelled, _ = split_by_ids(docs.select("doc_id", "text"), labels.select("doc_id"))
    return labelled.join(labels.select("doc_id", "toxic").hint("merge"), "doc_id")


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The score of every document, learned from four fifths of the labels by hash of doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return score_toxicity(rows, with_labels(docs, labels.where(~held_out))).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are more likely toxic than not.

    A column ``toxicity`` of ``docs`` stays as it is.
    """
    kept_aside = {name: f"_given_{name}" for name in docs.columns if name.lower() == "toxicity"}
    scored = score_toxicity(docs.withColumnsRenamed(kept_aside), with_labels(docs, labels)).where("toxicity < 0.5")
    return scored.drop("toxicity").withColumnsRenamed({aside: name for name, aside in kept_aside.items()})
