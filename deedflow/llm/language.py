"""Language identification for mixed-language text.

A word's script narrows the languages it can belong to. Each word is scored against them
by letter trigrams, and a Viterbi pass with a penalty for every change of language labels
the spans of the text. All counts are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from deedflow.llm.columns import add_columns

TRIGRAMS = 1 << 16
#: First code point of each script's main range, in order; the script ends where the next begins.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "Lao"),
    (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Han"), (0xFB50, "Arabic"),
    (0xFE70, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0x20000, "Han"),
)
_STARTS = np.array([start for start, _ in SCRIPTS])
NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([NAMES.index(name) for _, name in SCRIPTS])
_letters: list[np.ndarray] = []


def is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters:  # built once per worker
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0][codes]


def letters_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per letter its trigram and script, and where each word starts among them and in the text."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals become two characters; keep positions
        lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lowered.encode("utf-32-le", "replace"), np.uint32)
    letter = is_letter(codes)
    at = np.flatnonzero(letter)
    if not len(at):
        return at, at, at, at
    padded = np.zeros(len(codes) + 2, np.uint64)
    padded[1:-1] = np.where(letter, codes, 0)
    mixed = (padded[at] * np.uint64(0x9E3779B97F4A7C15) + padded[at + 1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + padded[at + 2] * np.uint64(0x165667B19E3779F9))
    trigrams = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)
    words = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    scripts = _SCRIPT[np.searchsorted(_STARTS, codes[at], "right") - 1]
    return trigrams.astype(np.int64), scripts, words, at


def count_letters(labelled: DataFrame) -> DataFrame:
    """How often each trigram and script occurs in each language: lang, feature, n.

    Features from 65,536 on are scripts. Each task sends one row per feature it has seen.
    """
    size = TRIGRAMS + len(NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                trigrams, scripts, _, _ = letters_of(text)
                seen = counts.setdefault(lang, np.zeros(size, np.int64))
                seen += np.bincount(np.concatenate([trigrams, scripts + TRIGRAMS]), minlength=size)
        for lang, seen in counts.items():
            features = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(features), pa.string()), pa.array(features), pa.array(seen[features])],
                names=["lang", "feature", "n"])

    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    return known.mapInArrow(run, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Trigram log-probabilities by language, and the languages written in each script."""

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        index = {lang: i for i, lang in enumerate(self.languages)}
        table = np.zeros((len(self.languages), TRIGRAMS + len(NAMES)))
        for lang, feature, n in counts:
            table[index[lang], feature] = n
        grams, scripts = table[:, :TRIGRAMS], table[:, TRIGRAMS:]
        self.log_p = np.log((grams + 0.5) / (grams.sum(1, keepdims=True) + 0.5 * TRIGRAMS)).astype(np.float32)
        share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
        self.in_script = share >= 0.01
        self.in_script[:, ~self.in_script.any(0)] = True  # a script never learned rules nothing out

    def spans(self, text: str | None, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First letter's position, language and number of letters of each span."""
        trigrams, scripts, words, at = letters_of(text or "")
        if not len(words) or not self.languages:
            return words[:0], words[:0], words[:0]
        scores = np.stack([np.add.reduceat(row[trigrams], words, dtype=np.float64) for row in self.log_p])
        scores[~self.in_script[:, scripts[words]]] -= 1e6
        labels = best_path(scores, penalty)
        starts = np.flatnonzero(np.diff(labels, prepend=-1))
        first = words[starts]
        return at[first], labels[starts], np.diff(first, append=len(at))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that maximises the scores less ``penalty`` per change.

    Staying with the language of the best total is best if no other gains more than half the
    penalty on any stretch of words: two stretches then cannot pay for the change between
    them. A running minimum tells this for the whole text at once.
    """
    total = scores.sum(1)
    top = int(total.argmax())
    gains = np.cumsum(scores - scores[top], axis=1)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=1), 0)
    if (gains - np.concatenate([np.zeros((len(scores), 1)), lowest[:, :-1]], axis=1)).max() <= penalty / 2:
        return np.full(scores.shape[1], top)
    columns = scores.T.tolist()
    best, came_from = columns[0], []
    for word in columns[1:]:
        leader = max(range(len(best)), key=best.__getitem__)
        changed = best[leader] - penalty
        came_from.append([i if b >= changed else leader for i, b in enumerate(best)])
        best = [max(b, changed) + w for b, w in zip(best, word)]
    at = max(range(len(best)), key=best.__getitem__)
    path = [at]
    for origin in reversed(came_from):
        at = origin[at]
        path.append(at)
    return np.array(path[::-1])


def label_languages(docs: DataFrame, labelled: DataFrame, penalty: float = 12.0) -> DataFrame:
    """Add ``language_spans``, ``lang_pred`` and ``score`` to ``docs``, learned from ``labelled``.

    A span is a run of words in one language: where it starts in the text (characters from
    0), its language, and its number of letters. ``lang_pred`` has the most letters, and
    ``score`` is its share of them. Text that is null or has no letter is ``und`` with
    score 0. The model holds one count per trigram, script and language, whatever the
    size of the corpus.
    """
    model = LanguageModel([tuple(row) for row in count_letters(labelled).collect()])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = StructType([StructField("start", IntegerType()), StructField("lang", StringType()),
                       StructField("letters", IntegerType())])
    added = StructType([StructField("language_spans", ArrayType(span)),
                        StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        names, spans, predicted, shares = shared.value.languages, [], [], []
        for text in batch.column("text").to_pylist():
            starts, labels, letters = shared.value.spans(text, penalty)
            spans.append([{"start": s, "lang": names[k], "letters": n}
                          for s, k, n in zip(starts.tolist(), labels.tolist(), letters.tolist())])
            by_language = np.bincount(labels, weights=letters, minlength=1)
            predicted.append(names[by_language.argmax()] if len(labels) else "und")
            shares.append(float(by_language.max() / by_language.sum()) if len(labels) else 0.0)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("lang", pa.string()), ("letters", pa.int32())]))
        return [pa.array(spans, kind), pa.array(predicted, pa.string()), pa.array(shares, pa.float64())]

    return add_columns(docs, added, compute)


def held_out_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from three quarters of them by hash of doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return label_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out)
    ).select("doc_id", "held_out", "lang_pred", "score")
