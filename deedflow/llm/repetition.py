"""Quality rules on repetition: how much of a text stands in repeated phrases and lines.

For several phrase lengths the characters of all words inside phrases that the text had
before are counted, and the same for whole lines: the share of the text that says nothing
new. Every text is judged on its own, so there is no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from deedflow.llm.columns import add_columns
from deedflow.llm.wordscan import Block, blocks, bytes_except, run_hashes, scramble, span_hashes, word_spans

#: Largest share of a text's word characters, in percent, that may stand in repeated
#: phrases of so many words. These limits and the next are those published for MassiveText.
PHRASE_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
#: The same for repeated lines.
LINE_LIMIT = 20
#: Most symbols per hundred words.
SYMBOL_LIMIT = 10
FEWEST_WORDS = 50
#: Length and largest share in percent of the phrases that fail a text outright.
SHORT_PHRASE, SHORT_PHRASE_LIMIT = 3, 50

_WORD = bytes_except(" \t\n\v\f\r")
_SYMBOL = ~bytes_except("#*$%&|<>")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_line_chars"]
MEASURES = StructType([StructField(name, LongType()) for name in _COUNTS]
                      + [StructField("repeated_phrase_chars", ArrayType(LongType()))])


def _repeated(keys: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Marks every key that equals an earlier one, and with ``first_too`` those earlier ones."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    marked = np.zeros(len(keys), bool)
    marked[order[1:][same]] = True
    if first_too:
        marked[order[:-1][same]] = True
    return marked


def measure_block(block: Block) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text of a block, and its characters in repeated phrases per length."""
    data, texts = block.data, len(block.starts)
    starts, ends = word_spans(data, _WORD)
    text = block.text_of(starts)
    own = scramble(np.arange(texts, dtype=np.uint64))  # keeps the texts apart
    counts = dict.fromkeys(_COUNTS, np.zeros(texts, np.int64))
    in_phrases = np.zeros((texts, len(PHRASE_LIMITS)), np.int64)
    counts["n_symbols"] = np.add.reduceat(_SYMBOL[data], block.starts, dtype=np.int64)
    if not len(starts):
        return counts, in_phrases

    def per_text(marked: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text[marked], None if weights is None else weights[marked], texts).astype(np.int64)

    first_bytes = (data & 0xC0) != 0x80
    chars = np.add.reduceat(first_bytes, np.column_stack([starts, ends]).ravel(), dtype=np.int64)[::2]
    every = np.ones(len(starts), bool)
    counts["n_words"], counts["word_chars"] = per_text(every), per_text(every, chars)

    for length, runs in run_hashes(span_hashes(data, starts, ends), max(PHRASE_LIMITS)):
        if length != SHORT_PHRASE and length not in PHRASE_LIMITS or not len(runs):
            continue
        whole = np.flatnonzero(text[:len(runs)] == text[length - 1:])
        again = whole[_repeated(scramble(runs[whole] + own[text[whole]]), length == SHORT_PHRASE)]
        inside = np.zeros(len(starts), bool)
        for k in range(length):
            inside[again + k] = True
        if length == SHORT_PHRASE:
            counts["n_repeat_words"] = per_text(inside)
        else:
            in_phrases[:, list(PHRASE_LIMITS).index(length)] = per_text(inside, chars)

    line_ends = np.flatnonzero(data == ord("\n"))
    line_of_word = np.searchsorted(line_ends, starts)
    lines, first_word = np.unique(line_of_word, return_index=True)  # lines with a word
    line_text = text[first_word]
    line_starts = np.where(lines > 0, line_ends[lines - 1] + 1, 0)
    keys = scramble(span_hashes(data, line_starts, line_ends[lines]) + own[line_text])
    again = _repeated(keys)
    counts["n_dup_lines"] = np.bincount(line_text[again], minlength=texts)
    counts["repeated_line_chars"] = per_text(np.repeat(again, np.diff(first_word, append=len(starts))), chars)
    return counts, in_phrases


def measure_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, from each whole text.

    Words are runs of characters other than blank and ASCII white space, compared exactly.
    ``n_dup_lines`` counts lines with a word that equal an earlier one, ``n_repeat_words``
    the words in phrases of three that occur twice or more, and ``repeated_phrase_chars`` the
    characters in phrases that occurred before, for each length in ``PHRASE_LIMITS``. Null and empty
    texts give zeros. Repeated rows are measured alike, and columns of ``docs`` that have
    the name of a measure are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        measured = [measure_block(block) for block in blocks(batch.column("text"))]
        if not measured:
            return [pa.array([], pa.int64())] * len(_COUNTS) + [pa.array([], pa.list_(pa.int64()))]
        in_phrases = np.concatenate([m[1] for m in measured])
        places = np.arange(0, in_phrases.size + 1, len(PHRASE_LIMITS), dtype=np.int32)
        return [pa.array(np.concatenate([m[0][name] for m in measured])) for name in _COUNTS] + [
            pa.ListArray.from_arrays(places, pa.array(in_phrases.ravel()))]

    return add_columns(docs, MEASURES, compute)


def judge_repetition(docs: DataFrame) -> DataFrame:
    """``measure_repetition`` with ``base_failed`` and the verdict ``kept``.

    Texts of under ``FEWEST_WORDS`` words and those mostly made of repeated short phrases
    fail at once. The others are kept if their repeated phrases of every length, their
    repeated lines and their symbols stay within the limits.
    """
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > SHORT_PHRASE_LIMIT * F.col("n_words"))
    kept = (~F.col("base_failed") & (100 * F.col("n_symbols") <= SYMBOL_LIMIT * F.col("n_words"))
            & (100 * F.col("repeated_line_chars") <= LINE_LIMIT * F.col("word_chars")))
    for i, limit in enumerate(PHRASE_LIMITS.values()):
        kept &= 100 * F.col("repeated_phrase_chars")[i] <= limit * F.col("word_chars")
    return measure_repetition(docs.drop("base_failed", "kept")).withColumn("base_failed", base_failed).withColumn("kept", kept)
