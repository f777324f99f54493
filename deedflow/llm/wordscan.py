"""Words of many texts at once, as NumPy arrays, with hashes of any span of bytes.

Texts are laid one after the other, each closed by a line feed. Hashes are polynomials in
a fixed odd base over 64 bits, so the hash of a span follows from running sums at its ends
and the hash of a run of words from that of the run one word shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken together up to about this size; a longer text is taken alone.
BLOCK_BYTES = 1 << 20
_CHUNK = 1 << 16  # running sums are held for this many bytes at a time
_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 2**64)
_CODE = np.random.default_rng(5).integers(1, 2**64, 256, dtype=np.uint64)
_NEXT_WORD = np.uint64(0xD1342543DE82EF95)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWER, _UNDO_POWER = _powers(_BASE, _CHUNK), _powers(_UNDO, _CHUNK)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums_before(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The running hash sum before each of the rising ``places``."""
    found = np.empty(len(places), np.uint64)
    chunk_power = _powers(pow(_BASE, _CHUNK, 2**64), len(data) // _CHUNK + 1)
    total = np.zeros(1, np.uint64)
    for i, power in enumerate(chunk_power):
        first = i * _CHUNK
        part = data[first:first + _CHUNK]
        sums = np.concatenate([total, _CODE[part] * _POWER[:len(part)] * power]).cumsum(dtype=np.uint64)
        low, high = np.searchsorted(places, [first, first + _CHUNK])
        found[low:high] = sums[places[low:high] - first]
        total = sums[-1:]
    return found


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of ``data``, equal for equal bytes; starts and ends must rise."""
    raw = _sums_before(data, ends) - _sums_before(data, starts)
    chunk_power = _powers(pow(_UNDO, _CHUNK, 2**64), len(data) // _CHUNK + 1)
    raw *= _UNDO_POWER[starts % _CHUNK] * chunk_power[starts // _CHUNK]
    return scramble(raw + (ends - starts).astype(np.uint64))


class Block(NamedTuple):
    """Some texts as one array of bytes, with the row and the place of every text."""

    data: np.ndarray
    first_row: int
    starts: np.ndarray

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1


def blocks(texts: pa.Array) -> Iterator[Block]:
    """A batch's texts in blocks; null counts as empty."""
    waiting, size, first = [], 0, 0
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        waiting.append(text or b"")
        size += len(waiting[-1]) + 1
        if size >= BLOCK_BYTES or row + 1 == len(texts):
            lengths = np.array([len(t) + 1 for t in waiting])
            yield Block(np.frombuffer(b"\n".join(waiting) + b"\n", np.uint8), first, np.cumsum(lengths) - lengths)
            waiting, size, first = [], 0, row + 1


def word_spans(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that ``is_word`` marks; the last byte is none."""
    edges = np.flatnonzero(np.diff(is_word[data], prepend=False))
    return edges[::2], edges[1::2]


def bytes_except(characters: str) -> np.ndarray:
    marked = np.ones(256, bool)
    marked[list(characters.encode())] = False
    return marked


def run_hashes(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length from 1 to ``longest``: the length and the hash of the run at each word."""
    runs = words
    for length in range(1, longest + 1):
        if length > 1:
            runs = runs[:-1] * _NEXT_WORD + words[length - 1:]
        yield length, runs
