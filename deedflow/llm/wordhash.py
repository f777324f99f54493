"""Word and shingle hashes of whole texts, computed with NumPy inside Spark tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ASCII capitals count as small letters. A text's shingles are
the hashes of its runs of ``width`` consecutive words; a shorter text is one shingle.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20  # text is hashed in blocks of about this size, whatever its length
_PLACES = 4096

_seed = np.random.default_rng(20240229)
_BYTE = _seed.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _seed.integers(1, 2**64, _PLACES, dtype=np.uint64) | np.uint64(1)
_MIX = _seed.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    parts = []
    start = 0
    while start < len(data):
        stop = min(start + BLOCK_BYTES, len(data))
        if stop < len(data):  # end the block after white space, or take one very long word whole
            spaces = np.flatnonzero(_IS_SPACE[data[start:stop]])
            if len(spaces):
                stop = start + int(spaces[-1]) + 1
            else:
                rest = np.flatnonzero(_IS_SPACE[data[stop:]])
                stop = stop + int(rest[0]) + 1 if len(rest) else len(data)
        parts.append(_hash_block(data[start:stop]))
        start = stop
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _hash_block(data: np.ndarray) -> np.ndarray:
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))if starts[0] == 0 \
        else np.concatenate([np.zeros(starts[0], np.int64),
                             np.arange(starts[0], len(data))
                             - np.repeat(starts, np.diff(starts, append=len(data)))])
    terms = _BYTE[data] * _PLACE[place % _PLACES]
    if len(data) > _PLACES:
        terms *= scramble((place // _PLACES).astype(np.uint64)) | np.uint64(1)
    terms[~inside] = 0
    return scramble(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """The hash of every run of ``width`` words, in order and with repeats."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _MIX[k]
    return scramble(total + np.uint64(width))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; none for null, empty or blank text."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode()), width))
