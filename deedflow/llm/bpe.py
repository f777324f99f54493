"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The encoding of every prefix of a word ends in exactly one token. It is the vocabulary
token that ends there and may stand beside the last token of what precedes it, that is,
merging would not have joined anything across their border. An automaton over the
vocabulary finds the tokens that end at each byte; following the stored tokens back from
the end of the word gives its ids. The time is linear in the word's length, and no merge
loop runs over the text.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from deedflow.llm.columns import add_columns, each_text

#: How byte-level vocabularies cut text into words before merging.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TWO_SPACES = re.compile(r"\s\s")
#: Words remembered within a task; longer words are encoded anew each time.
CACHED_WORDS, CACHED_LENGTH = 400_000, 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, mapped to it."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """A function's results by argument; emptied when full, and long arguments are not kept."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, argument: str) -> bytes:
        result = self.compute(argument)
        if len(argument) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[argument] = result
        return result


class ByteBpe:
    """A byte-level BPE vocabulary read from the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        bytes_of = byte_alphabet()
        vocab = spec["model"]["vocab"]
        self.token_bytes = {
            token: bytes(bytes_of[c] for c in text) for text, token in vocab.items()
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {token: text.encode() for text, token in self.special.items()}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, both parts
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.merge_rank[pair] = rank
            self.made[vocab[left + right]] = (rank, *pair)
        self.automaton = ahocorasick.Automaton()
        for text, token in vocab.items():
            raw = self.token_bytes[token].decode("latin-1")
            self.automaton.add_word(raw, (len(raw), token))
        self.automaton.make_automaton()
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.words = Remembered(lambda word: array("i", self.encode_word(word.encode())).tobytes())
        self.after_blank = Remembered(lambda part: self._split_and_encode(" " + part))
        self.find_words = regex.compile(WORD).findall
        self.specials = regex.compile(
            "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)"
        )

    def forget(self) -> None:
        """Free what was remembered of the texts; the vocabulary stays."""
        for remembered in (self.words, self.after_blank, self.neighbours):
            remembered.clear()

    def may_touch(self, left: int, right: int) -> bool:
        """Whether ``left`` directly before ``right`` is what merging would leave.

        The merges that built both tokens are undone from the last to the first. If the
        pieces at the border could have been merged before the next of these, they would
        have been; of two equal merges the one further left comes first.
        """
        known = self.neighbours.get((left, right))
        if known is None:
            known = self._may_touch(left, right)
            if len(self.neighbours) >= 1_000_000:
                self.neighbours.clear()
            self.neighbours[left, right] = known
        return known

    def _may_touch(self, x: int, y: int) -> bool:
        base = (-1, -1, -1)
        latest = math.inf  # ranks up to this one were free to join x and y
        while True:
            rank = self.merge_rank.get((x, y))
            if rank is not None and rank <= latest:
                return False
            x_rank, _, x_end = self.made.get(x, base)
            y_rank, y_start, _ = self.made.get(y, base)
            if x_rank < 0 and y_rank < 0:
                return True
            if x_rank > y_rank:
                x, latest = x_end, x_rank - 1
            else:
                y, latest = y_start, y_rank

    def encode_word(self, word: bytes) -> list[int]:
        last = [-1] * (len(word) + 1)  # the last token of every prefix
        lengths = [0] * (len(word) + 1)
        known, done = self.neighbours, 0
        for end, (length, token) in self.automaton.iter(word.decode("latin-1")):
            if end < done:
                continue  # this prefix has its token
            start = end + 1 - length
            if start:
                before = last[start]
                fits = known.get((before, token))
                if not (self.may_touch(before, token) if fits is None else fits):
                    continue
            done = end + 1
            last[done], lengths[done] = token, length
        ids = []
        at = len(word)
        while at:
            ids.append(last[at])
            at -= lengths[at]
        ids.reverse()
        return ids

    def _split_and_encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.find_words(text)))

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        Where white space never comes twice in a row, each blank starts a new word, so that
        the parts between blanks can be remembered whole.
        """
        if TWO_SPACES.search(text):
            return self._split_and_encode(text)
        first, *others = text.split(" ")
        return self._split_and_encode(first) + b"".join(map(self.after_blank.__getitem__, others))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; a special token's own text becomes its id."""
        parts, start = [], 0
        for found in self.specials.finditer(text):
            parts.append(self._encode_plain(text[start:found.start()]))
            parts.append(np.int32(self.special[found.group()]).tobytes())
            start = found.end()
        parts.append(self._encode_plain(text[start:]))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[int, ByteBpe] = {}


def _load(definition: str) -> ByteBpe:
    """One vocabulary per Python worker, built when its first batch arrives."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(definition)
    return _loaded[key]


def _forget() -> None:
    for bpe in _loaded.values():
        bpe.forget()


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, the ids of ``text``; null and empty texts have none.

    The vocabulary file (a JSON definition of a byte-level BPE) is read on the driver and
    sent to the workers; its size does not depend on the data.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        bpe = _load(vocabulary.value)
        ids = [bpe.encode(text or "") for text in each_text(batch.column("text"))]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))]

    return add_columns(
        docs, StructType([StructField("token_ids", ArrayType(IntegerType(), True))]), compute, _forget
    )


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(file.read())

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        bpe = _load(vocabulary.value)
        column = batch.column("token_ids")
        texts = (column[i].values for i in range(len(column)))
        return [pa.array(["" if x is None else bpe.decode(x.to_numpy().tolist()) for x in texts],
                         pa.string())]

    return add_columns(encoded, StructType([StructField("decoded", StringType(), True)]), compute)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of their decoded text."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_file).drop("text")
    return decode_tokens(encoded, tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
