"""Removing long byte strings that an earlier document already has.

Positions are ranked by prefix doubling: the rank of a string of 2n bytes comes from the
ranks of its halves, n bytes apart. Ranks are hashes, so that equal strings get equal ranks
in every task, and Spark brings equal ranks together.

Neighbouring strings are settled together first. Every string of full length has an anchor,
its part with the smallest first-round rank, and the strings in a row with the same anchor
form a stretch. Equal stretches need no closer look. Where one anchor has different
stretches, as around an edit, their single positions are ranked in a second round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.wordhash import scramble

LENGTH = 50
FIRST = 20  # bytes ranked in the first round
BLOCK = 1 << 16  # positions handled together in long texts
BUCKET_BYTES = 8 << 20  # text whose ranks meet in one task
#: An anchor with more stretches than this in one batch is a common phrase: its positions
#: go to the second round at once, so that its stretches never gather in one task.
STRETCHES = 64
COMPARE, COMMON, REPEATED, UNCLEAR = range(4)
_BYTE = np.random.default_rng(5).integers(1, 2**64, 256, dtype=np.uint64)
_ENTRIES = "bucket int, state int, docs array<long>, anchors array<int>, ranks array<long>"


class Entries(NamedTuple):
    """Ranks of strings or stretches, with their anchors and documents."""

    docs: np.ndarray
    anchors: np.ndarray
    ranks: np.ndarray

    def at(self, chosen: np.ndarray) -> Entries:
        return Entries(*(column[chosen] for column in self))


def joined(ranks: np.ndarray, apart: int) -> np.ndarray:
    """Ranks of the strings that begin with one ranked string and end with another."""
    out = ranks[:-apart] * np.uint64(0x9E3779B97F4A7C15)
    out += ranks[apart:]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def stretches(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a text: first position, rank of each string; anchor, rank and size of each stretch."""
    places = np.uint64(2 * BLOCK - 1)
    for offset in range(0, len(text) - LENGTH + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + LENGTH - 1, len(text) - offset), offset)
        first = _BYTE[data]
        for apart in (1, 2, 4, 8, FIRST - 16):
            first = joined(first, apart)
        full = joined(joined(first, FIRST), LENGTH - 2 * FIRST)
        smallest = (first & ~places) | np.arange(len(first), dtype=np.uint64)
        reach, wanted = 1, LENGTH - FIRST + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            reach += step
        starts = np.flatnonzero(np.diff(smallest, prepend=~smallest[:1]))
        sizes = np.diff(starts, append=len(smallest))
        rank = scramble(scramble(full[starts]) + full[starts + sizes - 1] + sizes.astype(np.uint64))
        yield offset, full, first[(smallest[starts] & places).astype(np.int64)], rank, sizes


def _ordered(found: Entries) -> tuple[Entries, np.ndarray, np.ndarray, np.ndarray]:
    """Entries by anchor, rank and document; which are the first of their rank, which are
    in a later document than that, and how many ranks the anchor of each has."""
    found = found.at(np.lexsort((found.docs, found.ranks, found.anchors)))
    new_anchor = np.diff(found.anchors, prepend=~found.anchors[:1]) != 0
    first = new_anchor | (np.diff(found.ranks, prepend=~found.ranks[:1]) != 0)
    later = found.docs > found.docs[np.flatnonzero(first)][np.cumsum(first) - 1]
    starts = np.flatnonzero(new_anchor)
    kinds = np.add.reduceat(first, starts, dtype=np.int64) if len(starts) else starts
    return found, first, later, kinds[np.cumsum(new_anchor) - 1]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def _dealt(found: Entries, buckets: int) -> Iterator[pa.RecordBatch]:
    """The entries of one batch, packed by bucket; what the batch itself can settle is marked."""
    found, first, later, kinds = _ordered(found)
    common = first & (kinds > STRETCHES)
    speaker = common & (np.diff(found.anchors, prepend=~found.anchors[:1]) != 0)
    for state, chosen in ((COMPARE, first & ~common), (COMMON, speaker), (REPEATED, later), (UNCLEAR, common)):
        part = found.at(chosen)
        key = part.anchors if state in (COMPARE, COMMON) else part.ranks
        bucket = (scramble(key) % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((part.docs, bucket))
        numbers, sizes = np.unique(bucket, return_counts=True)
        # anchors are left out where nothing reads them or where they are the ranks
        anchored = state in (COMPARE, COMMON) and not np.array_equal(part.anchors, part.ranks)
        anchors = _lists(part.anchors[order], sizes) if anchored else _lists(part.anchors[:0], sizes * 0)
        anchors = anchors.cast(pa.list_(pa.int32()), safe=False)  # enough to tell those of one bucket apart
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(np.full(len(numbers), state, np.int32)),
             _lists(part.docs[order], sizes), anchors, _lists(part.ranks[order], sizes)],
            names=["bucket", "state", "docs", "anchors", "ranks"])


def _settle(entries: DataFrame) -> DataFrame:
    """Per document and bucket the ranks that an earlier document has, and the unclear ones."""

    def run(rows: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(rows.column("docs")).to_numpy()
        state = np.repeat(rows.column("state").to_numpy(), sizes)
        docs, anchors, ranks = (pc.list_flatten(rows.column(name)).to_numpy() for name in ("docs", "anchors", "ranks"))
        found = Entries(docs, ranks.copy(), ranks)
        found.anchors[np.repeat(pc.list_value_length(rows.column("anchors")).to_numpy() > 0, sizes)] = anchors
        ordered, first, later, kinds = _ordered(found.at(state <= COMMON))
        common = np.isin(ordered.anchors, found.anchors[state == COMMON])
        parts = [(False, ordered.at(later)), (False, found.at(state == REPEATED)),
                 (True, ordered.at(first & (common | (kinds > 1)))), (True, found.at(state == UNCLEAR))]
        tables = []
        for unclear, part in parts:
            order = np.argsort(part.docs, kind="stable")
            docs, sizes = np.unique(part.docs, return_counts=True)
            tables.append(pa.table({"doc_id": docs, "unclear": np.full(len(docs), unclear),
                                    "ranks": _lists(part.ranks[order], sizes)}))
        return pa.concat_tables(tables)

    return entries.groupBy("bucket").applyInArrow(run, "doc_id long, unclear boolean, ranks array<long>")


def _entries(docs: DataFrame, buckets: int, rank: Callable[..., Iterable[tuple]]) -> DataFrame:
    """What ``rank`` finds in each row's text, given the row's other columns: anchors and ranks."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                known = [batch.column(name)[i].values.to_numpy().view(np.uint64) for name in others]
                parts += [(np.full(len(ranks), doc_id), anchors, ranks)
                          for anchors, ranks in rank((batch.column("text")[i].as_py() or "").encode(), *known)]
            yield from _dealt(Entries(*map(np.concatenate, zip(*parts))), buckets)

    return docs.mapInArrow(run, _ENTRIES)


def _stretch_ranks(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, _, anchors, ranks, _ in stretches(text):
        yield anchors, ranks


def _string_ranks(text: bytes, _: np.ndarray, unclear: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, full, _, ranks, sizes in stretches(text):
        chosen = full[:sizes.sum()][np.repeat(np.isin(ranks, unclear), sizes)]
        yield chosen, chosen


def covered_spans(text: bytes, repeated: np.ndarray, unclear: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Start and end of each maximal run of bytes under a repeated stretch or string."""
    found = [np.empty(0, np.int64)]
    for offset, full, _, ranks, sizes in stretches(text):
        covered = np.repeat(np.isin(ranks, repeated), sizes)
        open_ = np.flatnonzero(np.repeat(np.isin(ranks, unclear), sizes) & ~covered)
        covered[open_] = np.isin(full[open_], strings)
        found.append(offset + np.flatnonzero(covered))
    starts = np.concatenate(found)
    if not len(starts):
        return np.empty((0, 2), np.int64)
    breaks = np.flatnonzero(np.diff(starts) > LENGTH)
    return np.column_stack([starts[np.concatenate([[0], breaks + 1])],
                            starts[np.concatenate([breaks, [len(starts) - 1]])] + LENGTH])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        removed, kept, sizes = [], [], []
        for i in range(batch.num_rows):
            text = (batch.column("text")[i].as_py() or "").encode()
            known = [batch.column(name)[i].values for name in ("repeated", "unclear", "strings")]
            known = [np.empty(0, np.uint64) if x is None else x.to_numpy().view(np.uint64) for x in known]
            spans = covered_spans(text, *known) if len(known[0]) or len(known[2]) else np.empty((0, 2), np.int64)
            edges = [0, *spans.ravel().tolist(), len(text)]
            removed.append([{"start": a, "end": b} for a, b in spans.tolist()])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, removed (start and end of each cut span) and kept (bytes).

    A byte goes when a string of 50 bytes over it also starts in a document with a smaller
    doc_id. Strings are judged on the input, never across documents. Null counts as empty.
    Rows without a doc_id are left out. Repeated rows are handled as one; of different texts
    under one doc_id only the smallest counts.
    """
    texts = (
        docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("text").alias("text"))
    )
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // BUCKET_BYTES

    def ranks(unclear: bool) -> Column:
        return F.flatten(F.collect_list(F.when(F.col("unclear") == unclear, F.col("ranks"))))

    # both rounds and the cut read the same shuffled texts, which Spark then keeps only once
    known = _settle(_entries(texts, buckets, _stretch_ranks)).groupBy("doc_id").agg(
        ranks(False).alias("repeated"), ranks(True).alias("unclear"))
    marked = texts.join(known, "doc_id", "left")
    strings = _settle(_entries(marked.where(F.size("unclear") > 0), buckets, _string_ranks)).groupBy("doc_id").agg(
        ranks(False).alias("strings"))
    return marked.join(strings, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many bytes and spans were removed, and a digest of what is kept."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
