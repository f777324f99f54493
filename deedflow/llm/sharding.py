"""Cutting a corpus into shards of nearly equal bytes with a k-d tree.

Every node is cut at a weighted median of its documents, along the metadata dimension in
which it is widest, until each leaf is one shard. Medians are found without sorting: each
pass sums the bytes by the next few bits of the ordering key and moves into the range that
holds the median, so the driver only sees a bounded table of sums.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

KEY_BITS, DIGIT_BITS = 60, 10
#: Rows numbered together in one task when slots are given out.
SLOT_BLOCK = 50_000


@dataclass
class Node:
    """Shards ``first`` to ``first + shards - 1``; once cut, keys below ``cut`` go left."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    weight: int = 0
    children: list[Node] = field(default_factory=list)

    def pick(self, keys: Column, value) -> Column:
        """An expression over the tree: ``value`` of the leaf that a document falls into."""
        if not self.children:
            return F.lit(value(self))
        left, right = (child.pick(keys, value) for child in self.children)
        return F.when(keys[self.dimension] < self.cut, left).otherwise(right)

    def leaves(self) -> list[Node]:
        return [leaf for c in self.children for leaf in c.leaves()] if self.children else [self]


def ordering_key(place: Column, text: Column, doc_id: Column) -> Column:
    """Orders documents by ``place`` (0 to 1), then by text, then by id, as a 60-bit number.

    Equal texts stay together unless a cut has to go through their group.
    """
    return (F.shiftleft((place * 1023).cast("long"), 50)
            .bitwiseOR(F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit(2**30 - 1)), 20))
            .bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(2**20 - 1))))


def grow(rows: DataFrame, dimensions: int, shards: int, slack: float) -> Node:
    """The k-d tree over ``rows`` (keys: one ordering key per dimension; size: bytes)."""
    keys = F.col("keys")
    root = Node(0, shards)
    total = rows.agg(F.sum("size")).first()[0] or 0
    while open_nodes := {n.first: n for n in root.leaves() if n.shards > 1}:
        node = root.pick(keys, lambda n: n.first)
        places = [F.shiftright(keys[d], 50) for d in range(dimensions)]
        widths = [F.max(p) - F.min(p) for p in places]
        for row in (rows.withColumn("node", node).groupBy("node")
                    .agg(F.sum("size").alias("weight"), F.array(*widths).alias("widths")).collect()):
            if row["node"] in open_nodes:
                n = open_nodes[row["node"]]
                n.weight = row["weight"]
                n.dimension = max(range(dimensions), key=lambda d: row["widths"][d])
        _find_cuts(rows, root, open_nodes, slack * total / shards)
        for n in open_nodes.values():
            left = n.shards // 2
            n.children = [Node(n.first, left), Node(n.first + left, n.shards - left)]
    return root


def _find_cuts(rows: DataFrame, root: Node, nodes: dict[int, Node], slack: float) -> None:
    """Set ``cut`` in each node so that the left side gets its part of the bytes, within ``slack``."""
    keys = F.col("keys")
    missing = {first: n.weight * (n.shards // 2) / n.shards for first, n in nodes.items()}
    searched = {first: 0 for first in nodes}  # upper bits of the range that holds the median
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        key = root.pick(keys, lambda n: n.dimension)
        rest = root.pick(keys, lambda n: searched.get(n.first, -1))
        own = F.get(keys, key)
        sums: dict[int, dict[int, int]] = {}
        for node, digit, weight in (
            rows.where(F.shiftright(own, shift + DIGIT_BITS) == rest)
            .select(root.pick(keys, lambda n: n.first).alias("node"),
                    F.shiftright(own, shift).alias("digit"), "size")
            .groupBy("node", "digit").agg(F.sum("size")).collect()
        ):
            sums.setdefault(node, {})[digit] = weight
        for first in list(searched):
            n, found = nodes[first], sums.get(first, {})
            for digit in sorted(found):
                if found[digit] > missing[first]:
                    break
                missing[first] -= found[digit]
            else:
                digit = max(found, default=0) + 1
            above = found.get(digit, 0) - missing[first]  # if the whole range went left
            n.cut = (digit + (above < missing[first])) << shift
            if min(missing[first], above) <= slack or not shift:
                del searched[first]
            else:
                searched[first] = digit
        if not searched:
            return


def shard_documents(
    docs: DataFrame, shards: int = 40, places: tuple[Column, ...] | None = None, slack: float = 0.002
) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard and slot.

    ``places`` are the metadata dimensions, each a number from 0 to 1; by default the
    first letter of the language code and the text's length. ``size`` is the text's UTF-8
    bytes plus 16 for the row. Slots number a shard's rows from 0 without gaps. Null texts
    count as empty; repeated rows are rows of their own.
    """
    text = F.coalesce("text", F.lit(""))
    if places is None:
        language = F.coalesce(F.ascii("lang"), F.lit(0)) / 255
        length = F.least(F.log2(F.octet_length(text) + 1) / 32, F.lit(1.0))
        places = (language, length)
    rows = write_table(
        docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"),
                    F.array(*[ordering_key(p, text, F.col("doc_id")) for p in places]).alias("keys")),
        new_work_dir(docs.sparkSession, "shard_keys"),
    )
    tree = grow(rows, len(places), shards, slack)
    blocks = rows.count() // (shards * SLOT_BLOCK) + 1
    placed = rows.select(
        "doc_id", "size", "text_crc32", tree.pick(F.col("keys"), lambda n: n.first).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)).alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("offset") + F.col("place") - 1).alias("slot"))
    )


def balanced_shards(docs: DataFrame) -> DataFrame:
    """The placement of every document in 40 shards of near equal bytes."""
    return shard_documents(docs).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
