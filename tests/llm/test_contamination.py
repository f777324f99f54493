"""Benchmark passages against a comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

from deedflow.llm import contamination

RNG = random.Random(21)
WORDS = ["".join(RNG.choices("abcdefgh", k=RNG.randrange(2, 9))) for _ in range(900)]


def sentence(n):
    return " ".join(RNG.choices(WORDS, k=n))


def runs(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def alike(a, b):
    return (a & b).total() / (a | b).total()


def best_similarity(text, item):
    words, size = text.lower().split(), len(item.split())
    windows = [words[i:i + size] for i in range(len(words))]
    return max((alike(runs(w), runs(item.split())) for w in windows), default=0)


def copies(item):
    """Made-up changes of a passage: exact, one word changed, halves swapped, cut short, words added."""
    words = item.split()
    half, changed = len(words) // 2, list(words)
    changed[RNG.randrange(len(words))] = "new"
    yield from (item, " ".join(changed), " ".join(words[half:] + words[:half]))
    yield " ".join(words[:-RNG.randrange(1, 9)])
    yield " ".join(words[:half] + ["new"] + words[half:])


def test_all_windows_similar_enough_are_found(spark):
    items = {i: sentence(n) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 15, 30, 45, 60, 60, 80, 120, 300])}
    items[50] = " ".join(["again and"] * 20)
    texts = [f"{sentence(before)} {copy} {sentence(after)}".strip() for item in items.values() if len(item.split()) > 8
             for copy in copies(item) for before, after in ((0, 0), (30, 0), (0, 30), (25, 25))]
    texts += [f"{sentence(9)} {items[i].upper()}\n{sentence(9)}" for i in range(7)] + [items[2], sentence(3000), "again and " * 70]
    want = {(d, i): s for d, text in enumerate(texts) for i, item in items.items() if (s := best_similarity(text, item)) >= 0.75}
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, items[9]), (900, None), (901, ""), (902, " \n")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (9, items[9]), (None, items[10]), (70, None), (71, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contamination.find_passages(docs, benchmark).collect()}
    assert set(found) == set(want) and all(abs(found[k] - want[k]) < 1e-9 for k in want)
    gone = {d for d, i in want if len(items[i].split()) >= 5}
    kept = contamination.drop_contaminated(docs, benchmark).where("doc_id < 900")
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - gone


def test_empty_tables_hold_no_passages(spark):
    docs = spark.createDataFrame([(1, sentence(40), "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, sentence(40), 2)], "item_id long, text string, doc_id long")
    assert contamination.find_passages(docs, benchmark.limit(0)).count() == 0
    assert contamination.find_passages(docs.limit(0), benchmark).count() == 0
    assert contamination.drop_contaminated(docs, benchmark).columns == docs.columns
