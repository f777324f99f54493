"""Operators that compare documents with each other, against brute force on small tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from deedflow.llm import boilerplate, contamination, neardup, sharding, substrings

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefgh", k=RNG.randrange(3, 9))) for _ in range(3000)]


def sentence(n):
    return " ".join(RNG.choices(WORDS, k=n))


def edited(text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return " ".join(words)


def corpus(spark):
    """Made-up texts: groups of copies and near copies, a shared passage, and odd texts."""
    base, passage = [sentence(n) for n in (60, 120, 300)], sentence(40)
    texts = [edited(b, e) for b in base for e in (0, 0, 1, 2, 3, 5, 8, 15)]
    texts += [f"{sentence(30)} {passage} {sentence(20)}" for _ in range(15)]
    texts += [None, "", "  \n", "one two", "ONE two", "a" * 200, "a" * 160, "é" * 90, sentence(9000)]
    return [(i * 3, t, f"site{i % 7}", "en") for i, t in enumerate(texts)]


def frame(spark, data):
    return spark.createDataFrame(data, "doc_id long, text string, source string, lang string")


def test_near_duplicate_groups_match_brute_force(spark):
    data = corpus(spark)
    sets = {}
    for i, text, *_ in data:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = neardup.near_duplicates(frame(spark, data)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert neardup.near_duplicates(frame(spark, [])).count() == 0


def test_very_long_words_with_swapped_stretches_are_no_copies(spark):
    first, second = ("".join(letter * 4096 for letter in order) for order in ("abba", "baab"))
    got = neardup.near_duplicates(frame(spark, [(1, first, "s", "en"), (2, second, "s", "en"), (3, first, "s", "en")]))
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got.collect()} == {(1, 1, 1), (2, 1, 2), (3, 1, 1)}


def test_repeated_substrings_match_brute_force(spark):
    data = corpus(spark)
    seen, want = set(), {}
    for i, text, *_ in data:
        raw = (text or "").encode()
        starts = [p for p in range(len(raw) - 49) if raw[p:p + 50] in seen]
        gone = {q for p in starts for q in range(p, p + 50)}
        want[i] = bytes(b for q, b in enumerate(raw) if q not in gone)
        seen |= {raw[p:p + 50] for p in range(len(raw) - 49)}
    got = substrings.remove_repeats(frame(spark, data)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want


def test_lines_on_many_sites_go_and_copies_stay(spark):
    notice, own = "All rights reserved.", [sentence(12) for _ in range(20)]
    data = [(i, f"{own[i]}\n{notice}\n{own[i][::-1]}", f"s{i}", "en") for i in range(8)]
    data += [(10 + i, f"{own[9]}\n{own[10]}", f"s{i}", "en") for i in range(8)]  # one document copied
    data += [(30, None, None, None), (31, "", "s1", "en"), (32, f"{own[11]}\nonly here", "s1", "en")]
    got = {r.doc_id: r.text for r in boilerplate.remove_spread_lines(frame(spark, data), min_sites=5).collect()}
    want = {i: text if i >= 8 else text.replace(f"{notice}\n", "") for i, text, *_ in data}
    assert got == want


def test_short_pages_lose_their_long_frame_and_near_copies_stay(spark):
    menu, copied = sentence(30), [sentence(12) for _ in range(6)]
    data = [(i, f"{menu}\n{sentence(60)}", f"s{i}", "en") for i in range(8)]
    data += [(10 + i, f"{menu}\nnote {i}", f"s{i}", "en") for i in range(8)]
    data += [(20 + i, "\n".join(copied + [f"edit {i}"]), f"s{i}", "en") for i in range(8)]
    got = {r.doc_id: r.text for r in boilerplate.remove_spread_lines(frame(spark, data)).collect()}
    assert got == {i: text.replace(f"{menu}\n", "") for i, text, *_ in data}


def test_benchmark_passages_are_found_where_they_stand(spark):
    items = [(i, sentence(30 + i)) for i in range(12)] + [(20, None), (21, "")]
    data = [(i, f"{sentence(25)}\n{items[i][1].upper()} {sentence(10)}", "s", "en") for i in range(12)]
    data += [(50 + i, sentence(80), "s", "en") for i in range(20)] + [(90, None, "s", "en"), (91, "", "s", "en")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_passages(frame(spark, data), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.similarity) for r in got} == {(i, i, 25, 1.0) for i in range(12)}
    kept = contamination.drop_contaminated(frame(spark, data), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in data if i >= 50}


def test_edited_benchmark_passages_are_found_up_to_the_threshold(spark):
    # Made-up items; a copy keeps as many words as the threshold asks for, or one less.
    items, data = [(i, sentence(15 + i % 40)) for i in range(400)], []
    for i, text in items:
        words = text.split()
        n = len(words) - 4
        least = next(s for s in range(n + 1) if s >= 0.75 * (2 * n - s))
        for extra, doc_id in ((4, i), (3, 1000 + i)):
            copy = words[:least + extra] + ["new%d" % k for k in range(n - least + 4 - extra)]
            data.append((doc_id, f"{sentence(20)} {' '.join(copy)} {sentence(20)}", "s", "en"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_passages(frame(spark, data), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(i, i, 20) for i, _ in items}


def test_shards_are_even_and_gapless(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    shards = sharding.shard_documents(docs, 40).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert len(shards) == 40 and sum(s.n for s in shards) == docs.count()
    assert all(s.slots == s.n == s.last + 1 for s in shards)
    assert max(s.bytes for s in shards) < 1.05 * min(s.bytes for s in shards)
    odd = sharding.shard_documents(frame(spark, corpus(spark) + [(None, None, None, None)] * 3))
    assert odd.count() == len(corpus(spark)) + 3
    assert sharding.shard_documents(frame(spark, [])).count() == 0


def test_repeated_rows_and_common_phrases_in_repeated_substrings(spark, monkeypatch):
    phrase, edited = sentence(12), sentence(40)
    data = [(i, f"{sentence(9)} {phrase} {sentence(9)}", "s", "en") for i in range(90)]
    data += [(100, edited, "s", "en"), (101, edited[:90] + "#" + edited[90:], "s", "en"), (101, None, "s", "en")]
    seen, want = set(), {}
    for i, text, *_ in data[:-1]:
        raw = text.encode()
        gone = {q for p in range(len(raw) - 49) if raw[p:p + 50] in seen for q in range(p, p + 50)}
        want[i] = bytes(b for q, b in enumerate(raw) if q not in gone)
        seen |= {raw[p:p + 50] for p in range(len(raw) - 49)}
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 3000)
    got = substrings.remove_repeats(frame(spark, data + data[:5])).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want and len(got) == len(want)
    assert substrings.remove_repeats(frame(spark, [])).count() == 0
