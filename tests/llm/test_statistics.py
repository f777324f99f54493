"""Repetition counts, whitening and collocations, against plain Python on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from deedflow.llm import collocations, repetition, whitening

RNG = random.Random(21)


def prose(words, n, breaks=" " * 12 + ".,\n\t"):
    return "".join(RNG.choice(words) + RNG.choice(breaks) for _ in range(n))


def texts():
    """Made-up texts: plain, repetitive, full of symbols, very long, and odd ones."""
    words = ["".join(RNG.choices("abcdefé日", k=RNG.randrange(1, 7))) for _ in range(300)]
    line = prose(words, 12, " ")
    found = [prose(words, n) for n in (3, 49, 50, 80, 200, 900)]
    found += ["\n".join([line] * 9), f"{prose(words, 90)}\n{line}\n{prose(words, 90)}\n{line}\n \n", "a b c " * 40]
    found += ["one### two$$$ " + prose(words, 70, " # "), prose(words, 40_000), "x" * 300_000, "É" * 70_000 + " É"]
    return found + [None, "", " \n\t\r\n", "\n\n", "a", "a\x1cb \x85 c", "no end", "a b c a b c"]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")

    def repeated(length):
        seen, places = set(), set()
        for i in range(len(words) - length + 1):
            phrase = tuple(words[i:i + length])
            if phrase in seen:
                places.update(range(i, i + length))
            seen.add(phrase)
        return sum(len(words[i]) for i in places)

    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside),
            [repeated(n) for n in repetition.PHRASE_LIMITS])


def test_repetition_measures_match_plain_python(spark):
    data = list(enumerate(texts())) + [(3, texts()[3])]
    docs = spark.createDataFrame([(i, t, "old") for i, t in data], "doc_id int, text string, N_Words string")
    got = repetition.judge_repetition(docs).collect()
    measured = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, list(r.repeated_phrase_chars))
                for r in got]
    assert measured == [plain_measures(text) for _, text in data]
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
    assert not any(r.kept for r in got if r.base_failed)
    assert repetition.judge_repetition(docs.limit(0)).count() == 0


def test_texts_that_repeat_themselves_or_hold_symbols_are_dropped(spark):
    words = ["".join(RNG.choices("abcdefgh", k=6)) for _ in range(5000)]
    own, line = prose(words, 200, " "), prose(words, 20, " ")
    data = [own, f"{own}\n{line}\n{line}", f"{own}\n" + f"{line}\n" * 6, own + own[:700], own.replace(" ", " | "), own[:200]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(data)], "doc_id int, text string")
    kept = {r.doc_id for r in repetition.judge_repetition(docs).collect() if r.kept}
    assert kept == {0, 1}


def test_whitening_matches_numpy(spark):
    mixed = np.random.default_rng(3).normal(size=(400, 5)) @ np.random.default_rng(4).normal(size=(5, 5))
    vectors = [(i, [float(c) for c in v]) for i, v in enumerate(mixed)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [math.nan] * 5), (904, [math.inf] * 5),
           (905, [1.0]), (906, [1e300] * 5)]
    table = spark.createDataFrame(vectors + vectors[:3] + odd, "vec_id int, embedding array<double>").repartition(7)
    got = whitening.whitened_components(table, most=3).collect()

    every = vectors + vectors[:3]
    x = np.floor(1024 * np.array([v for _, v in every])).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - x.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ components[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    deviations = dict(zip([i for i, _ in every], ((n * x - sums) ** 2).sum(axis=1)))
    assert len(got) == 3 * n and {r.n for r in got} == {n}
    assert all(r.deviation == deviations[r.vec_id] for r in got)
    for component in (1, 2, 3):
        rows = {r.vec_id: r for r in got if r.component == component}
        mine = np.array([rows[i].whitened for i, _ in every])
        column = want[:, component - 1]
        assert np.allclose(mine, column * np.sign(mine @ column), atol=1e-9)
        assert math.isclose(rows[0].explained, variances[-component] / variances.sum(), rel_tol=1e-9)
    assert {r.identity_error < 1e-9 for r in got} == {True}


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 4, "vec_id int, embedding array<double>")
    got = whitening.whitened_components(same).collect()
    assert len(got) == 8 and {(r.deviation, r.whitened, r.explained) for r in got} == {(0, None, 0.0)}
    assert whitening.whitened_components(same.where("vec_id > 1")).collect() == []


def test_sums_past_64_bits_stay_exact(spark):
    data = [(i, [float((-1) ** i * 2**40 + i), float(i)]) for i in range(9)]
    x = [[int(1024 * c) + 100_000 for c in v] for _, v in data]
    sums = [sum(column) for column in zip(*x)]
    rows = spark.createDataFrame(data, "vec_id int, embedding array<double>").select(
        whitening.whole_numbers(F.col("embedding")).alias("x"))
    assert whitening.column_sums(rows) == (9, sums)
    centred = [[9 * a - s for a, s in zip(v, sums)] for v in x]
    want = [sum(a * a for a, _ in centred), sum(b * b for _, b in centred), sum((a + b) ** 2 for a, b in centred)]
    assert whitening.centred_squares(rows, 9, sums) == want


def plain_collocations(rows, longest, threshold, most):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key) > 2 and a >= threshold}
    inside = {(key[0], *key[i:j]) for key, a in frequent.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
              if j - i < len(key) - 1 and a >= counts[(key[0], *key[i:j])]}
    found = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) in inside:
            continue
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, k = min((1000 * a * sizes[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
        found.append((lang, -score, -a, " ".join(words).encode(), *parts[k]))
    ranks = Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, sizes[lang], -score


def test_collocations_match_plain_python(spark, monkeypatch):
    words = ["New", "york", "É", "the", "of", "日本", "a", "b", "c"] + [f"w{i}" for i in range(200)]
    rows = [(RNG.choice(["en", "de", None]), prose(words[:RNG.choice([9, 209])], RNG.randrange(1, 60))) for _ in range(600)]
    rows += [("en", "the new york times"), ("en", None), ("de", ""), ("fr", "only once")] * 20
    rows += [("en", prose(words[:4], 8000, " "))]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    want = list(plain_collocations(rows, 5, 12, 150))
    monkeypatch.setattr(collocations, "PARTITION_BYTES", 1000)
    monkeypatch.setattr(collocations, "HELD", 500)
    got = collocations.find_collocations(docs, threshold=12, most=150)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 300
    assert collocations.find_collocations(docs.limit(0)).collect() == []


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    for _ in range(50):
        keys = np.minimum(rng.geometric(0.02, 4000), 500).astype(np.uint64)
        threshold = 60
        capacity = len(keys) // threshold + 1
        kept, counts, lost = np.empty(0, np.uint64), np.empty(0, np.int64), 0
        for part in np.array_split(keys, 9):
            found = np.unique(part, return_counts=True)
            kept, counts, taken = collocations.merge_summaries(
                np.concatenate([kept, found[0]]), np.concatenate([counts, found[1]]), capacity)
            lost += taken
        true = Counter(keys.tolist())
        assert len(kept) <= capacity and lost < threshold
        assert {k for k, c in true.items() if c >= threshold} <= set(kept[counts + lost >= threshold].tolist())


def test_scores_of_counts_past_64_bits(spark):
    big = 10**14
    counts = spark.createDataFrame(
        [("en", "", 9 * big), ("en", "a", 3 * big), ("en", "b", 2 * big + 1), ("en", "a b", big + 7)],
        "lang string, phrase string, count long")
    row = collocations.score_phrases(counts).first()
    assert row.score == 1000 * (big + 7) * 9 * big // (3 * big * (2 * big + 1))
