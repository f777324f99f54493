"""Splitting documents by a list of ids, and the operators that rely on it."""

from __future__ import annotations

import random
from collections import Counter

from deedflow.llm import boilerplate, idfilter, toxicity, winnowing

RNG = random.Random(4)
SCHEMA = "doc_id long, text string, source string"


def prose(n):
    return " ".join("".join(RNG.choices("abcdefgh", k=6)) for _ in range(n))


def test_no_listed_document_is_missed_and_rows_stay_whole(spark):
    data = [(i, f"t{i}", "s") for i in range(3000)] + [(5, "again", "s"), (5, "again", "s"), (None, "x", "s"), (None, None, None)]
    docs = spark.createDataFrame(data, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in range(0, 3000, 5)] + [(None,), (99999,), (5,)], "other long")
    possible, others = idfilter.split_by_ids(docs, ids)
    found = [r.doc_id for r in possible.collect()]
    assert Counter(map(tuple, possible.union(others).collect())) == Counter(data)
    assert set(range(0, 3000, 5)) <= set(found) and len(found) < 650 and None not in found
    left = [tuple(r) for r in idfilter.drop_ids(docs, ids).collect()]
    assert Counter(left) == Counter(d for d in data if d[0] is None or d[0] % 5)
    assert idfilter.drop_ids(docs, ids.limit(0)).count() == len(data)
    assert idfilter.drop_ids(docs.limit(0), ids).count() == 0


def test_lines_removed_from_repeated_rows_and_clashing_columns(spark):
    notice = "All rights reserved."
    data = [(i, f"{prose(12)}\n{notice}\n{prose(9)}", f"s{i}") for i in range(8)]
    data += [data[0], (0, None, "s1"), (20, "", "s2"), (None, notice, "s3"), (21, f"{prose(20_000)}\n{notice}", "s4")]
    docs = spark.createDataFrame([(*d, "old", 1) for d in data], SCHEMA + ", Lines_Removed string, size int")
    got = boilerplate.remove_spread_lines(docs)
    assert got.columns == ["doc_id", "text", "source", "size", "lines_removed"]
    want = Counter((i, t.replace(f"{notice}\n", "").replace(f"\n{notice}", "") if t and i is not None else t, s, 1,
                    int(bool(t) and i is not None)) for i, t, s in data)
    assert Counter(map(tuple, got.collect())) == want
    assert boilerplate.remove_spread_lines(docs.limit(0)).count() == 0


def test_edited_copies_keep_a_likeness_in_any_script(spark):
    latin, kana = prose(90), "".join(chr(0x3041 + RNG.randrange(80)) for _ in range(300))
    data = [(1, latin, "s"), (2, latin, "s"), (3, kana, "s"), (4, None, "s"), (5, "", "s"), (6, prose(30_000), "s"), (None, "x", "s")]
    got = {r.doc_id: r for r in winnowing.compare_with_edit(spark.createDataFrame(data, SCHEMA)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1].fingerprint == got[2].fingerprint and got[2].near_next == 1.0
    assert 0.5 < got[3].near_edited < 0.9 and got[3].near_next == 0.0
    assert got[4].near_edited == got[5].near_next == 1.0 and got[6].near_edited > 0.6
    again = spark.createDataFrame(data + data[:2] + [(3, "other", "s")], SCHEMA)
    assert winnowing.compare_with_edit(again).count() == 9
    assert winnowing.compare_with_edit(again.limit(0)).count() == 0


def test_toxic_stems_do_not_depend_on_partitions_and_columns_stay(spark):
    insults = ["".join(RNG.choices("jkqvwxyz", k=8)) for _ in range(320)]
    data, labels = [], []
    for i in range(6400):
        toxic = i % 2
        data.append((i, f"{prose(6)} {' '.join(RNG.sample(insults, 6)) if toxic else ''} {prose(6)}", "mine"))
        labels.append((i, toxic))
    docs = spark.createDataFrame(data, "doc_id long, text string, Toxicity string")
    marks = spark.createDataFrame(labels + [(99999, 1), (None, 0)], "doc_id long, toxic int")
    known = toxicity.with_labels(docs, marks)
    stems = toxicity.mine_stems(known, 1000)
    assert stems == toxicity.mine_stems(known.repartition(9), 1000)
    caught = [w for w in insults if set(toxicity.stem_hashes(w)[0].view("int64").tolist()) & set(stems)]
    assert len(caught) == len(insults)
    kept = toxicity.drop_toxic(docs, marks)
    assert sorted(kept.columns) == sorted(docs.columns) and {r.Toxicity for r in kept.collect()} == {"mine"}
    assert {r.doc_id for r in kept.collect()} == {i for i, toxic in labels if not toxic}
    assert toxicity.drop_toxic(docs.limit(0), marks.limit(0)).count() == 0
