"""Operators that look at one text at a time, against plain Python or the library they match."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from deedflow.llm import bpe, language, pseudonyms, toxicity, winnowing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "\n\n", "a", "1", "x" * 30_000, "é " * 9_000]


def rows(spark, texts, extra="token_ids"):
    """Documents with an extra column whose name an operator wants for itself."""
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], f"doc_id long, text string, {extra} string")


def test_token_ids_match_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    rng = random.Random(3)
    letters = " \n\t\x1c\x85　aabettehinTHÉß'sdl.,!?012½漢к\U0001f600́"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(500)] + ["a<|endoftext|> b"]
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    docs = rows(spark, texts)
    got = bpe.decode_tokens(bpe.encode_texts(docs, TOKENIZER), TOKENIZER).collect()
    for row in got:
        assert row.token_ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == (texts[row.doc_id] or "")
    assert len(got) == len(texts)
    assert bpe.encode_texts(docs.limit(0), TOKENIZER).count() == 0


def test_a_finished_task_leaves_no_remembered_words():
    with open(TOKENIZER, encoding="utf-8") as file:
        coder = bpe._load(file.read())
    ids = coder.encode("several words, some twice: words").tolist()
    assert coder.words and coder.after_blank and coder.neighbours
    bpe._forget()
    assert not (coder.words or coder.after_blank or coder.neighbours)
    assert coder.encode("several words, some twice: words").tolist() == ids


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(36525).select(pseudonyms.permute(F.col("id"), 487, 75, "date", "k").alias("p"))
    assert numbers.agg(F.count_distinct("p"), F.min("p"), F.max("p")).first()[:] == (36525, 0, 36524)


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data: a test card number, mailboxes of an example domain, fictional phones.
    texts = ODD + ["4111 1111 1111 1111 jane.doe@mail.example.com 1999-02-28", "4111111111111111 or 4111111111111112",
                   "+1 (212) 555-0199, 10.20.30.40, 300.1.1.1, 31/12/1999, 31/02/1999, version 2.0"]
    got = [r.text for r in pseudonyms.pseudonymize(rows(spark, texts, "replaced"), "secret").orderBy("doc_id").collect()]
    assert got[:len(ODD)] == ODD
    first, second, third = got[len(ODD):]
    assert first[:19].replace(" ", "") == second[:16] != "4111111111111111"
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(second[:16])]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    assert second.endswith(" or 4111111111111112") and "@mail.example.com" in first and "jane" not in first
    assert third.startswith("+1 (") and "555-0199" not in third and "10.20.30.40" not in third
    assert ", 300.1.1.1, " in third and third.endswith(", 31/02/1999, version 2.0")


def test_values_next_to_other_numbers_are_replaced_alike(spark):
    # Made-up personal data: test card numbers and fictional phones.
    card, spaced, phone = "4111111111111111", "4111 1111 1111 1111", "+1 (212) 555-0199"
    texts = [card, phone, "10.20.30.40", f"{card} 12/26", f"{spaced} 123", f"2024 {spaced} 12/26", f"{spaced} {card}",
             f"{phone} 10.20.30.40", f"{phone} {spaced}", "+49 30 123 4567", "+49 30 123 4567 10.20.30.40",
             "41111111 11111111", "4111111111111112 12/26", f"3782 822463 10005 1234 {phone}"]
    got = pseudonyms.pseudonymize(rows(spark, texts), "secret").orderBy("doc_id").collect()
    c, p, ip = (r.text for r in got[:3])
    s = " ".join(c[i:i + 4] for i in range(0, 16, 4))
    want = [f"{c} 12/26", f"{s} 123", f"2024 {s} 12/26", f"{s} {c}", f"{p} {ip}", f"{p} {s}"]
    assert card != c and phone != p and [r.text for r in got[3:9]] == want
    assert got[10].text == f"{got[9].text} {ip}" and got[11].text == f"{c[:8]} {c[8:]}" and got[12].text == texts[12]
    assert "3782 822463 10005" not in got[13].text and got[13].text.endswith(f" 1234 {p}")
    assert [r.replaced for r in got] == [1, 1, 1, 1, 1, 1, 2, 2, 2, 1, 2, 1, 0, 2]


def test_every_notation_of_a_value_gets_one_pseudonym(spark):
    # Made-up personal data: fictional phones, mailboxes of an example domain, sample account and card numbers.
    groups = [["+1 (212) 555-0199", "+12125550199", "+1.212.555.0199"], ["+49 30 123 4567", "+49301234567"],
              ["Jane.Doe@mail.example.com", "jane.doe@mail.example.com", "JANE.DOE@mail.example.com"], ["a@mail.example.com"],
              ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"], ["GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819"],
              ["BE68 5390 0754 7034", "BE68539007547034"], ["NO93 8601 1117 947"]]
    flat = [value for group in groups for value in group]
    iban, card = "BE68 5390 0754 7034", "4111 1111 1111 1111"
    texts = flat + [card, f"{iban} {card}", f"{iban} THE 2024", "BE69 5390 0754 7034", f"AB12 {card}", "doe@mail.example.com doe@example.org"]
    rows_got = pseudonyms.pseudonymize(rows(spark, texts), "secret").orderBy("doc_id").collect()
    got = {text: r.text for text, r in zip(texts, rows_got)}
    for group in groups:
        new = {"".join(c for c in got[v] if c.isalnum()).lower() for v in group}
        assert len(new) == 1 and all(got[v] != v for v in group)
        assert all([c.isalnum() or c for c in got[v]] == [c.isalnum() or c for c in v] for v in group)
    assert got["+12125550199"][:2] == "+1" and got["+49301234567"][:3] == "+49"
    for value in flat[-7:]:
        compact = got[value].replace(" ", "")
        assert compact[:2] == value[:2] and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    assert got[f"{iban} {card}"] == f"{got[iban]} {got[card]}" and got[f"{iban} THE 2024"] == f"{got[iban]} THE 2024"
    assert got["BE69 5390 0754 7034"] == "BE69 5390 0754 7034" and got[f"AB12 {card}"] == f"AB12 {got[card]}"
    assert [r.replaced for r in rows_got] == [1] * len(flat) + [1, 2, 1, 0, 1, 2]
    one, other = got["doe@mail.example.com doe@example.org"].split(" ")
    assert one.split("@")[0] != other.split("@")[0]


def test_mailbox_pseudonyms_are_one_to_one(spark):
    # Made-up mailboxes: every one of two letters and a digit.
    names = spark.range(6760).select(F.concat(F.char(97 + F.col("id") % 26), F.char(97 + F.floor(F.col("id") / 26) % 26), F.floor(F.col("id") / 676)).alias("name"))
    new = names.select(pseudonyms.permute_characters(F.col("name"), F.lit("example.com"), "mailbox", "k").alias("new"))
    assert new.where("new RLIKE '^[a-z]{2}[0-9]$'").distinct().count() == 6760


def test_winnowing_keeps_the_rightmost_smallest_gram(spark):
    texts = ["a b c d e f g h i j k", "a a a a a a a a a", "a b", "", None]
    docs = rows(spark, texts).withColumn("entries", winnowing.winnow(F.col("text"), 1, 3))
    grams = {}
    for word in spark.createDataFrame([(w,) for w in "abcdefghijk"], "w string").select("w", F.xxhash64("w")).collect():
        grams[word[0]] = word[1] >> 31
    for row in docs.where("doc_id < 2").collect():
        words = row.text.split()
        want = {max((i for i in range(s, s + 3)), key=lambda i: (-grams[words[i]], i)) for s in range(len(words) - 2)}
        assert {(1 << 31) - 1 - (e & ((1 << 31) - 1)) for e in row.entries} == want


def test_edit_takes_the_next_lower_document(spark):
    texts = ["abcdef", "ghi", None, "jklmnopqr"]
    got = {r.doc_id: r for r in winnowing.compare_with_edit(rows(spark, texts)).collect()}
    want = {0: "abcdjk", 1: "gha", 2: "", 3: "jklmno"}  # the text before is null, so nothing is added to 3
    digests = spark.createDataFrame(list(want.items()), "i long, t string").select("i", F.sha2("t", 256)).collect()
    assert {i: got[i].edited_sha256 for i in want} == dict(map(tuple, digests))


def test_mixed_language_spans(spark):
    # Made-up sentences, few enough to read.
    english, german = "the house and the river with this other thing ", "der hund und die katze sind nicht schön gewesen "
    labelled = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "en"), ("x", None)], "text string, lang string")
    got = language.label_languages(rows(spark, ODD + [english * 3 + german * 2, "12 !"], "score"), labelled, penalty=5.0).orderBy("doc_id").collect()
    assert [s.lang for s in got[-2].language_spans] == ["en", "de"]
    assert got[-2].language_spans[1].start == len(english * 3) and got[-2].lang_pred == "en"
    assert got[-1].lang_pred == got[0].lang_pred == "und" and len(got) == len(ODD) + 2


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.held_out_toxicity(docs, labels).join(labels, "doc_id").where("held_out")
    right = {tuple(r)[:2]: r[2] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] >= 0.8 * (right[1, 1] + right[1, 0])
    assert right.get((0, 1), 0) <= 0.01 * right[0, 0]
    odd = toxicity.score_toxicity(rows(spark, ODD, "toxicity"), toxicity.with_labels(docs, labels).limit(0))
    assert odd.where("toxicity BETWEEN 0 AND 0.5").count() == len(ODD)


def test_toxic_words_are_learned_from_all_labels_once_each(spark):
    # Made-up words: each of the toxic ones stands in ten documents and has seven stems.
    rng = random.Random(5)
    bad, good = (["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(40)] for _ in range(2))
    data = [(i, f"{bad[i % 40]} {rng.choice(good)}", 1) for i in range(400)] + [(400 + i, " ".join(rng.choices(good, k=3)), 0) for i in range(1200)]
    labelled = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    panel, _ = toxicity.train(labelled, most_rows=200, voters=40)
    assert all(len(panel.firing(word)) == 1 for word in bad)
