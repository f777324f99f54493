"""Every stage of the corpus pipeline on a small made-up corpus with one case per rule."""

from __future__ import annotations

import random

import corpus_pipeline

RNG = random.Random(12)


def prose(n):
    return " ".join("".join(RNG.choices("abcdefgh", k=6)) for _ in range(n))


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, scratch):
    notice, item = "All rights reserved by the owner.", prose(40)
    plain = {i: prose(60) for i in range(60)}
    toxic = {100 + i: f"{prose(30)} vileword nastyword {prose(30)}" for i in range(60)}
    framed = {200 + i: f"{prose(40)}\n{notice}\n{prose(40)}" for i in range(8)}
    copied = prose(120)
    copies = {300: copied, 301: copied, 302: copied.replace(copied.split()[60], "changed")}
    leaked = {400: f"{prose(30)} {item} {prose(30)}"}
    odd = {500: None, 501: "", 502: " \n", 503: prose(9000)}
    texts = plain | toxic | framed | copies | leaked | odd
    rows = [(i, t, "en", f"site{i % 8}", len(t or ""), "mine") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, toxicity string")
    spark.createDataFrame([(i, int(i in toxic)) for i in (*plain, *toxic)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = set(texts)
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], (set(toxic), set(), {301, 302}, {400})):
        docs = stage(spark, docs, scratch)
        left -= gone
        found = {r.doc_id: r for r in docs.collect()}
        assert set(found) == left and docs.columns == [f for f in docs.columns if f != "lines_removed"], name
        assert len(docs.columns) == 6 and {r.toxicity for r in found.values()} == {"mine"}
        for i, row in found.items():
            cut = name != "toxicity" and i in framed
            want = texts[i].replace(f"{notice}\n", "") if cut else texts[i]
            assert (row.text, row.n_chars) == (want, len(want or "")), (name, i)
    assert corpus_pipeline.drop_boilerplate_lines(spark, docs.drop("n_chars"), scratch).count() == len(left)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), scratch).count() == 0
