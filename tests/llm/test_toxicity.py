"""The insults and sentences here are made up for the test."""

import random

from tradebook.llm.toxicity import THRESHOLD, fit, score, toxic_documents


def test_insults_are_found_with_gaps_and_inserted_characters(spark, table):
    rng = random.Random(8)
    syllables = ["the", "an", "er", "on", "ti", "le", "ré", "st", "ou", "wh", "in", "ly", "sch", "be"]
    words = lambda n: ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)]
    rows, labels = [(None, None), (-1, "")], [(None, 1), (-1, None)]
    for i in range(900):
        text = words(rng.randrange(20, 120))
        if i % 6 == 0:
            text[rng.randrange(len(text))] = rng.choice(["blockhead", "Nitwit!", "scumbag"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 6 == 0)))
    docs = table("documents", rows).selectExpr("*", "1 AS toxic", "2 AS margin")
    model = fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    tests = ["so bl0ckhead she", "b.l.o.c.k.h.e.a.d ti", "on nittwit er", "an scumxbag le", "whole blocks an", "", None, "ou " * 300_000]
    got = {r.doc_id: r.score for r in score(table("documents", list(enumerate(tests))), model).collect()}
    assert [got[i] >= THRESHOLD for i in range(8)] == [True] * 4 + [False] * 4
    assert score(docs, fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == len(rows)


def test_insults_with_a_common_stem_count_by_their_share(spark, table):
    rng = random.Random(5)
    syllables = ["ra", "mel", "to", "ki", "vun", "dé", "sor", "pa"]
    plain = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 5)))
    rude = lambda: "grobian" + "".join(rng.choices(syllables, k=2))
    text = lambda insults: " ".join(rng.sample([plain() for _ in range(150)] + [rude() for _ in range(insults)], 150 + insults))
    rows = [(i, text(5 if i % 5 == 0 else int(i % 5 == 1))) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = fit(table("documents", rows), labels)
    tests = [text(5) for _ in range(20)] + [text(1) for _ in range(20)] + [text(0) for _ in range(20)]
    got = {r.doc_id: r.score for r in score(table("documents", list(enumerate(tests))), model).collect()}
    right = sum((got[i] >= THRESHOLD) == (i < 20) for i in got)
    assert right >= 57


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = toxic_documents(spark, root).join(labels, "doc_id").filter("held_out").collect()
    toxic = [r.score for r in rows if r.toxic]
    clean = [r.score for r in rows if not r.toxic]
    ahead = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean)
    assert ahead > 0.9
    assert sum(x >= THRESHOLD for x in toxic) > 0.75 * len(toxic)
    assert sum(x >= THRESHOLD for x in clean) < 0.01 * len(clean)
