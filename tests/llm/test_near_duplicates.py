import random
import re

import pytest

from corpus_pipeline import one_of_each
from tradebook.llm.components import linked_groups
from tradebook.llm.near_duplicates import keep_one_of_each, label_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets, similarity):
    """Least key reachable, from a comparison of all pairs."""
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("similarity", [80, 85])
def test_groups_match_a_comparison_of_all_pairs(spark, table, similarity):
    rng = random.Random(7)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = [None, "", " \n", "one two", "ONE\x0btwo", "é Ü", "É Ü", "a a a a a a a a", "w " * 20_000]
    base = fresh(150)
    texts += [edited(rng, base, rng.randrange(9)) for _ in range(620)]  # more than one block
    for _ in range(40):
        words = fresh(rng.randrange(3, 200))
        texts += [edited(rng, words, rng.randrange(4)) for _ in range(rng.randrange(1, 4))]
    order = rng.sample(range(len(texts)), len(texts))
    rows = [(i, texts[k]) for i, k in enumerate(order)]
    want = components({i: shingles(t) for i, t in rows}, similarity)
    got = label_documents(spark, table("documents", rows).selectExpr("*", "1 AS node", "2 AS root"), similarity).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(dict(rows)[r.doc_id])) for r in got)


def test_one_row_of_each_group_stays(spark, table):
    text = " ".join(f"word{i}" for i in range(90))
    rows = [(5, text), (4, text + " end"), (4, text + " end"), (None, text), (None, "no id"), (None, "no id"), (7, None), (8, "")]
    docs = table("documents", rows).selectExpr("*", "1 AS kept", "2 AS text_hash")
    kept = keep_one_of_each(spark, docs, 85)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect() if r.text) == [("4", text + " end"), ("None", "no id")]
    assert kept.count() == 4
    assert keep_one_of_each(spark, table("documents", []), 85).count() == 0


def test_corpus_keeps_one_of_a_pair_at_exactly_80_percent(spark, table):
    rows = []
    for i in range(0, 400, 2):
        words = [f"w{i}x{k}" for k in range(104)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:84]))]  # 100 shingles, 80 of them in both
    docs = table("documents", rows)
    assert sorted(r.doc_id for r in one_of_each(spark, docs, "").collect()) == list(range(0, 400, 2))
    assert keep_one_of_each(spark, docs, 81).count() == 400
    with pytest.raises(ValueError):
        label_documents(spark, docs, 79)


def test_long_chains_are_one_component(spark):
    nodes = random.Random(3).sample(range(10**9), 400)
    links = [(nodes[i], nodes[i + 1]) for i in range(299)] + [(nodes[i], nodes[i + 1]) for i in range(300, 399)]
    roots = {r.node: r.root for r in linked_groups(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {n: min(nodes[:300]) if i < 300 else min(nodes[300:]) for i, n in enumerate(nodes)}
