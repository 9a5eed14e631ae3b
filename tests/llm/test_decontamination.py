import random
import re

import tradebook.llm.membership as membership
from tradebook.llm.decontamination import keep_clean_documents, leaked_passages


def plain(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def holds(text, item):
    """Compares every alignment word by word."""
    doc, own = plain(text), plain(item)
    size = min(13, len(own))
    if len(own) < 5:
        return False
    for start in range(-len(own), len(doc)):
        equal = [0 <= start + k < len(doc) and doc[start + k] == w for k, w in enumerate(own)]
        if any(100 * sum(equal[k : k + size]) >= (80 if size >= 8 else 100) * size for k in range(len(own) - size + 1)):
            return True
    return False


def test_leaks_match_a_comparison_of_all_alignments(table, monkeypatch):
    rng = random.Random(3)
    fresh = lambda n: [f"W{rng.randrange(3000)}" for _ in range(n)]
    items = [fresh(n) for n in (4, 5, 6, 8, 12, 15, 30, 55, 20, 20)]
    rows = [(None, None), (1, ""), (2, "short")]
    for i in range(3, 240):
        item = rng.choice(items)
        begin = rng.choice([0, 0, rng.randrange(len(item))])
        passage = item[begin : begin + rng.choice([60, 60, rng.randrange(1, 30)])]
        passage = [w if rng.random() > 0.08 else "other" for w in passage]
        words = fresh(rng.randrange(80)) + passage + fresh(rng.randrange(80))
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(words).lower() + "."))
    benchmark = [(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (None, " ".join(fresh(20)))]
    want = {(d, i) for d, t in rows for i, x in benchmark if holds(t, x)}
    docs = table("documents", rows).selectExpr("*", "1 AS item_id", "2 AS leak")
    got = leaked_passages(docs, table("benchmark", benchmark)).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert len(got) == len(found) and found == want and len(want) > 100
    kept = keep_clean_documents(docs, table("benchmark", benchmark))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in rows} - {d for d, _ in found}
    monkeypatch.setattr(membership, "SLOTS", 1)  # the filter lets nearly everything through
    assert {(r.doc_id, r.item_id) for r in leaked_passages(docs, table("benchmark", benchmark)).collect()} == found


def test_repeated_rows_and_words_and_long_texts(table):
    zeros, passage = "0 " * 200, " ".join(f"p{i}" for i in range(30))
    long = " ".join(f"w{i}" for i in range(300_000))
    docs = table("documents", [(1, "0 " * 20_000), (2, f"{long} {passage}"), (2, f"{long} {passage}"), (3, passage), (4, long)])
    benchmark = table("benchmark", [(1, zeros), (2, passage), (2, passage)])
    got = sorted(tuple(r) for r in leaked_passages(docs, benchmark).collect())
    assert got == [(1, 1, 0, 200, 200), *[(2, 2, 300_000, 30, 30)] * 4, *[(3, 2, 0, 30, 30)] * 2]
    assert [r.doc_id for r in keep_clean_documents(docs, benchmark).collect()] == [4]


def test_empty_tables(table):
    some = table("documents", [(1, "one two three four five six")])
    assert leaked_passages(some, table("benchmark", [])).count() == 0
    assert keep_clean_documents(some, table("benchmark", [])).count() == 1
    assert leaked_passages(table("documents", []), table("benchmark", [(1, "one two three four five six")])).count() == 0
