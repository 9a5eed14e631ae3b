import random
import re
from collections import Counter, defaultdict

from tradebook.llm.mixing import mix_documents, planned_copies


def shared_out(sizes, weights):
    """Targets by sharing the excess again and again until no source is above its limit."""
    target, open_sources, left = {}, set(sizes), sum(sizes.values())
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if weights[s] * left / total > 3 * sizes[s]}
        if not over:
            return target | {s: weights[s] * left / total for s in open_sources}
        target |= {s: 3 * sizes[s] for s in over}
        open_sources -= over
        left = sum(sizes.values()) - sum(target.values())
    return target


def documents(n, seed):
    rng = random.Random(seed)
    names = ["a", "b", "B", "é", "\U0001f600", "￮", None, "big", "none"]
    rows = []
    for i in range(n):
        source = rng.choice(names + ["big"] * 5)
        text = "" if source == "none" else "w\x0b " * rng.randrange(200)
        rows.append((i, text, None, source))
    return rows + [(None, None, None, "a"), (3, "x y", None, "b"), (3, "x y", None, "b")]


def test_targets_and_copies(spark, table):
    rows = documents(3000, 2)
    got = planned_copies(spark, table("documents", rows)).collect()
    assert len(got) == len(rows)
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += words(text)
    names = sorted((s for s in sizes if s is not None)) + [None]
    targets = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    source_of = {i: s for i, _, _, s in rows}
    taken = defaultdict(int)
    for r in got:
        source = "a" if r.doc_id is None else source_of[r.doc_id]
        if r.doc_id != 3:
            assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6
            taken[source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 600, (source, taken[source], target)
    again = planned_copies(spark, table("documents", rows)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixed_rows_are_the_planned_copies(spark, table):
    docs = table("documents", documents(300, 3)).selectExpr("*", "doc_id AS copies", "1 AS draw", "2 AS border")
    plan = Counter()
    for r in planned_copies(spark, docs).collect():
        plan[r.doc_id] += r.copies
    mixed = mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +plan


def test_empty_table(spark, table):
    assert planned_copies(spark, table("documents", [])).count() == 0
    assert mix_documents(spark, table("documents", [])).count() == 0
