import random
import re
from collections import defaultdict

import numpy as np

from tradebook.llm.cuckoo import CuckooFilter
from tradebook.llm.line_dedup import LineIndex, cleaned_rows, remove_shared_lines

ENDS = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(ENDS))


def expected(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    stays = lambda doc_id, line: doc_id is None or gone.get(key(line), doc_id) == doc_id
    return {(i, t): "\n".join(x for x in (t or "").split("\n") if stays(i, x)) for i, t in rows}


def rows_with_shared_lines(n):
    rng = random.Random(n)
    lines = ["É" * 39, "É" * 40, "a" * 39, "\x1c" + "b" * 39, "Common " * 8, "common " * 8 + "\r", "", " ", "\t" + "x y " * 12]
    lines += [f"rare line number {i} with some more words in it" for i in range(40)]
    text = lambda: "\n".join(rng.choice(lines) for _ in range(rng.randrange(9)))
    return [(i, text()) for i in range(n)] + [(None, "common " * 8), (3, "common " * 8), (3, "common " * 8), (n, None)]


def test_lines_match_a_plain_count(spark, table):
    rows = rows_with_shared_lines(120)
    docs = table("documents", rows).selectExpr("*", "1 AS keys", "'a' AS possible", "2 AS h")
    want = expected(rows)
    got = cleaned_rows(LineIndex.empty(spark).add(docs), docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.row.text or ""
        left = want[r.row.doc_id, r.row.text]
        assert r.cleaned.text == left and r.cleaned.n_lines == text.count("\n") + 1
    clean = remove_shared_lines(spark, docs)
    assert clean.columns == docs.columns
    assert sorted(str((r.doc_id, r.text or "")) for r in clean.collect()) == sorted(str((i, want[i, t])) for i, t in rows)
    assert remove_shared_lines(spark, table("documents", [])).count() == 0


def test_deleted_documents_leave_no_trace(spark, table):
    rows = rows_with_shared_lines(60)
    docs, others = table("documents", rows), table("documents", [(i + 1000, t) for i, t in rows[:60]])
    index = LineIndex.empty(spark).add(docs)
    back = index.add(others).delete(others)
    drops = lambda x: {r.doc_id: sorted(r["keys"]) for r in x.lines_to_drop().collect()}
    assert drops(index) == drops(back) != {}
    used = lambda x: sum(np.count_nonzero(np.frombuffer(r.filter, np.uint32)) for r in x.filters.collect())
    assert used(index) == used(back) == index.shared_lines().count()


def test_cuckoo_filter_grows_and_shrinks():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 30_000, dtype=np.uint64)
    filter = CuckooFilter()
    for part in np.split(keys[:20_000], 10):
        filter.insert(part)
    filter = CuckooFilter(filter.to_bytes())
    assert filter.contains(keys[:20_000]).all() and filter.contains(keys[20_000:]).sum() < 3
    filter.delete(keys[:15_000])
    assert filter.contains(keys[15_000:20_000]).all() and filter.contains(keys[:15_000]).sum() < 3
    assert np.count_nonzero(filter.table) == 5_000
