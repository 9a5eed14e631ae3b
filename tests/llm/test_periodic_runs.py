import hashlib

import numpy as np
import pytest

from tradebook.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least_words, least_periods):
    """Every period at every place, and only the smallest period of a stretch."""
    n, found = len(words), {}
    for period in range(1, n // least_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_periods * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("least_words", [3, 9, 24])
def test_runs_equal_a_plain_search(least_words):
    random = np.random.default_rng(5)
    for trial in range(300):
        words = random.integers(1, random.integers(2, 5), random.integers(0, 90)).astype(np.uint64)
        if trial % 2 and len(words):  # a periodic tail, as in the middle of a longer text
            at, period = random.integers(len(words)), random.integers(1, 9)
            tail = np.arange(len(words) - at) % period
            words = np.append(words[(at + tail) % len(words)], words[:7])
        assert [tuple(r) for r in find_runs(words, least_words, 3).tolist()] == plain_runs(words, least_words, 3)


def test_documents(spark):
    """Sentences made up for the test: a loop, nested loops, no words, an early end."""
    loop = "so it goes on and on " * 5
    nested = ("a b " * 12 + "c ") * 3
    rows = [
        (1, "Then " + loop + "until now", "x"),
        (2, nested, "x"),
        (3, None, "x"),
        (4, "", None),
        (5, "every word here differs from all of the others", "x"),
        (None, "Then " + loop + "until now", "x"),
        (1, "Then " + loop + "until now", "x"),
        (6, "word\t" * 200_000, "x"),
        (7, "it\x1cis one " * 24, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string")
    found = {}
    for row in periodic_runs(docs).collect():
        found.setdefault(row.doc_id, []).append(row)
    first = found[1][0]
    assert found[1][0] == found[1][1]
    assert first[1:6] == (1, 1, 30, 6, 5000)
    assert first.collapsed == "Then so it goes on and on until now"
    assert first.runs_sha256 == hashlib.sha256(b"1,30,6\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(first.collapsed.encode()).hexdigest()
    assert found[None][0][1:] == first[1:]
    assert found[2][0].n_runs == 4 and found[2][0][2:5] == (0, 24, 2)
    assert found[2][0].collapsed == "a b c"
    for doc_id in (3, 4):
        assert found[doc_id][0][1:6] == (0, None, None, None, None) and found[doc_id][0].collapsed == ""
    assert found[5][0].n_runs == 0 and found[5][0].collapsed == rows[4][1]
    assert found[6][0][1:5] == (1, 0, 200_000, 1) and found[6][0].collapsed == "word"
    assert found[7][0][1:5] == (1, 0, 24, 1)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert periodic_runs(empty).count() == 0
