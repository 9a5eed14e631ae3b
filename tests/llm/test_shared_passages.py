import hashlib
from collections import Counter

import numpy as np
import pytest

from tradebook.llm.shared_passages import remove_shared_passages


def plain_removal(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        covered = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i + 1 : i + length + 1] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~covered[1:-1]])
        spans = int((covered[1:] & ~covered[:-1]).sum())
        yield len(text), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest(), kept


def random_texts(random, n):
    """Random letters made up for the test, with passages of other texts, changed here and there."""
    texts = []
    for k in range(n):
        text = bytes(random.integers(97, 123, random.integers(0, 1500)).astype(np.uint8))
        for _ in range(random.integers(0, 4) if texts else 0):
            other = texts[random.integers(len(texts))]
            start = random.integers(len(other) + 1)
            at = random.integers(len(text) + 1)
            text = text[:at] + other[start : start + random.integers(150, 700)] + text[at:]
        texts.append(text)
    return texts


@pytest.mark.parametrize("most_alike", [100_000, 2])
def test_removal_equals_a_plain_search(spark, most_alike):
    random = np.random.default_rng(17)
    texts = random_texts(random, 120)
    common = texts[0][:230] + texts[1][:90]
    texts += [bytes([97 + k % 26]) * (k % 7) + common + bytes([98 + k % 24]) * (k * 9) for k in range(40)]
    texts += [b"", b"x" * 199, b"y" * 200, b"z" * 900, b"ab" * 300, b"ab" * 300 + b"\0" * 250, "né".encode() * 120]
    texts += [texts[5], b"\0" * 250 + b"end", texts[6] + b"\0"]
    rows = [(None if k == 3 else k, t.decode(), k) for k, t in enumerate(texts)] + [(9999, None, 0), (8, texts[8].decode(), 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, entry bigint")
    found = remove_shared_passages(spark, docs, most_alike=most_alike).collect()
    expected = zip((r[0] for r in rows), plain_removal([(r[1] or "").encode() for r in rows], 200))
    key = lambda row: (row[0] is None, row[0], row[1:])
    assert sorted(((r[0], *r[1:5], bytes(r[5])) for r in found), key=key) == sorted(((i, *e) for i, e in expected), key=key)


def test_blocks_of_long_texts(spark):
    random = np.random.default_rng(4)
    text = bytes(random.integers(97, 123, 1_400_000).astype(np.uint8)).decode()
    docs = spark.createDataFrame([(1, text), (2, text[700_000:1_300_000]), (3, "new" + text[-500:])], "doc_id bigint, text string")
    found = {r.doc_id: r[1:4] for r in remove_shared_passages(spark, docs).collect()}
    assert found == {1: (1_400_000, 600_500, 2), 2: (600_000, 600_000, 1), 3: (503, 500, 1)}


def test_no_documents(spark):
    assert remove_shared_passages(spark, spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    with pytest.raises(ValueError):
        remove_shared_passages(spark, spark.createDataFrame([], "doc_id bigint, text string"), 50)
