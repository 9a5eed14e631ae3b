import random
import re
from collections import Counter

import numpy as np

from tradebook.llm.quality_rules import judge_documents, keep_good_documents, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    """The counts by their definitions, word by word."""
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if count[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_their_definitions(table):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "one", "a a a a", "a b\x1cc d", "é ü ß 漢字 #|<", "x\nx\r\nx\n\nx", "w" * 9000 + " w"]
    texts += [
        "".join(rng.choice(["ab", "c", "é", "$", " ", " ", "\n", "\x0b"]) for _ in range(rng.randrange(900)))
        for _ in range(60)
    ]
    rows = judge_documents(table("documents", list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)


def test_repeats_match_a_comparison_of_all_pairs():
    rng = np.random.default_rng(1)
    for n, letters in [(0, 1), (1, 1), (2, 1), (9, 1), (40, 2), (64, 3), (90, 30)]:
        words = rng.integers(0, letters, n)
        longest, again = 0, set()
        for i in range(n):
            for j in range(i):
                k = 0
                while i + k < n and words[i + k] == words[j + k]:
                    k += 1
                longest = max(longest, k)
                again |= {*range(i, i + k), *range(j, j + k)} if k >= 3 else set()
        assert repeats(words, 3) == (len(again), longest)


def test_long_repeats_are_rejected_and_ordinary_text_stays(table):
    rng = random.Random(5)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    line, passage, chapter = fresh(10), fresh(50), fresh(450)
    rows = [
        (1, fresh(200)),
        (2, f"{fresh(61)} {' '.join([line] * 6)}"),  # 60 of 121 words are in repeats
        (3, f"{line} {fresh(200)} {line}"),
        (4, "too short"),
        (None, fresh(60)),
        (1, fresh(200)),
        (5, f"{line} {fresh(100)} {line}"),  # only the share is too large, 20 of 120 words
        (6, f"{passage} {fresh(900)} {passage}"),  # only the passage is too long, 100 of 1,000 words
        (7, f"{chapter} {fresh(1000)} {chapter}"),
    ]
    docs = table("documents", rows).selectExpr("*", "'x' AS measures", "1 AS n_words")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "3", "None"]


def test_empty_table(table):
    assert judge_documents(table("documents", [])).count() == 0
