"""Rule-based document quality, with repetition measured on a suffix array of each text's words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.llm.rows import read_table
from tradebook.llm.words import IN_WORD, WHITE_SPACE, windows, word_hashes

#: A document needs this many words.
MIN_WORDS = 50
#: Percent of the words that may lie in three-word windows occurring twice or more.
MAX_REPEAT_WORDS = 50
#: Shorter repeats are ordinary language.
REPEAT_WORDS = 8
#: Percent of the words that may lie in repeats. It is the limit for eight-word repeats of Rae et al., "Scaling
#: Language Models: Methods, Analysis & Insights from Training Gopher" (2021), who count characters.
MAX_REPEATED = 12
#: A repeated substring of this length is a duplicate passage, as in Lee et al., "Deduplicating Training
#: Data Makes Language Models Better" (2022), who count tokens.
DUPLICATE_WORDS = 50

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_words", "longest_repeat",
]


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each shares with the next one.

    After k doubling steps the ranks order all suffixes by their first 2^k words. Neighbours are
    then compared from the longest power of two down, which gives their common prefix.
    """
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    step = 1
    while step < n and ranks[-1].max() < n - 1:
        key = ranks[-1] * (n + 1)
        key[: n - step] += ranks[-1][step:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1])
        step *= 2
    suffixes = np.argsort(ranks[-1])
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = np.zeros(len(left), bool)
        same[inside] = ranks[k][a[inside]] == ranks[k][b[inside]]
        common += same * (1 << k)
    return suffixes, common


def repeats(words: np.ndarray, least: int = REPEAT_WORDS) -> tuple[int, int]:
    """Words in substrings of ``least`` words or more that occur twice or more, and the longest repeat.

    A suffix that shares at least ``least`` words with a neighbour in the suffix array begins such a
    substring. All its occurrences count, the first one too.
    """
    if len(words) < 2:
        return 0, 0
    suffixes, common = suffix_array(words)
    shared = np.concatenate([[False], common >= least, [False]])
    return covered(suffixes[shared[1:] | shared[:-1]], least, len(words)), int(common.max())


def covered(starts: np.ndarray, length: int, n: int) -> int:
    """How many of ``n`` positions lie in the union of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_measures(text: bytes) -> tuple[int, ...]:
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(text, lower=False)
    n = len(words)
    # A character begins at every byte but the continuation bytes 128 to 191.
    word_chars = int((IN_WORD[data] & ((data & 0xC0) != 0x80)).sum())
    seen, again = set(), 0
    for line in text.split(b"\n"):
        if line.strip(WHITE_SPACE):
            again += line in seen
            seen.add(line)
    _, which, count = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    repeated = covered(np.flatnonzero(count[which] > 1), 3, n) if len(which) else 0
    return n, word_chars, int(SYMBOLS[data].sum()), again, repeated, *repeats(words)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measure_text(texts: pa.Array) -> pa.Array:
    rows = [text_measures(text.as_py() or b"") for text in texts]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], MEASURES)


def measures_of(text: F.Column) -> F.Column:
    """Word, symbol and repetition counts of a whole text; a null or empty text has zero of everything."""
    return measure_text(text.cast("binary"))


def base_failed(measures: F.Column) -> F.Column:
    """Too few words, or too many of them in three-word windows that occur twice or more."""
    n_words = measures["n_words"]
    return (n_words < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEAT_WORDS * n_words)


def repetitive(measures: F.Column) -> F.Column:
    """Repeats cover too much of the text, or one of them is a duplicate passage."""
    covers_much = 100 * measures["repeated_words"] > MAX_REPEATED * measures["n_words"]
    return covers_much | (measures["longest_repeat"] >= DUPLICATE_WORDS)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, all measures, ``base_failed`` and the verdict ``kept``.

    Repeated rows are judged one by one, columns other than ``doc_id`` and ``text`` are ignored.
    """
    measures = F.col("measures")
    return docs.select("doc_id", measures_of(F.col("text")).alias("measures")).select(
        "doc_id",
        "measures.*",
        base_failed(measures).alias("base_failed"),
        (~base_failed(measures) & ~repetitive(measures)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    measures = measures_of(F.col("text"))
    return docs.filter(~base_failed(measures) & ~repetitive(measures))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
