"""Finding benchmark passages in documents, also where some of their words were replaced.

Spaced seeds hash some words of a window and ignore the others. The seeds of documents and benchmark
items are joined. One that both have aligns the two, and the words around it decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm.membership import key_filter, mark_possible, maybe_in
from tradebook.llm.rows import map_rows, read_table
from tradebook.llm.words import IN_PLAIN_WORD, mixed, word_hashes
from tradebook.session import materialize

#: 1: the word counts, 0: any word may stand there. Wherever a fifth of 8 to 13 words are replaced,
#: one of the masks still fits.
MASKS = ("1011011", "11100011", "10011101")
#: An item needs this many words to be a passage at all, and this many for some to be replaced.
MIN_WORDS, MIN_SIMILAR_WORDS = 5, 8
#: Words in a row of which ``SIMILARITY`` percent must agree in place; shorter items are compared whole.
PASSAGE_WORDS = 13
SIMILARITY = 80
#: Seeds of a text that leave a task in one row.
SEEDS_PER_ROW = 100_000

_FACTORS = np.random.default_rng(10).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SEEDS = pa.schema({"text_hash": pa.int64(), "seeds": pa.list_(pa.int64()), "places": pa.list_(pa.int64())}.items())
WORDS = pa.schema({"item": pa.int64(), "n_item_words": pa.int64(), "words": pa.binary()}.items())
PARTS = pa.schema([*((name, pa.int64()) for name in ("text_hash", "item", "start", "n_before")), ("part", pa.binary())])
LEAKS = pa.schema({name: pa.int64() for name in ("text_hash", "item", "first_word", "n_words", "n_equal")}.items())


def plain_words(text: bytes | None) -> np.ndarray:
    """Word hashes that don't depend on case and punctuation."""
    return word_hashes(text or b"", in_word=IN_PLAIN_WORD)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the window at every position, from the words that ``mask`` selects."""
    n = len(words) - len(mask) + 1
    total = np.full(max(n, 0), int(mask, 2) + (len(mask) << 10), np.uint64)
    for k, used in enumerate(mask):
        if used == "1" and n > 0:
            total += words[k : k + n] * _FACTORS[k]
    return mixed(total).view(np.int64)


def masks_for(n_words: int) -> tuple[str, ...]:
    """The masks for an item of that length; one too short for replaced words is a single seed of all its words."""
    if n_words < MIN_WORDS:
        return ()
    return MASKS if n_words >= MIN_SIMILAR_WORDS else ("1" * n_words,)


def item_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
    for item, text in rows:
        words = plain_words(text)
        for mask in masks_for(len(words)):
            own = seeds(words, mask)
            yield item, own, np.arange(len(own))


def possible_seeds(rows: Iterator[tuple], wanted: np.ndarray, masks: list[str]) -> Iterator[tuple]:
    """The seeds of documents that the filter ``wanted`` lets through."""
    for text_hash, text in rows:
        words = plain_words(text)
        for mask in masks:
            own = seeds(words, mask)
            places = np.flatnonzero(maybe_in(wanted, own))
            for at in range(0, len(places), SEEDS_PER_ROW):
                some = places[at : at + SEEDS_PER_ROW]
                yield text_hash, own[some], some


def aligned_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For every alignment the document's words that lie beside the item's, and how many of these lie before the text."""
    for text_hash, text, alignments in rows:
        words = plain_words(text)
        for found in alignments:
            start, end = found["start"], found["start"] + found["n_item_words"]
            yield text_hash, found["item"], start, max(0, -start), words[max(0, start) : end].tobytes()


def leaks_of(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Where the part that agrees with the item begins, its length, and how many words are equal."""
    for text_hash, item, start, before, part, text in rows:
        own, there = np.frombuffer(text, np.uint64), np.frombuffer(part, np.uint64)
        last = before + len(there)
        equal = np.zeros(len(own), bool)
        equal[before:last] = own[before:last] == there
        size = min(PASSAGE_WORDS, len(own))
        total = np.concatenate([[0], np.cumsum(equal)])
        least = SIMILARITY if size >= MIN_SIMILAR_WORDS else 100
        good = np.flatnonzero(100 * (total[size:] - total[:-size]) >= least * size)
        if len(good):
            begin, end = max(good[0], before), min(good[-1] + size, last)
            yield text_hash, item, start + int(begin), int(end - begin), int(total[end] - total[begin])


def item_words(rows: Iterator[tuple]) -> Iterator[tuple]:
    for item, text in rows:
        words = plain_words(text)
        yield item, len(words), words.tobytes()


def hashed_texts(table: DataFrame) -> DataFrame:
    return table.filter("text IS NOT NULL").select(F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))


def exploded(found: DataFrame) -> DataFrame:
    return found.select("text_hash", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), F.col("places").alias("place"))))


def leaking_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each text of ``docs`` and benchmark text in it: the hashes of both and the longest part that agrees.

    Only a filter of fixed size travels to all tasks; seeds, alignments and item texts are joined.
    """
    spark = docs.sparkSession
    items = hashed_texts(benchmark).dropDuplicates(["text_hash"])
    wanted = materialize(spark, exploded(map_rows(items, item_seeds, SEEDS)), "benchmark_seeds")
    words = materialize(spark, map_rows(items, item_words, WORDS), "benchmark_words")
    # At most one length for each kind of mask, whatever the number of items.
    lengths = words.select(F.least("n_item_words", F.lit(MIN_SIMILAR_WORDS))).distinct().collect()
    masks = sorted({mask for (n,) in lengths for mask in masks_for(n)})
    texts = hashed_texts(docs)
    search = partial(possible_seeds, wanted=key_filter("seed", wanted), masks=masks)
    found = exploded(map_rows(texts, search, SEEDS))
    alignments = (
        found.join(wanted.select("seed", F.col("text_hash").alias("item"), F.col("place").alias("item_place")), "seed")
        .select("text_hash", "item", (F.col("place") - F.col("item_place")).alias("start"))
        .distinct()
        .join(words.select("item", "n_item_words"), "item")
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("item", "start", "n_item_words")).alias("alignments"))
    )
    alignments = materialize(spark, alignments, "alignments")
    hit = mark_possible(texts, "text_hash", alignments).filter("possible").select("text_hash", "text")
    parts = map_rows(hit.join(alignments, "text_hash").dropDuplicates(["text_hash"]), aligned_parts, PARTS)
    leaks = map_rows(parts.join(words.select("item", "words"), "item").select(*PARTS.names, "words"), leaks_of, LEAKS)
    longest = F.max(F.struct("n_words", "n_equal", (-F.col("first_word")).alias("before"))).alias("leak")
    return (
        leaks.groupBy("text_hash", "item")
        .agg(longest)
        .select("text_hash", "item", (-F.col("leak.before")).alias("first_word"), "leak.n_words", "leak.n_equal")
    )


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and the benchmark item it holds, with the place in words.

    Items without text or with fewer than ``MIN_WORDS`` words are never found; a null or empty text
    holds none; repeated documents and items are all reported.
    """
    leaks = materialize(docs.sparkSession, leaking_texts(docs, benchmark), "leaks")
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    items = benchmark.select(F.col("item_id").cast("bigint"), F.xxhash64("text").alias("item"))
    return ids.join(leaks, "text_hash").join(items, "item").select("doc_id", "item_id", "first_word", "n_words", "n_equal")


def keep_clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    leaks = materialize(docs.sparkSession, leaking_texts(docs, benchmark).select("text_hash").distinct(), "leaks")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    return rows.join(leaks, "text_hash", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return leaked_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
