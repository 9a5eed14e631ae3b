"""Removing every passage of a corpus that occurs elsewhere in it, by prefix-free parsing.

Texts are cut into phrases where a rolling hash is least among its surroundings, so equal passages are
cut alike. A dictionary entry is a phrase with the bytes that a passage starting in it may still need;
the parse says where each entry occurs. Together they hold the order of all places of the corpus: by
the bytes up to the next cut, which are a suffix of a phrase, and then by the text from there on,
which is a suffix of the parse. Equal passages are neighbours in that order. Entries that occur twice
are settled without it, those that share nothing after their cut too, so only the others are sorted,
in pieces that begin alike after the cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm.membership import mark_possible
from tradebook.llm.rows import map_rows, read_table
from tradebook.llm.words import mixed
from tradebook.session import materialize

#: Bytes of a passage that must occur elsewhere.
PASSAGE_BYTES = 200
#: Bytes under one rolling hash that places a cut, and under one that identifies text.
CUT_BYTES, GRAM_BYTES = 16, 64
#: Places that are parsed together, and entries that are sorted together.
BLOCK_PLACES, BLOCK_ENTRIES = 1 << 20, 20_000
#: Entries that begin alike after their cut and are sorted in one task; more are counted place by place.
MOST_ALIKE = 100_000

_random = np.random.default_rng(1_813)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEPS = _random.integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

PARSE = pa.schema(
    [("doc_id", pa.int64()), ("text_hash", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("following", "entry", "first", "last", "cut")]
)
REPEATED = pa.schema(
    [("following", pa.int64()), ("entry", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]
)
PLACES = pa.schema(
    [("following", pa.int64()), ("entry", pa.int64()), ("place", pa.list_(pa.int64())), ("passage", pa.list_(pa.int64()))]
)
KEPT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("n_spans", pa.int64()),
        ("kept_sha256", pa.string()),
        ("kept", pa.binary()),
    ]
)


def reach(length: int) -> int:
    """Places among which one is cut. What follows a cut still has ``GRAM_BYTES`` in each of their passages."""
    return length * 3 // 5


def rolling_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``CUT_BYTES`` and of the ``GRAM_BYTES`` from every place on."""
    size, hashes, cuts = 1, _CODES[text], None
    for step in _STEPS[:6]:
        hashes = hashes[:-size] * step + hashes[size:]
        size *= 2
        if size == CUT_BYTES:
            cuts = hashes = mixed(hashes)
    return cuts, hashes


def span_hashes(grams: np.ndarray, start: np.ndarray, end: np.ndarray, longest: int) -> np.ndarray:
    """The hash of the bytes from each start to its end, at least ``GRAM_BYTES`` and at most ``longest``."""
    total = (end - start).astype(np.uint64)
    for at in range(0, longest, GRAM_BYTES):
        total = mixed(total * _STEPS[6] + grams[np.minimum(start + at, end - GRAM_BYTES)])
    return total


def cut_text(text: bytes, length: int) -> Iterator[list[np.ndarray]]:
    """Per block: the hash of what follows each phrase's cut, that of its dictionary entry, and where its
    first and last place and its cut are. Every place with ``length`` bytes from there on is in one phrase."""
    data, among = np.frombuffer(text, np.uint8), reach(length)
    for at in range(0, len(data) - length + 1, BLOCK_PLACES):
        block = data[at : at + BLOCK_PLACES + length - 1]
        cuts, grams = rolling_hashes(block)
        # The place in the lower half makes the first of equal hashes the least.
        least = cuts >> np.uint64(32) << np.uint64(32) | np.arange(len(cuts), dtype=np.uint64)
        size = 1
        while 2 * size <= among:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = among - size
        least = np.minimum(least[: len(least) - rest], least[rest:])[: len(block) - length + 1]
        cut = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], cut[1:] != cut[:-1]]))
        last = np.append(first[1:], len(cut)) - 1
        cut = cut[first]
        following = span_hashes(grams, cut, cut + length - among + 1, length - among + 1)
        entry = span_hashes(grams, first, last + length, length + among) + (cut - first).astype(np.uint64) * _STEPS[7]
        yield [following.view(np.int64), entry.view(np.int64), first + at, last + at, cut + at]


def parsed(rows: Iterator[tuple], length: int) -> Iterator[tuple]:
    for doc_id, text_hash, text in rows:
        for phrases in cut_text(text or b"", length):
            yield doc_id, text_hash, *phrases


def alike_before(strings: list[bytes], group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings in each group, and how many bytes each has in common with the one before."""
    order = np.array(sorted(range(len(strings)), key=lambda i: (group[i], strings[i])))
    padded = b"".join(strings[i].ljust(size, b"\0") for i in order)
    matrix = np.frombuffer(padded, np.uint8).reshape(-1, size)
    differs = matrix[1:] != matrix[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), size)
    common[group[order[1:]] != group[order[:-1]]] = -1
    return order, np.append(-1, common)


def places_in_order(group: np.ndarray, entries: list[tuple], length: int) -> np.ndarray:
    """Which places of the entries (count, cut, text) begin a passage that occurs twice: entry by place."""
    n, among = len(entries), reach(length)
    count, cut = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
    n_places = np.array([len(e[2]) for e in entries]) - length + 1
    phrases, before = alike_before([e[2][: e[1]][::-1] for e in entries], group, among)
    parse, after = alike_before([e[2][e[1] : e[1] + length] for e in entries], group, length)
    repeated = np.zeros((n, among), bool)
    left, right = np.empty(n, np.int64), np.empty(n, np.int64)
    for distance in range(among):  # from a place to its cut
        these = np.flatnonzero((distance <= cut) & (cut - distance < n_places))
        if len(these):
            # Places with the same rest of a phrase, and among them those with the same text after it.
            left[phrases] = np.cumsum(before < distance)
            right[parse] = np.cumsum(after < length - distance)
            _, passage = np.unique(left[these] * (n + 1) + right[these], return_inverse=True)
            repeated[these, cut[these] - distance] = (np.bincount(passage, count[these]) > 1)[passage]
    return repeated


def repeated_places(rows: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Bytes of each entry that its repeated passages cover. Rows are sorted by what follows the cut."""

    def settled(keys: list[tuple], entries: list[tuple]) -> Iterator[tuple]:
        group = np.cumsum([k == 0 or keys[k][0] != keys[k - 1][0] for k in range(len(keys))])
        repeated = places_in_order(group, entries, length)
        for k in np.flatnonzero(repeated.any(axis=1)):
            borders = np.flatnonzero(np.diff(repeated[k], prepend=False, append=False))
            yield *keys[k], borders[::2], borders[1::2] + length - 1

    keys, entries = [], []
    for _, alike in groupby(rows, key=lambda row: row[0]):
        if len(keys) >= BLOCK_ENTRIES:
            yield from settled(keys, entries)
            keys, entries = [], []
        for following, entry, *rest in alike:
            if not keys or keys[-1] != (following, entry):  # repeated rows of a document give an entry twice
                keys.append((following, entry))
                entries.append(rest)
    if keys:
        yield from settled(keys, entries)


def passages(rows: Iterator[tuple], length: int) -> Iterator[tuple]:
    for following, entry, text in rows:
        places = np.arange(len(text) - length + 1)
        grams = rolling_hashes(np.frombuffer(text, np.uint8))[1]
        yield following, entry, places, span_hashes(grams, places, places + length, length).view(np.int64)


def repeated_in_crowds(crowded: DataFrame, length: int) -> DataFrame:
    """The same as ``repeated_places``, with every passage as a row of its own."""
    entries = crowded.dropDuplicates(["following", "entry"])
    found = map_rows(entries.select("following", "entry", "text"), partial(passages, length=length), PLACES)
    found = found.select("following", "entry", F.inline(F.arrays_zip("place", "passage")))
    counted = found.join(entries.select("following", "entry", "n"), ["following", "entry"])
    repeated = counted.groupBy("following", "passage").agg(F.sum("n").alias("n")).filter("n > 1").drop("n")
    places = F.sort_array(F.collect_list("place"))
    return (
        found.join(repeated, ["following", "passage"])
        .groupBy("following", "entry")
        .agg(places.alias("starts"))
        .withColumn("ends", F.transform("starts", lambda place: place + length))
    )


def without_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, starts, ends in rows:
        text = text or b""
        kept, spans, removed, at = [], 0, 0, 0
        last_end = -1
        for start, end in sorted(zip(starts or [], ends or [])):
            if start > last_end:
                spans += 1
                kept.append(text[at:start])
                at = start
            if end > at:
                removed += end - at
                at = end
            last_end = max(last_end, end)
        kept = b"".join([*kept, text[at:]])
        yield doc_id, len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, length: int = PASSAGE_BYTES, most_alike: int = MOST_ALIKE
) -> DataFrame:
    """Each row of ``docs`` without the bytes covered by ``length`` bytes that also begin elsewhere.

    Texts count as UTF-8, a null text as empty. Passages lie within one text; their other occurrence may
    be in the same text and overlap them. Both lose it, so repeated rows of that length keep nothing.
    ``kept`` holds the bytes left, which may break a character in two, ``n_spans`` the number of gaps.
    Rows without ``doc_id`` are treated alike. Texts are compared by hashes of 128 bits.
    """
    if length < 160:
        raise ValueError(f"passages must have at least 160 bytes, asked for {length}")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
    )
    phrases = map_rows(texts, partial(parsed, length=length), PARSE).select(
        "doc_id", "text_hash", F.inline(F.arrays_zip("following", "entry", "first", "last", "cut"))
    )
    alike = phrases.groupBy("following").agg(F.count("*").alias("n"), F.min("entry").alias("least"), F.max("entry").alias("most"))
    alike = materialize(spark, alike.filter("n > 1").select("following", F.expr("least = most").alias("equal")), "alike")
    shared = mark_possible(phrases, "following", alike).filter("possible").drop("possible").join(alike, "following")
    shared = materialize(spark, shared, "shared_phrases")

    entries = (
        shared.filter("NOT equal")
        .groupBy("following", "entry")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "first", "last", "cut")).alias("at"))
        .select("following", "entry", "n", "at.*")
    )
    crowds = entries.groupBy("following").agg(F.count("*").alias("alike")).filter(F.col("alike") > most_alike)
    entries = materialize(spark, entries.join(crowds, "following", "left"), "dictionary").alias("e")
    same_text = F.col("t.doc_id").eqNullSafe(F.col("e.doc_id")) & (F.col("t.text_hash") == F.col("e.text_hash"))
    entries = (
        mark_possible(texts, "text_hash", entries)
        .filter("possible")
        .alias("t")
        .join(entries, same_text)
        .select(
            "following",
            "entry",
            "n",
            (F.col("cut") - F.col("first")).alias("cut"),
            F.expr(f"substring(text, CAST(first + 1 AS int), CAST(last - first + {length} AS int))").alias("text"),
            "alike",
        )
    )
    few = entries.filter("alike IS NULL").drop("alike").repartition("following").sortWithinPartitions("following", "entry")
    repeated = map_rows(few, partial(repeated_places, length=length), REPEATED)
    repeated = repeated.unionByName(repeated_in_crowds(entries.filter("alike IS NOT NULL"), length))

    whole = shared.filter("equal").select("doc_id", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    parts = shared.filter("NOT equal").join(repeated, ["following", "entry"]).select(
        "doc_id", "text_hash", "first", F.inline(F.arrays_zip("starts", "ends"))
    )
    parts = parts.select("doc_id", "text_hash", F.expr("first + starts AS start"), F.expr("first + ends AS end"))
    ranges = whole.union(parts).groupBy("doc_id", "text_hash").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    ranges = materialize(spark, ranges, "shared_ranges").alias("e")
    marked = mark_possible(texts, "text_hash", ranges).alias("t")
    nothing = F.lit(None).cast("array<bigint>")
    untouched = marked.filter("NOT possible").select("doc_id", "text", nothing.alias("starts"), nothing.alias("ends"))
    touched = marked.filter("possible").join(ranges, same_text, "left").select("t.doc_id", "text", "starts", "ends")
    return map_rows(untouched.union(touched), without_ranges, KEPT)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that occur elsewhere."""
    return remove_shared_passages(spark, read_table(spark, data_dir, "documents")).drop("kept")
