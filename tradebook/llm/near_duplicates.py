"""Near-duplicate documents by min-max hashing of their word shingles.

Texts with the same shingles are one node. Every hash function gives a node two values, the least
and the greatest over its shingles, which halves the hashing for a signature of given length.
Nodes that agree on a band of values may be similar; all nodes connected this way are compared
with each other on their full shingle sets, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.llm.components import linked_groups
from tradebook.llm.membership import mark_possible
from tradebook.llm.rows import map_rows, read_table
from tradebook.llm.words import mixed, shingle_set, word_hashes
from tradebook.session import materialize

#: The least similarity that documents can be linked by, in percent of the shingles of both.
LEAST_SIMILARITY = 80
#: Two documents of that similarity share none of the bands once in 190,000 pairs.
BANDS, BAND_VALUES = 40, 6
#: Documents and shingles that are compared with another such block at a time.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 500, 1_000_000

_random = np.random.default_rng(96)
_MASKS = _random.integers(0, 1 << 63, (BANDS * BAND_VALUES // 2, 1), dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, _MASKS.shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, (BANDS, BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURES = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "node": pa.int64(),
        "bands": pa.list_(pa.int64()),
    }.items()
)


def bands(shingles: np.ndarray) -> np.ndarray:
    """The hash of every band of the min-max signature."""
    least = np.full(len(_MASKS), ~np.uint64(0))
    greatest = np.zeros(len(_MASKS), np.uint64)
    for at in range(0, len(shingles), 1024):
        hashes = (shingles[at : at + 1024] ^ _MASKS) * _FACTORS
        np.minimum(least, hashes.min(axis=1), out=least)
        np.maximum(greatest, hashes.max(axis=1), out=greatest)
    values = np.concatenate([least, greatest]).reshape(BANDS, BAND_VALUES)
    return mixed((mixed(values) * _PLACES).sum(axis=1)).view(np.int64)


def signed(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text_hash, text in rows:
        shingles = shingle_set(word_hashes(text or b""))
        if len(shingles):
            node = int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)
            yield doc_id, text_hash, len(shingles), node, bands(shingles).tolist()
        else:
            yield doc_id, text_hash, 0, None, None


def with_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *keys, text in rows:
        yield *keys, shingle_set(word_hashes(text)).tobytes()


def similar(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """Which of the sets are linked with which, from the exact sizes of their intersections."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1  # no other shingle is in an intersection
    column = (np.cumsum(count > 1) - 1)[shingle[shared]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], np.repeat(np.arange(n), sizes)[shared][order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        at = slice(*np.searchsorted(column, [first, first + 4096]))
        found = np.zeros((n, 4096), np.float32)
        found[owner[at], column[at] - first] = 1
        common += found @ found.T
    return 100 * common >= similarity * (sizes[:, None] + sizes - common)


def links_within(rows: Iterator[tuple], similarity: int) -> Iterator[tuple]:
    """Links that connect what is similar in each block pair: as few as connect it, not all pairs."""
    for _, members in groupby(rows, key=lambda r: r[:3]):
        nodes, sets = zip(*((node, np.frombuffer(shingles, np.uint64)) for *_, node, shingles in members))
        linked = similar(sets, similarity)
        left = np.ones(len(nodes), bool)
        for start in range(len(nodes)):
            frontier = np.array([start] if left[start] else [], int)
            left[start] = False
            while len(frontier):
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & left)
                left[frontier] = False
                for other in frontier:
                    yield nodes[start], nodes[other]


def possible_links(signatures: DataFrame) -> DataFrame:
    """Every node of a band with the band's least node."""
    found = (
        signatures.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.first("bands").alias("bands"))
        .select("node", F.explode("bands").alias("band"))
    )
    hubs = found.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    return found.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
    )


def confirmed_links(spark: SparkSession, docs: DataFrame, signatures: DataFrame, similarity: int) -> DataFrame:
    """Links between nodes whose full shingle sets are similar enough."""
    clusters = linked_groups(spark, possible_links(signatures))
    one_text = signatures.groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("key"), F.first("n_shingles").alias("n_shingles")
    )
    members = materialize(spark, clusters.join(one_text, "node").select("node", "root", "key.*", "n_shingles"), "members")
    blocks = F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    sizes = members.groupBy("root").agg(blocks.cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    same_text = F.col("m.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("m.text_hash") == F.col("t.text_hash"))
    texts = (
        mark_possible(keyed_texts(docs), "text_hash", members)
        .filter("possible")
        .alias("t")
        .join(members.alias("m"), same_text)
        .select("root", "node", "text")
        .dropDuplicates(["node"])
    )
    sets = map_rows(
        texts, with_shingles, pa.schema({"root": pa.int64(), "node": pa.int64(), "shingles": pa.binary()}.items())
    )
    pairs = (
        sets.join(sizes, "root")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter((F.col("blocks") == 1) | (other != F.col("block")))
        .select("root", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "node", "shingles")
        .repartition("root", "low", "high")
        .sortWithinPartitions("root", "low", "high")
    )
    return map_rows(pairs, partial(links_within, similarity=similarity), pa.schema({"a": pa.int64(), "b": pa.int64()}.items()))


def label_documents(spark: SparkSession, docs: DataFrame, similarity: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if they share at least ``similarity`` percent of the shingles of both.
    ``component_id`` is the least ``doc_id`` that a chain of links reaches. A text without words has
    no shingles and no links. Repeated rows are linked with each other. A row without ``doc_id`` is
    labelled by the documents like it, and kept if none of them has a ``doc_id``.
    """
    if similarity < LEAST_SIMILARITY:
        raise ValueError(f"pairs below {LEAST_SIMILARITY} % aren't all found, asked for {similarity} %")
    signatures = materialize(spark, map_rows(keyed_texts(docs), signed, SIGNATURES), "signatures")
    groups = linked_groups(spark, confirmed_links(spark, docs, signatures, similarity))
    nodes = signatures.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = nodes.join(groups, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    roots = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = materialize(spark, nodes.join(roots, "root").select("node", "component_id"), "component_labels")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signatures.join(labels, "node", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, similarity: int) -> DataFrame:
    """One row of every group of near duplicates, with all columns of ``docs``."""
    kept = label_documents(spark, docs, similarity).filter("kept").select("doc_id", "text_hash").distinct().alias("kept")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash")).alias("docs")
    same = F.col("row.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("docs.text_hash") == F.col("kept.text_hash"))
    repeats = Window.partitionBy("kept.doc_id", "kept.text_hash").orderBy("kept.text_hash")
    return (
        rows.join(materialize(spark, kept, "kept_documents").alias("kept"), same)
        .select("row", F.row_number().over(repeats).alias("repeat"))
        .filter("repeat = 1")
        .select("row.*")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, linked from 85 % on."""
    return label_documents(spark, read_table(spark, data_dir, "documents"), 85).drop("text_hash")
