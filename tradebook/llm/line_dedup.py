"""Removing lines that many documents share, with an index that documents can leave again.

The index has an exact table of which document holds which line, and a cuckoo filter for each
shard of the keys of shared lines. Cleaning asks the filters first; only lines that they know go
to the join with the exact counts. Adding or deleting documents changes the exact table and
inserts or deletes in the filters the keys that have become shared, or are no longer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.llm.cuckoo import CuckooFilter
from tradebook.llm.membership import mark_possible
from tradebook.llm.rows import id_and_text, map_rows, read_table
from tradebook.llm.words import WHITE_SPACE
from tradebook.session import materialize

#: Code points of the shortest line that is compared, without white space at its ends.
MIN_LENGTH = 40
#: Documents that hold a shared line.
MIN_DOCUMENTS = 5
#: Filters, and copies of each, so that the holders of one very common line meet different tasks.
SHARDS, COPIES = 256, 16

REFERENCES = pa.schema({"doc_id": pa.int64(), "key": pa.binary()}.items())
FILTERS = pa.schema({"shard": pa.int64(), "filter": pa.binary()}.items())


def line_key(line: bytes) -> bytes | None:
    """What equal lines have in common; none for short lines."""
    line = line.strip(WHITE_SPACE)
    if len(line) < MIN_LENGTH or len(line.decode("utf-8", "replace")) < MIN_LENGTH:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def line_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        for key in {line_key(line) for line in (text or b"").split(b"\n")} - {None}:
            yield doc_id, key


def short_keys(keys: list[bytes]) -> np.ndarray:
    """The first half of each key, which the filters use."""
    return np.frombuffer(b"".join(key[:8] for key in keys), np.uint64)


def in_batches(items: Iterator, size: int = 10_000) -> Iterator[list]:
    while batch := [x for _, x in zip(range(size), items)]:
        yield batch


def shard() -> F.Column:
    return F.pmod(F.xxhash64("key"), F.lit(SHARDS)).alias("shard")


def updated_filters(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of a shard: its filter, the keys to delete, the keys to insert."""
    for number, own in groupby(rows, key=lambda r: r[0]):
        filter = CuckooFilter()
        for step, some in groupby(own, key=lambda r: r[1]):
            if step == 0:
                filter = CuckooFilter(next(some)[2])
            else:
                for batch in in_batches(r[2] for r in some):
                    (filter.delete if step == 1 else filter.insert)(short_keys(batch))
        yield number, filter.to_bytes()


def known_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of a shard: its filter first, then lines; only lines that the filter knows stay."""
    for _, own in groupby(rows, key=lambda r: r[:2]):
        filter = CuckooFilter()
        for is_line, some in groupby(own, key=lambda r: r[2] is not None):
            if not is_line:
                filter = CuckooFilter(next(some)[3])
                continue
            for batch in in_batches(some):
                for at in np.flatnonzero(filter.contains(short_keys([r[3] for r in batch]))):
                    yield batch[at][2:]


@dataclass
class LineIndex:
    """``references`` (doc_id, key) is exact; ``filters`` (shard, filter) know the shared keys."""

    spark: SparkSession
    references: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> LineIndex:
        return cls(
            spark,
            spark.createDataFrame([], "doc_id bigint, key binary"),
            spark.createDataFrame([], "shard bigint, filter binary"),
        )

    def shared_lines(self) -> DataFrame:
        """Keys that enough documents hold, with the document where the line stays."""
        holders = self.references.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        return holders.filter(F.col("n") >= MIN_DOCUMENTS).select("key", "keeper")

    def with_references(self, references: DataFrame) -> LineIndex:
        """The index for another set of references; only keys whose state changes touch a filter."""
        new = LineIndex(self.spark, materialize(self.spark, references, "line_references"), self.filters)
        was, now = self.shared_lines().select("key"), new.shared_lines().select("key")
        steps = (
            self.filters.selectExpr("shard", "0 AS step", "filter AS value")
            .union(was.join(now, "key", "left_anti").select(shard(), F.lit(1), "key"))
            .union(now.join(was, "key", "left_anti").select(shard(), F.lit(2), "key"))
            .repartition("shard")
            .sortWithinPartitions("shard", "step")
        )
        new.filters = materialize(self.spark, map_rows(steps, updated_filters, FILTERS), "line_filters")
        return new

    def add(self, docs: DataFrame) -> LineIndex:
        """Count the lines of ``docs`` too. A document that is in already gains what it lacks.

        Rows without ``doc_id`` are not counted, and repeated rows count once.
        """
        found = map_rows(id_and_text(docs.filter("doc_id IS NOT NULL")), line_keys, REFERENCES)
        return self.with_references(self.references.union(found).distinct())

    def delete(self, docs: DataFrame) -> LineIndex:
        """Forget the documents whose ``doc_id`` is in ``docs``."""
        return self.with_references(self.references.join(docs.select("doc_id").distinct(), "doc_id", "left_anti"))

    def lines_to_drop(self) -> DataFrame:
        """Per document that loses lines, the keys of those lines."""
        copy = F.pmod("doc_id", F.lit(COPIES)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))
        rows = (
            self.filters.select("shard", copies.alias("copy"), F.lit(None).cast("bigint").alias("doc_id"), "filter")
            .union(self.references.select(shard(), copy, "doc_id", "key"))
            .repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("doc_id").asc_nulls_first())
        )
        shared = materialize(self.spark, self.shared_lines(), "shared_lines")
        return (
            map_rows(rows, known_lines, REFERENCES)
            .join(shared, "key")
            .filter("doc_id <> keeper")
            .groupBy("doc_id")
            .agg(F.collect_list("key").alias("keys"))
        )


@F.arrow_udf(
    T.StructType(
        [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    )
)
def without_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, drop in zip(texts, keys):
        lines, drop = (text.as_py() or b"").split(b"\n"), set(drop.as_py() or ())
        left = [line for line in lines if line_key(line) not in drop] if drop else lines
        kept.append(b"\n".join(left))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(left))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"],
    )


def cleaned_rows(index: LineIndex, docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, and ``cleaned`` with the text that is left and line counts.

    A null or empty text is one empty line. Only documents that may lose lines are moved to the
    lists of those lines.
    """
    drops = materialize(index.spark, index.lines_to_drop().withColumn("h", F.xxhash64("doc_id")), "dropped_lines")
    rows = mark_possible(docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("h")), "h", drops.select("h"))
    changed = rows.filter("possible").join(drops, F.col("row.doc_id") == drops["doc_id"], "left").select("row", "keys")
    same = rows.filter("NOT possible").select("row", F.lit(None).cast("array<binary>").alias("keys"))
    return same.union(changed).select("row", without_lines(F.col("row.text").cast("binary"), F.col("keys")).alias("cleaned"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that several of them share, but for one document each."""
    text = F.when(F.col("cleaned.n_dropped") > 0, F.col("cleaned.text")).otherwise(F.col("row.text"))
    rows = cleaned_rows(LineIndex.empty(spark).add(docs), docs)
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cleaned_rows(LineIndex.empty(spark).add(docs), docs).select(
        "row.doc_id", "cleaned.n_lines", "cleaned.n_dropped", F.sha2("cleaned.text", 256).alias("kept_sha256")
    )
