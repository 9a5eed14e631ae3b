"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are inner products of whole numbers, computed exactly and for several candidates at a time:
their components, made positive by a bias, lie in separate fields of one wide number, which is
multiplied once with the anchor's component. Anchors meet all rows in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.session import materialize

#: Rows and anchors that meet in one task, and anchors scored there together.
BLOCK_ROWS, BLOCK_ANCHORS, STEP_ANCHORS = 8192, 4096, 256
#: Whole numbers up to this many bits are exact in a double, whose products are the fastest.
WIDE_BITS = 53


def packed_scores(anchors: np.ndarray, rows: np.ndarray, largest: int) -> np.ndarray:
    """The inner product of every anchor with every row; no component is larger than ``largest``, in size."""
    n, size = rows.shape
    width = (4 * size * largest * largest).bit_length()  # of a product of biased vectors
    if width > 62:
        raise ValueError(f"scores of {size} components up to {largest} don't fit into 64 bits")
    fields = WIDE_BITS // width or 1
    kind = np.float64 if width <= WIDE_BITS else np.int64
    filled = np.zeros((-(-n // fields) * fields, size), np.int64)
    filled[:n] = rows + largest
    places = 1 << width * np.arange(fields)
    wide = (filled.reshape(-1, fields, size) * places[:, None]).sum(axis=1)
    product = ((anchors + largest).astype(kind) @ wide.T.astype(kind)).astype(np.int64)
    scores = (product[:, :, None] >> width * np.arange(fields) & (1 << width) - 1).reshape(len(anchors), -1)[:, :n]
    bias = anchors.sum(axis=1)[:, None] + rows.sum(axis=1) + size * largest
    return scores - largest * bias


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and row of the ``k`` highest allowed scores of each anchor; of equals, the first rows."""
    seen = np.where(allowed, scores, np.iinfo(np.int64).min)
    if k < seen.shape[1]:
        allowed = allowed & (seen >= np.partition(seen, -k, axis=1)[:, -k, None])
    anchor, row = np.nonzero(allowed)
    order = np.lexsort((row, -seen[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    first = np.searchsorted(anchor, np.arange(len(seen)))
    kept = np.arange(len(anchor)) - first[anchor] < k
    return anchor[kept], row[kept]


def vectors(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def nearest_of_label(n_positives: int, largest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``n_positives`` best rows of each anchor's label in a block."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels, candidates = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors(rows)
        found = []
        for at in range(0, anchors.num_rows if len(ids) else 0, STEP_ANCHORS):
            some = anchors.slice(at, STEP_ANCHORS)
            own = some["vec_id"].to_numpy()
            scores = packed_scores(vectors(some), candidates, largest)
            allowed = (labels == some["label"].to_numpy()[:, None]) & (ids != own[:, None])
            anchor, row = highest(scores, allowed, n_positives)
            found.append((own[anchor], ids[row], scores[anchor, row]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(columns, ["anchor_id", "positive_id", "positive_score"])

    return search


def nearest_below_positives(
    n_negatives: int, n_positives: int, least: int, most: int, largest: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``n_negatives`` best rows of other labels in a block for each anchor and positive."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels, candidates = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors(rows)
        found = []
        for at in range(0, anchors.num_rows if len(ids) else 0, STEP_ANCHORS):
            some = anchors.slice(at, STEP_ANCHORS)
            own = some["vec_id"].to_numpy()
            scores = packed_scores(vectors(some), candidates, largest)
            other = labels != some["label"].to_numpy()[:, None]
            positives = some["positives"].to_pylist()
            for k in range(n_positives):
                has = np.array([i for i, p in enumerate(positives) if len(p) > k], np.int64)
                if not len(has):
                    break
                positive = np.array([positives[i][k]["positive_id"] for i in has])
                target = np.array([positives[i][k]["positive_score"] for i in has])
                near = scores[has]
                allowed = (100 * near >= least * target[:, None]) & (100 * near <= most * target[:, None]) & other[has]
                anchor, row = highest(near, allowed, n_negatives)
                found.append((own[has][anchor], positive[anchor], ids[row], target[anchor], near[anchor, row]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 5
        return pa.table(columns, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return search


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """A row per ``vec_id`` with a label and a finite vector, whose components become whole numbers."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), vector.alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("vec_id", "row.label", F.transform("row.vector", lambda x: F.floor(x * scale)).alias("vector"))
    )


def ranked(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    spark: SparkSession,
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Hard negatives for the rows (``vec_id``, ``label``, ``embedding``) that ``is_anchor`` picks.

    Scores are inner products of the components times ``scale``, rounded down. The positives of an
    anchor are the ``n_positives`` other rows of its label that score highest; their negatives are the
    ``n_negatives`` highest of all rows of other labels whose score is ``least`` to ``most`` percent of
    the positive's. Of equal scores, the smaller ``vec_id`` comes first. Fewer are returned where there
    are no more. Rows without ``vec_id`` or label, or with a vector that is null or holds anything but
    finite numbers, take no part. Of rows that share a ``vec_id`` one counts, the least by label and
    vector. Shorter vectors count as if they ended in zeros.
    """
    vectors = materialize(spark, whole_vectors(rows, scale), "whole_vectors")
    sizes = vectors.agg(
        F.count("*"), F.count(F.when(is_anchor, 1)), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))
    )
    n_rows, n_anchors, length, largest = sizes.first()
    blocks, parts = -(-n_rows // block_rows) or 1, -(-n_anchors // block_anchors) or 1
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(length or 0) - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat("vector", zeros))
    # Both sides of a meeting need keys of one type, or equal keys may go to different tasks.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")
    anchors = vectors.filter(is_anchor)

    def meet(anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Every block of rows with every part of the anchors."""
        left = vectors.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        right = anchors.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, schema)

    largest = max(largest or 0, 1)
    near = meet(
        anchors, nearest_of_label(n_positives, largest), "anchor_id bigint, positive_id bigint, positive_score bigint"
    )
    best = ranked(near, ["anchor_id"], "positive_score", "positive_id", n_positives)
    positives = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    anchors = materialize(spark, anchors.join(positives, "vec_id"), "anchors_with_positives")
    found = meet(
        anchors,
        nearest_below_positives(n_negatives, n_positives, least, most, largest),
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
