import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradebook.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string"


def plain_negatives(rows, every):
    kept = {}
    for vec_id, label, vector, _ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in np.array(vector, np.float32).astype(float)])
        kept[vec_id] = min(kept.get(vec_id, row), row)
    result = []
    for anchor, (label, vector) in kept.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in kept.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            result += [(anchor, positive, k + 1, s[1], -score, -s[0]) for k, s in enumerate(near)]
    return sorted(result)


@pytest.mark.parametrize("largest", [1, 100, 5_000, 2**20, 2**26])
def test_packed_scores_are_exact(largest):
    random = np.random.default_rng(3)
    for n in (0, 1, 7, 12):
        anchors, rows = random.integers(-largest, largest + 1, (3, 20)), random.integers(-largest, largest + 1, (n, 20))
        assert (packed_scores(anchors, rows, largest) == anchors @ rows.T).all()


@pytest.mark.parametrize("blocks", [(8192, 4096), (40, 9)])
def test_negatives_equal_a_plain_search(spark, blocks):
    """Random vectors with repeated ones, ties, and rows that take no part, made up for the test."""
    random = np.random.default_rng(8)
    rows = [(i, int(random.integers(4)), (random.random(6) - 0.2).tolist(), "x") for i in range(300)]
    rows += [(i, i % 3, [0.5, 0.25, 0.5, 0.0, 0.5, 0.5], None) for i in range(300, 400)]
    rows += [rows[0], (5, 1, [1.0] * 6, "x"), (None, 1, [1.0] * 6, "x"), (400, None, [1.0] * 6, "x"), (410, 1, None, "x")]
    rows += [(420, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (430, 1, [math.nan] * 6, "x"), (440, 2, [math.inf] * 6, "x")]
    rows += [(450, 77, [1.0] * 6, "x"), (460, 1, [0.5, 0.5], "x"), (470, 1, [], "x"), (480, 2, [-0.5] * 6, "x")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or all blocks meet in one task
    try:
        found = mine_hard_negatives(
            spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block_rows=blocks[0], block_anchors=blocks[1]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == plain_negatives(rows, 10)


def test_nothing_to_mine(spark):
    assert mine_hard_negatives(spark, spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(10, 1, [1.0], None)], SCHEMA)
    assert mine_hard_negatives(spark, one, F.col("vec_id") % 10 == 0).count() == 0
