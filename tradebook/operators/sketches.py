"""One-pass frequency sketch for heavy hitters (Misra-Gries summaries).

Each partition keeps at most ``k`` counters; when more keys appear, every counter is
decreased by the (k+1)-th largest count and non-positive ones are dropped. Summaries
merge by adding counters and applying the same decrement once more. Each decrement
by ``d`` removes at least ``(k + 1) * d`` rows of mass, so the estimate of any key is
never above its true count and at most ``N / (k + 1)`` below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summaries(col: str, k: int):
    """Per-partition summary function. Self-contained so it ships to Python workers by
    value, without the package installed there."""

    def run(batches):
        from collections import Counter

        import pandas as pd

        def trim(counts):
            if len(counts) <= k:
                return counts
            d = sorted(counts.values(), reverse=True)[k]
            return Counter({key: c - d for key, c in counts.items() if c - d > 0})

        counts = Counter()
        rows = 0
        for batch in batches:
            values = batch[col]
            rows += len(values)
            counts.update(values.dropna().value_counts().to_dict())
            counts = trim(counts)
        keys = list(counts.keys())
        yield pd.DataFrame(
            {
                "key": pd.Series(keys + [None], dtype="object"),
                "cnt": pd.Series([counts[x] for x in keys] + [rows], dtype="int64"),
                "is_total": pd.Series([False] * len(keys) + [True], dtype="bool"),
            }
        )

    return run


def heavy_hitters(df: DataFrame, col: str, min_share: float, error_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with an estimated count.

    With ``k = ceil(1 / error_share) - 1`` counters the estimate undercounts by at most
    ``error_share * N``; keys are reported when the estimate reaches
    ``(min_share - error_share) * N``, so every key with ``min_share`` appears and
    none below ``min_share - error_share`` does. Nulls are ignored; one pass over
    ``df``. Per-partition summaries hold at most ``k`` rows each.
    """
    import math

    k = max(1, math.ceil(1.0 / error_share) - 1)
    parts = df.select(F.col(col).cast("string").alias(col)).mapInPandas(
        _summaries(col, k), "key string, cnt long, is_total boolean"
    )
    merged = parts.groupBy("key", "is_total").agg(F.sum("cnt").alias("cnt"))
    total = merged.filter("is_total").agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("n_total"))
    counters = merged.filter(~F.col("is_total")).select("key", "cnt")
    # The merged decrement: the (k+1)-th largest summed counter (a distributed top-k).
    top = counters.orderBy(F.col("cnt").desc()).limit(k + 1)
    dec = top.agg(F.when(F.count(F.lit(1)) > k, F.min("cnt")).otherwise(F.lit(0)).alias("dec"))
    one = F.broadcast(total.crossJoin(dec))
    est = counters.crossJoin(one).select(
        F.col("key").alias(col), (F.col("cnt") - F.col("dec")).alias("n_rows_est"), "n_total"
    )
    threshold = F.lit(min_share - error_share) * F.col("n_total")
    return est.filter((F.col("n_rows_est") > 0) & (F.col("n_rows_est") >= threshold)).select(col, "n_rows_est")
