"""Approximate distinct counts, quantiles and heavy hitters in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators.sketches import heavy_hitters
from tradebook.plans.inputs import Inputs
from tradebook.sources.orders import executed_orders

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_coin_traders(spark: SparkSession, root: str) -> DataFrame:
    trades = executed_orders(Inputs(spark, root).orders, "filled").filter(F.col("coin").isNotNull())
    return trades.groupBy("coin").agg(F.approx_count_distinct("account_id", DISTINCT_RSD).alias("n_accounts"))


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    trades = executed_orders(Inputs(spark, root).orders, "filled").filter(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = trades.groupBy("pair").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q"))
    return out.select("pair", "n_trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    trades = executed_orders(Inputs(spark, root).orders, "filled")
    return trades.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.approx_count_distinct("account_id", DISTINCT_RSD).alias("n_accounts")
    )


def approx_heavy_pairs(spark: SparkSession, root: str, min_share: float = 0.01, error_share: float = 0.005) -> DataFrame:
    """Pairs with at least ``min_share`` of all export rows (repeats included)."""
    raw = Inputs(spark, root).raw("order_history")
    return heavy_hitters(raw, "pair", min_share, error_share)
