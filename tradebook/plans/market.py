"""Market data jobs over the saved ticker snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.operators.market import MARKET_COLS, build_market_table as market_table
from tradebook.plans.inputs import Inputs
from tradebook.sinks.tables import land


def build_market_table(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot plus bridge-derived USDT pairs, written as the market table."""
    paths = land(spark, "build_market_table", {"market": Inputs(spark, root).market.select(*MARKET_COLS)})
    return spark.read.parquet(paths["market"])


def derive_cross_rates_compound(spark: SparkSession, root: str) -> DataFrame:
    """Market table whose derived pairs compound the two 24-hour changes."""
    inputs = Inputs(spark, root)
    return market_table(inputs.newest_ticker, inputs.routes, change="compound").select(*MARKET_COLS)


def latest_ticker_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """Most recent valid price and change of every pair ever seen in a snapshot."""
    t = Inputs(spark, root).ticker.filter(F.col("last_price").isNotNull())
    best = F.max_by(F.struct("fetched_at", "last_price", "change_24h_pct"), F.struct("fetched_at", "response_id"))
    return t.groupBy("pair").agg(best.alias("b")).select(
        "pair", "b.fetched_at", "b.last_price", "b.change_24h_pct"
    )


def ticker_daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Daily close, low, high and snapshot count per pair."""
    t = Inputs(spark, root).ticker.filter(F.col("last_price").isNotNull())
    return t.groupBy("pair", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max_by("last_price", F.struct("fetched_at", "response_id")).alias("close_price"),
        F.min("last_price").alias("low_price"),
        F.max("last_price").alias("high_price"),
    )


def ticker_top_movers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per snapshot, the k USDT pairs with the largest rise and the k with the largest fall.

    One snapshot holds one response's pairs, so each window partition is bounded by
    the size of one response body.
    """
    t = Inputs(spark, root).ticker.filter((F.col("quote") == "USDT") & F.col("change_24h_pct").isNotNull())
    up = Window.partitionBy("response_id").orderBy(F.col("change_24h_pct").desc(), F.col("pair").asc())
    down = Window.partitionBy("response_id").orderBy(F.col("change_24h_pct").asc(), F.col("pair").asc())
    ranked = t.select(
        "response_id", "fetched_at", "pair", "change_24h_pct",
        F.row_number().over(up).alias("_up"), F.row_number().over(down).alias("_down"),
    ).filter((F.col("_up") <= k) | (F.col("_down") <= k))
    cols = ["response_id", "direction", "rank", "fetched_at", "pair", "change_24h_pct"]
    ups = ranked.filter(F.col("_up") <= k).withColumn("direction", F.lit("up")).withColumn("rank", F.col("_up").cast("int"))
    downs = ranked.filter(F.col("_down") <= k).withColumn("direction", F.lit("down")).withColumn("rank", F.col("_down").cast("int"))
    return ups.select(*cols).unionByName(downs.select(*cols))


def multi_hop_usdt_prices(spark: SparkSession, root: str) -> DataFrame:
    """USDT price of every coin of every snapshot through chains of listed pairs."""
    from tradebook.operators.routes import multi_hop_prices

    return multi_hop_prices(Inputs(spark, root).ticker)
