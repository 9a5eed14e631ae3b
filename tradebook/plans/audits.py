"""Data-quality audits: unpriced legs, duplicate exports, split failures, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.functions import split_pair
from tradebook.plans.inputs import Inputs
from tradebook.plans.positions import pnl_totals
from tradebook.plans.report import summary_table

RAW_VERSION_FIELDS = (
    "date_utc", "pair", "side", "order_price", "order_amount", "avg_trading_price", "filled", "total", "status",
)


def unpriced_legs(spark: SparkSession, root: str) -> DataFrame:
    """Legs with quantity but no USD price, and why: a missing rate or a missing price."""
    legs = Inputs(spark, root).legs.filter(F.col("usd_price").isNull())
    reason = F.when((F.col("leg_rank") >= 1) & F.col("usd_rate").isNull(), F.lit("no_rate")).otherwise(F.lit("no_price"))
    return legs.select("account_id", "seq", "is_synthetic", "ts", "coin", "quote", "qty", reason.alias("reason"))


def duplicate_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders on several export rows: exact repeats versus changed versions."""
    raw = Inputs(spark, root).raw("order_history")
    version = F.struct("exported_at", "source_file", "row_number")
    out = raw.groupBy("order_id").agg(
        F.max("account_id").alias("account_id"),
        F.count(F.lit(1)).alias("n_rows"),
        # A struct is never null and compares null fields as equal.
        F.count_distinct(F.struct(*RAW_VERSION_FIELDS)).alias("n_versions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by("status", version).alias("first_status"),
        F.max_by("status", version).alias("last_status"),
    )
    return out.filter(F.col("n_rows") > 1)


def order_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per account and status: current orders, dated ones, ones with a fill, quantities."""
    orders = Inputs(spark, root).orders
    return orders.groupBy("account_id", "status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("ts").alias("n_dated"),
        F.count_if(F.col("filled") > 0).alias("n_with_fill"),
        F.sum("qty").alias("ordered_qty"),
        F.sum("filled").alias("filled_qty"),
    )


def negative_balance_legs(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows selling before any buy, or leaving a negative held quantity."""
    ledger = Inputs(spark, root).ledger
    kind = F.when((F.col("side") == "SELL") & F.col("cum_buy_qty").isNull(), F.lit("sell_before_buy")).when(
        F.col("held_qty") < 0, F.lit("negative")
    )
    return ledger.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "account_id", "seq", "is_synthetic", "ts", "coin", "held_qty", "cum_sell_qty", "kind"
    )


def pair_split_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct exported pair text, its split, and whether the split failed."""
    raw = Inputs(spark, root).raw("order_history").filter(F.col("pair").isNotNull())
    counts = raw.groupBy("pair").agg(F.count(F.lit(1)).alias("n_rows"))
    coin, quote = split_pair("pair")
    return counts.select("pair", "n_rows", coin.alias("coin"), quote.alias("quote"), coin.isNotNull().alias("matched"))


def leg_valuation_gap(spark: SparkSession, root: str) -> DataFrame:
    """USD difference between a cross-quoted trade and its quote-asset leg."""
    legs = Inputs(spark, root).legs.filter(F.col("leg_rank") >= 1)
    real = (~F.col("is_synthetic")) & (F.col("leg_rank") == 1)
    synth = F.col("is_synthetic")
    per_trade = legs.groupBy("account_id", "seq").agg(
        F.max(F.when(real, F.struct("ts", "coin", "quote", "usd_amount"))).alias("r"),
        F.max(F.when(synth, F.col("usd_amount"))).alias("synthetic_usd"),
        F.count_if(real).alias("_n_real"),
    )
    out = per_trade.filter(
        (F.col("_n_real") > 0) & F.col("r.usd_amount").isNotNull() & F.col("synthetic_usd").isNotNull()
    ).select(
        "account_id", "seq", "r.ts", "r.coin", "r.quote", F.col("r.usd_amount").alias("real_usd"), "synthetic_usd",
    )
    gap = F.col("synthetic_usd") - F.col("real_usd")
    return out.withColumn("gap", gap).withColumn("gap_pct", F.try_divide(F.lit(100.0) * F.col("gap"), F.col("real_usd")))


def manual_trade_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Manual entries matching an exported order of the same account, pair, side and second."""
    inputs = Inputs(spark, root)
    manual = inputs.manual.select(
        F.col("seq").alias("entry_seq"), "account_id", "pair", "side", "ts", F.col("qty").alias("_mqty")
    )
    orders = inputs.orders.filter(F.col("ts").isNotNull()).select(
        F.col("seq").alias("order_seq"), "account_id", "pair", "side", "ts", F.col("qty").alias("_oqty")
    )
    j = manual.join(orders, ["account_id", "pair", "side", "ts"])
    return j.select(
        "entry_seq", "order_seq", "account_id", "pair", "ts", F.coalesce(F.col("_oqty") == F.col("_mqty"), F.lit(False)).alias("qty_equal")
    )


def account_funding_vs_value(spark: SparkSession, root: str) -> DataFrame:
    """Per account: fiat deposited (EUR and USDT) beside portfolio value and realized gain."""
    inputs = Inputs(spark, root)
    funded = inputs.converted_deposits.groupBy("account_id").agg(
        F.sum("eur_amount").alias("deposited_eur"), F.sum("usdt_amount").alias("deposited_usdt")
    )
    totals = pnl_totals(summary_table(inputs)).select("account_id", "total_market_value", "total_realized_pnl")
    return funded.join(totals, "account_id", "full_outer").select(
        "account_id", "deposited_eur", "deposited_usdt", "total_market_value", "total_realized_pnl"
    )
