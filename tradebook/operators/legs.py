"""From trades to legs: token redenomination, implied quote-asset legs, USD valuation.

A trade of ``ADAETH`` moves two assets: ADA (the real leg) and ETH (the implied,
synthetic leg, dated one second earlier and quoted in USDT). Every leg is valued in
US dollars: USD-quoted real legs by their own price, cross-quoted real legs by
``price * rate(ts, quote)``, synthetic legs by ``rate(ts - 1 s, coin)``. All rate
lookups go through one left equi-join on the exact second and quote asset; legs that
need no rate are not moved for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.session import materialize

TRADE_COLS = ("account_id", "seq", "ts", "pair", "side", "qty", "price", "filled", "total", "coin", "quote")
LEG_COLS = (
    "account_id",
    "seq",
    "leg_rank",
    "is_synthetic",
    "ts",
    "coin",
    "quote",
    "pair",
    "side",
    "qty",
    "price",
    "usd_price",
    "usd_amount",
    "usd_rate",
)


def redenominate(trades: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply token swaps (old_coin -> new_coin at ``ratio`` old units per new unit).

    qty and filled are divided by the ratio, price multiplied, the coin renamed and the
    pair rebuilt; total and the quote side are unchanged. Rules have no effective date.
    """
    r = rules.select(F.col("old_coin").alias("_old"), F.col("new_coin").alias("_new"), F.col("ratio").alias("_ratio"))
    j = trades.join(r, F.col("coin") == F.col("_old"), "left")
    hit = F.col("_old").isNotNull()
    return j.withColumns(
        {
            "qty": F.when(hit, F.col("qty") / F.col("_ratio")).otherwise(F.col("qty")),
            "filled": F.when(hit, F.col("filled") / F.col("_ratio")).otherwise(F.col("filled")),
            "price": F.when(hit, F.col("price") * F.col("_ratio")).otherwise(F.col("price")),
            "coin": F.when(hit, F.col("_new")).otherwise(F.col("coin")),
            "pair": F.when(hit, F.concat(F.col("_new"), F.col("quote"))).otherwise(F.col("pair")),
        }
    ).drop("_old", "_new", "_ratio")


def build_legs(
    trades: DataFrame,
    rates: DataFrame,
    usd_quotes=("USDT", "USD"),
    cash_quotes=("USDT",),
    synthetic_side: str = "flip",
    price_synthetic: bool = True,
    rank_real_cross: int = 1,
    rank_synthetic: int = 2,
) -> DataFrame:
    """Real and synthetic legs of ``trades``, valued in USD.

    ``synthetic_side``: ``flip`` (a SELL trade implies buying the quote asset, anything
    else selling it) or ``sell`` (always SELL). ``price_synthetic=False`` leaves the
    synthetic legs unpriced. The ranks order the leg classes at equal timestamps.
    Legs with a null coin are dropped.
    """
    if synthetic_side == "flip":
        implied_side = F.when(F.col("side") == "SELL", F.lit("BUY")).otherwise(F.lit("SELL"))
    elif synthetic_side == "sell":
        implied_side = F.lit("SELL")
    else:
        raise ValueError(f"unknown synthetic_side {synthetic_side!r}")
    usd_quoted = F.col("quote").isin(*usd_quotes)
    second_before = F.col("ts") - F.expr("INTERVAL 1 SECOND")
    no_text = F.lit(None).cast("string")
    real = F.struct(
        F.when(usd_quoted, F.lit(0)).otherwise(F.lit(rank_real_cross)).alias("leg_rank"),
        F.lit(False).alias("is_synthetic"),
        F.col("ts").alias("ts"),
        F.col("coin").alias("coin"),
        F.col("quote").alias("quote"),
        F.col("pair").alias("pair"),
        F.col("side").alias("side"),
        F.col("qty").alias("qty"),
        F.col("price").alias("price"),
        F.when(~usd_quoted, F.col("quote")).alias("_rate_quote"),
    )
    synthetic = F.struct(
        F.lit(rank_synthetic).alias("leg_rank"),
        F.lit(True).alias("is_synthetic"),
        second_before.alias("ts"),
        F.col("quote").alias("coin"),
        F.lit("USDT").alias("quote"),
        F.concat(F.col("quote"), F.lit("USDT")).alias("pair"),
        implied_side.alias("side"),
        F.col("total").alias("qty"),
        F.lit(None).cast("double").alias("price"),
        (F.col("quote") if price_synthetic else no_text).alias("_rate_quote"),
    )
    both = F.when(F.col("quote").isin(*cash_quotes), F.array(real)).otherwise(F.array(real, synthetic))
    legs = trades.select("account_id", "seq", F.inline(both)).filter(F.col("coin").isNotNull())
    r = rates.select(F.col("ts").alias("_r_ts"), F.col("quote").alias("_r_quote"), F.col("usd_rate").alias("_rate"))
    looked_up = legs.filter(F.col("_rate_quote").isNotNull()).join(
        r, (F.col("ts") == F.col("_r_ts")) & (F.col("_rate_quote") == F.col("_r_quote")), "left"
    )
    others = legs.filter(F.col("_rate_quote").isNull()).withColumn("_rate", F.lit(None).cast("double"))
    valued = looked_up.drop("_r_ts", "_r_quote").unionByName(others)
    return value_legs(valued.withColumnRenamed("_rate", "usd_rate").withColumn("leg_rank", F.col("leg_rank").cast("int")))


def value_legs(legs: DataFrame) -> DataFrame:
    """``usd_price`` and ``usd_amount`` from a leg's own price and rate."""
    usd_price = (
        F.when(F.col("leg_rank") == 0, F.col("price"))
        .when(~F.col("is_synthetic"), F.col("price") * F.col("usd_rate"))
        .otherwise(F.col("usd_rate"))
    )
    return legs.withColumn("usd_price", usd_price).withColumn("usd_amount", F.col("qty") * F.col("usd_price")).select(*LEG_COLS)


def write_legs(spark: SparkSession, legs: DataFrame, name: str) -> DataFrame:
    """Write legs of ``build_legs`` to the shared folder and read them back. Their values take a third
    of the room, so they are computed again when read."""
    return value_legs(materialize(spark, legs.drop("usd_price", "usd_amount"), name))
