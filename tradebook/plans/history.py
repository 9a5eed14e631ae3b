"""USD-valued trade history export: real trades only, exact-second rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.sources.orders import exclude_coins, executed_orders

HISTORY_COLS = ("account_id", "seq", "ts", "pair", "side", "qty", "price", "coin", "quote", "usd_price", "usd_amount")


def valued_history(orders: DataFrame, rates: DataFrame, usd_quotes=("USDT", "USD")) -> DataFrame:
    """Dated, non-EUR current orders of every status; ``qty`` is the ordered amount.

    USD-quoted trades use their own price, others ``price * rate(ts, quote)``.
    """
    dated = exclude_coins(executed_orders(orders, "dated"))
    usd = F.col("quote").isin(*usd_quotes)
    keyed = dated.withColumn("_rq", F.when(~usd, F.col("quote")))
    r = rates.select(F.col("ts").alias("_rts"), F.col("quote").alias("_rquote"), F.col("usd_rate").alias("_rate"))
    j = keyed.join(r, (F.col("ts") == F.col("_rts")) & (F.col("_rq") == F.col("_rquote")), "left")
    usd_price = F.when(usd, F.col("price")).otherwise(F.col("price") * F.col("_rate"))
    return j.withColumn("usd_price", usd_price).withColumn("usd_amount", F.col("qty") * F.col("usd_price")).select(
        *HISTORY_COLS
    )
