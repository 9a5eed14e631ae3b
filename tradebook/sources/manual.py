"""Hand-entered trades that an export missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions import parse_day_first_ts

TRADE_COLS = ("seq", "account_id", "ts", "pair", "side", "qty", "price", "filled", "total", "status", "coin", "quote")


def ingest_manual_trades(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trades, quarantine) from manual entries.

    Dates are day-first. Given a price, ``total = bround(qty * price, 5)``; otherwise
    ``price = total / qty``. Entries with an unreadable date or neither price nor
    total are quarantined.
    """
    entries = raw.dropDuplicates(["entry_id"])
    has_price = F.col("price").isNotNull()
    typed = entries.select(
        F.col("entry_id").alias("seq"),
        "account_id",
        parse_day_first_ts("date_text").alias("ts"),
        "pair",
        "side",
        "qty",
        F.when(has_price, F.col("price")).otherwise(F.try_divide("total", "qty")).alias("price"),
        F.col("qty").alias("filled"),
        F.when(has_price, F.bround(F.col("qty") * F.col("price"), 5)).otherwise(F.col("total")).alias("total"),
        F.lit("Filled").alias("status"),
        "coin",
        "quote",
        F.col("price").isNull().alias("_no_price"),
        F.col("total").isNull().alias("_no_total"),
    )
    bad = F.col("ts").isNull() | (F.col("_no_price") & F.col("_no_total"))
    reason = F.concat_ws(
        ",",
        F.when(F.col("ts").isNull(), F.lit("unreadable_date")),
        F.when(F.col("_no_price") & F.col("_no_total"), F.lit("no_price_no_total")),
    )
    trades = typed.filter(~bad).select(*TRADE_COLS)
    quarantine = typed.filter(bad).withColumn("reason", reason).drop("_no_price", "_no_total")
    return trades, quarantine
