"""Fiat (EUR) deposit export rows and their USDT value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions import parse_ts
from tradebook.sources.responses import latest_response


def read_deposits(raw: DataFrame) -> DataFrame:
    """One row per deposit id with its date and EUR amount; every status is kept."""
    return raw.dropDuplicates(["deposit_id"]).select(
        "deposit_id",
        "account_id",
        parse_ts("date_utc").alias("ts"),
        F.col("amount").alias("eur_amount"),
        "status",
    )


def current_quote(spot: DataFrame, symbol: str = "EURUSDT") -> DataFrame:
    """A one-row table with the price of the latest saved ``symbol`` quote (null if none)."""
    quotes = spot.filter(F.col("symbol") == symbol)
    latest = latest_response(quotes.select("response_id", "fetched_at"))
    best = F.max_by("price", F.struct("fetched_at", "response_id"))
    one = quotes.agg(best.alias("price"))
    return one.crossJoin(latest.select(F.col("fetched_at").alias("quote_at")))


def convert_deposits(deposits: DataFrame, spot: DataFrame, symbol: str = "EURUSDT") -> DataFrame:
    """EUR deposits valued in USDT at the current quote, whatever the deposit date.

    The quote is a single-row aggregate, so the cross join is a broadcast of one row.
    """
    quote = F.broadcast(current_quote(spot, symbol).select(F.col("price").alias("_rate")))
    return deposits.crossJoin(quote).select(
        "deposit_id",
        "account_id",
        "ts",
        "eur_amount",
        (F.col("eur_amount") * F.col("_rate")).alias("usdt_amount"),
    )
