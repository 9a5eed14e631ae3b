"""The historical USD rate list, kept as typed text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions import parse_decimal, parse_ts


def type_rate_lines(raw: DataFrame) -> DataFrame:
    """(ts, quote, usd_price) per line; unreadable dates and prices become null."""
    return raw.select(
        parse_ts("rate_date").alias("ts"),
        "quote",
        parse_decimal("usd_price").alias("usd_price"),
        "rate_date",
        F.col("usd_price").alias("usd_price_text"),
    )


def ingest_rate_file(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rates, quarantine): one USD rate per (second, quote asset).

    Repeated keys collapse to the largest readable price (null when none reads), so
    the rate table never multiplies the trades joined to it.
    """
    typed = type_rate_lines(raw)
    rates = (
        typed.filter(F.col("ts").isNotNull())
        .groupBy("ts", "quote")
        .agg(F.max("usd_price").alias("usd_rate"))
    )
    quarantine = typed.filter(F.col("ts").isNull()).select(
        "rate_date", "quote", "usd_price_text", F.lit("unreadable_date").alias("reason")
    )
    return rates, quarantine


def rate_key_conflicts(raw: DataFrame) -> DataFrame:
    """Rate keys written on more than one line, and whether their prices disagree."""
    typed = type_rate_lines(raw).filter(F.col("ts").isNotNull())
    return (
        typed.groupBy("ts", "quote")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("usd_price").isNull()).alias("n_blank"),
            F.count_distinct("usd_price").alias("n_distinct"),
            F.min("usd_price").alias("min_price"),
            F.max("usd_price").alias("max_price"),
        )
        .filter(F.col("n_rows") > 1)
    )
