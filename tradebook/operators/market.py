"""The market table: latest ticker snapshot plus USDT prices derived through bridge routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.sources.responses import latest_snapshot

MARKET_COLS = ("pair", "coin", "quote", "last_price", "change_24h_pct", "derived")


def combine_changes(a, b, change: str):
    """24-hour change of a two-leg price. ``product`` multiplies the two percentages, the
    market table's rule (10 and 20 give 200); ``compound`` compounds them (32)."""
    if change == "product":
        return a * b
    if change == "compound":
        return F.lit(100.0) * ((F.lit(1.0) + a / 100.0) * (F.lit(1.0) + b / 100.0) - F.lit(1.0))
    raise ValueError(f"unknown change rule {change!r}")


def derive_cross_rates(snapshot: DataFrame, routes: DataFrame, change: str = "product") -> DataFrame:
    """USDT pairs for bridged coins: price(coin+via) * price(via+USDT).

    No row when a leg pair is missing or when coin+USDT is already listed.
    """
    r = routes.select("coin", "via")
    snap = snapshot.select("pair", "last_price", "change_24h_pct")
    leg1 = snap.select(F.col("pair").alias("_p1"), F.col("last_price").alias("_l1"), F.col("change_24h_pct").alias("_c1"))
    leg2 = snap.select(F.col("pair").alias("_p2"), F.col("last_price").alias("_l2"), F.col("change_24h_pct").alias("_c2"))
    derived = (
        r.join(leg1, F.concat("coin", "via") == F.col("_p1"))
        .join(leg2, F.concat("via", F.lit("USDT")) == F.col("_p2"))
        .select(
            F.concat("coin", F.lit("USDT")).alias("pair"),
            "coin",
            F.lit("USDT").alias("quote"),
            (F.col("_l1") * F.col("_l2")).alias("last_price"),
            combine_changes(F.col("_c1"), F.col("_c2"), change).alias("change_24h_pct"),
            F.lit(True).alias("derived"),
        )
    )
    return derived.join(snap.select("pair"), "pair", "left_anti")


def build_market_table(ticker: DataFrame, routes: DataFrame, change: str = "product") -> DataFrame:
    """Latest snapshot rows (derived false) plus bridge-derived USDT pairs (derived true).

    The snapshot is one saved response, so its size is bounded by one response body.
    """
    snapshot = latest_snapshot(ticker)
    listed = snapshot.select(
        "pair", "coin", "quote", "last_price", "change_24h_pct", F.lit(False).alias("derived")
    )
    return listed.unionByName(derive_cross_rates(snapshot, routes, change))
