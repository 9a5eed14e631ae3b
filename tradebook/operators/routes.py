"""USDT prices through chains of listed pairs (breadth-first over each snapshot's pairs).

Every listed pair ``COINQUOTE`` at price ``p`` links QUOTE to COIN (``x p``) and COIN to
QUOTE (``/ p``). Starting from USDT at 1, each hop joins the newly priced coins of
every snapshot to the pair edges and keeps, per (snapshot, coin), the first hop that
reaches it (ties: the smallest route). Each hop is one distributed join; the loop ends
when a hop prices nothing new. The frontier is checkpointed to the shared folder each
hop so the plan does not grow with the number of hops.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.session import ensure_checkpoint_dir


def pair_edges(ticker: DataFrame) -> DataFrame:
    listed = ticker.filter(
        F.col("coin").isNotNull() & (F.col("coin") != "") & F.col("quote").isNotNull() & (F.col("last_price") > 0)
    )
    forward = listed.select(
        "response_id", F.col("quote").alias("src"), F.col("coin").alias("dst"), F.col("last_price").alias("factor"), "pair"
    )
    backward = listed.select(
        "response_id", F.col("coin").alias("src"), F.col("quote").alias("dst"), (F.lit(1.0) / F.col("last_price")).alias("factor"), "pair"
    )
    return forward.unionByName(backward)


def multi_hop_prices(ticker: DataFrame, root_asset: str = "USDT") -> DataFrame:
    """(response_id, fetched_at, coin, usdt_price, hops, route) for every coin reachable
    from ``root_asset`` in each snapshot, by any number of hops. Each hop prices new coins
    or is the last, so the loop ends."""
    spark = ticker.sparkSession
    ensure_checkpoint_dir(spark)
    edges = pair_edges(ticker).checkpoint()
    snaps = ticker.select("response_id", "fetched_at").distinct()
    frontier = snaps.select(
        "response_id",
        F.lit(root_asset).alias("coin"),
        F.lit(1.0).alias("usdt_price"),
        F.lit(0).alias("hops"),
        F.array().cast("array<string>").alias("route"),
    )
    known = frontier.checkpoint()
    frontier = known
    for hop in count(1):
        cand = frontier.join(edges, (frontier["response_id"] == edges["response_id"]) & (F.col("coin") == F.col("src"))).select(
            frontier["response_id"],
            F.col("dst").alias("coin"),
            (F.col("usdt_price") * F.col("factor")).alias("usdt_price"),
            F.lit(hop).alias("hops"),
            F.concat(F.col("route"), F.array(F.col("pair"))).alias("route"),
        )
        fresh = cand.join(known.select("response_id", "coin"), ["response_id", "coin"], "left_anti")
        best = fresh.groupBy("response_id", "coin").agg(
            F.min_by(F.struct("usdt_price", "hops", "route"), F.col("route")).alias("b")
        ).select("response_id", "coin", "b.usdt_price", "b.hops", "b.route").checkpoint()
        if best.isEmpty():
            break
        known = known.unionByName(best).checkpoint()
        frontier = best
    return known.filter(F.col("hops") > 0).join(snaps, "response_id").select(
        "response_id", "fetched_at", "coin", "usdt_price", F.col("hops").cast("int").alias("hops"), "route"
    )
