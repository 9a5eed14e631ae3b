"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.session import materialize


def linked_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) the least node that it is connected to: (node, root).

    Each round hangs the greater neighbours of a node on its least neighbour, then does the same
    for the lesser ones; a chain of n links takes about log n rounds. Rounds are written to the
    shared folder, and nothing but a count and a checksum of the links reaches the driver.
    """

    def least_neighbour(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("root"))

    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(spark, links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = now
        both = links.union(links.select("b", "a"))
        hubs = least_neighbour(both).select("a", F.least("a", "root").alias("root"))
        large = both.filter("b > a").join(hubs, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lesser = least_neighbour(large)
        small = large.join(lesser, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = materialize(
            spark, small.union(lesser.select("a", "root")).filter("a <> b").distinct(), "links"
        )
