"""Mixing the sources of a corpus to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.llm.rows import read_table
from tradebook.session import materialize

#: Weights of the sources in the order of their names; they start again after the last.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MAX_COPIES = 3
SEED = 17
#: Steps in which a source's share of extra copies can be set.
DRAWS = 4096


def word_count(text: F.Column) -> F.Column:
    """Runs of characters other than space and the ASCII controls 9 to 13; 0 for a null text."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("bigint")


def draw() -> F.Column:
    """A document's lot: the same in every run, spread evenly over 0 to ``DRAWS`` - 1."""
    return F.pmod(F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("text")), F.lit(DRAWS))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw().alias("draw"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source its words and the words that the mix should take of it.

    The targets share all words by weight. None exceeds ``MAX_COPIES`` times its source; what
    is left over goes to the other sources by weight. In order of words per weight, the sources
    at their limit come first, so that one running sum finds the level that all others reach.
    The windows below see one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limits = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1))
        .withColumn("limit", MAX_COPIES * F.col("source_size"))
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    heavier = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max(F.when(F.col("limit") > F.col("weight") * F.col("share"), F.col("share"))).over(everything)
    return (
        limits.withColumn("share", left / heavier)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * level))
        .select("source", "source_size", "target")
    )


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source the copies that every document gets, and the lots below which it gets one more.

    The fractional part of target / size is the probability of the extra copy. The border is put
    where the lots drawn so far hold that fraction of the source's words, not of its documents,
    so that a few long documents don't carry a source off its target.
    """
    targets = source_targets(sizes, weights).withColumn(
        "copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    lots = sizes.groupBy("source", "draw").agg(F.sum("size").alias("words"))
    drawn = F.sum("words").over(Window.partitionBy("source").orderBy("draw"))
    wanted = F.col("target") - F.col("copies") * F.col("source_size")
    same_source = F.col("lots.source").eqNullSafe(F.col("targets.source"))
    # A lot is in if more than half of its words fit below the target.
    borders = (
        lots.withColumn("drawn", drawn)
        .alias("lots")
        .join(targets.alias("targets"), same_source)
        .groupBy("targets.source")
        .agg(F.max(F.when(F.col("drawn") - F.col("words") / 2 < wanted, F.col("draw") + 1)).alias("border"))
    )
    return (
        targets.alias("targets")
        .join(borders.alias("borders"), F.col("targets.source").eqNullSafe(F.col("borders.source")), "left")
        .select("targets.*", F.coalesce("border", F.lit(0)).alias("border"))
    )


def copies() -> F.Column:
    extra = F.when(F.col("draw") < F.col("rates.border"), 1).otherwise(0)
    return F.least(F.col("rates.copies") + extra, F.lit(MAX_COPIES))


def planned_copies(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, its source's size and target, ``copies`` and ``taken`` words.

    A null source is a source of its own, named last. A null or empty text has no words. Equal
    rows get the same lot. A source without words has the target 0.
    """
    sizes = materialize(spark, document_sizes(docs), "document_sizes")
    rates = materialize(spark, source_rates(sizes, weights), "source_rates").alias("rates")
    return (
        sizes.alias("sizes")
        .join(rates, F.col("sizes.source").eqNullSafe(F.col("rates.source")))
        .select("doc_id", "size", "source_size", "target", copies().alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix_documents(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    rates = materialize(spark, source_rates(document_sizes(docs), weights), "source_rates").alias("rates")
    return (
        docs.select(F.struct("*").alias("row"), draw().alias("draw"))
        .join(rates, F.col("row.source").eqNullSafe(F.col("rates.source")))
        .select("row", F.explode(F.array_repeat(F.lit(1), copies().cast("int"))))
        .select("row.*")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return planned_copies(spark, read_table(spark, data_dir, "documents"))
