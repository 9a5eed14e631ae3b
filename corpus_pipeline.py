"""From raw documents to a training mix: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.llm import decontamination, line_dedup, mixing, near_duplicates, quality_rules
from tradebook.llm.rows import read_table
from tradebook.session import materialize


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that many of them share."""
    return line_dedup.remove_shared_lines(spark, docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, linked from 80 % on."""
    return near_duplicates.keep_one_of_each(spark, docs, 80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.keep_clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(spark, docs)


STAGES = [
    ("quality rules", good_quality),
    ("line deduplication", without_shared_lines),
    ("near deduplication", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result is written, so that a lost executor costs one stage at most."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
