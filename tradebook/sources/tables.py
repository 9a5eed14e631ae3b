"""Reading the raw Parquet tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw input table under ``root`` (``<root>/<name>.parquet``), fixed schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))
