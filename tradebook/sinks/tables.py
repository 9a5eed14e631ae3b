"""Landing job outputs as Parquet tables in the shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tradebook.session import run_dir


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def land(spark: SparkSession, job: str, tables: dict[str, DataFrame], out_dir: str | None = None) -> dict[str, str]:
    """Write each table as Parquet under one fresh run folder of ``job``; name -> path."""
    target = out_dir or run_dir(spark, job)
    paths = {}
    for name, df in tables.items():
        path = f"{target}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append to the table at ``path`` only the rows whose ``key`` is not stored yet.

    Re-running with rows already present adds nothing, so a retried or repeated
    batch cannot duplicate the table. Returns the table after the append.
    """
    stored = read_if_written(spark, path)
    fresh = rows if stored is None else rows.join(stored.select(*key).distinct(), key, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)
