"""Session helpers: building a session, locating shared work folders, writing intermediate tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tradebook", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (AQE on, UTC clock)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it, never to a machine-local
    temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder from the session settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = shared_dir(spark)
    sc.setCheckpointDir(base + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/tradebook/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared folder and
    read it back.

    Cuts the lineage of a result that several branches of a job reuse: the branches
    read compact columnar files (with column pruning) instead of recomputing the
    upstream, and a lost executor only costs a re-read.
    """
    path = run_dir(spark, f"stage/{name}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def gather(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the rows of each ``key`` in one task, for keys whose few rows become very many there.

    Unlike a plain ``repartition`` it keeps the session's number of partitions, however small they are now.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
