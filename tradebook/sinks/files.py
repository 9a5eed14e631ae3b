"""Writing tables: multi-format export and the date-stamped daily report bundle.

Writes go through Spark's commit protocol, so a lost executor only retries its tasks
and never leaves half a table visible.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_FORMATS = ("csv", "txt", "parquet")


def resolve_formats(name: str, formats) -> tuple[str, list[str]]:
    """(base name, formats). A name with exactly one dot supplies the format and
    overrides ``formats``. Formats are case-insensitive; an unknown one, or none at
    all, raises ``ValueError`` before anything is written."""
    if name.count(".") == 1:
        base, ext = name.split(".")
        wanted = [ext]
    else:
        base, wanted = name, [formats] if isinstance(formats, str) else list(formats or [])
    if not wanted:
        raise ValueError(f"no output format given for {name!r}")
    lowered = [f.lower() for f in wanted]
    unknown = [f for f in lowered if f not in EXPORT_FORMATS]
    if unknown:
        raise ValueError(f"unknown export format(s) {unknown}; expected one of {EXPORT_FORMATS}")
    return base, list(dict.fromkeys(lowered))


def write_table(df: DataFrame, out_dir: str, name: str, formats=("parquet",), mode: str = "errorifexists") -> dict[str, str]:
    """Write ``df`` once per format under ``out_dir``; returns format -> path.

    csv and txt are ';'-separated text with a header line. An existing output is an
    error unless ``mode`` says otherwise.
    """
    base, fmts = resolve_formats(name, formats)
    paths = {}
    for fmt in fmts:
        path = f"{out_dir.rstrip('/')}/{base}.{fmt}"
        writer = df.write.mode(mode)
        if fmt == "parquet":
            writer.parquet(path)
        else:
            writer.option("sep", ";").option("header", True).csv(path)
        paths[fmt] = path
    return paths


def publish_table(df: DataFrame, out_dir: str, name: str, stamp: str, order: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` under ``<out_dir>/<name>/report_date=<stamp>`` and return it as written; its files are
    sorted by ``order`` (within partitions, no shuffle).

    Only the stamped day's folder is replaced, also by an empty table, so rerunning a day
    is idempotent and other days stay untouched.
    """
    path = f"{out_dir.rstrip('/')}/{name}/report_date={stamp}"
    if order:
        df = df.sortWithinPartitions(*order)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_published(tables: dict[str, DataFrame], stamp: str) -> DataFrame:
    """(table_name, report_stamp, row_count) of written tables."""
    counts = [
        written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(stamp).alias("report_stamp"), "row_count"
        )
        for name, written in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_report_tables(
    spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, stamp: str, order: dict[str, list[str]] | None = None
) -> DataFrame:
    """Publish each table for the day ``stamp``, sorted by its columns in ``order``, and count what was written."""
    written = {name: publish_table(df, out_dir, name, stamp, (order or {}).get(name, ())) for name, df in tables.items()}
    return count_published(written, stamp)
