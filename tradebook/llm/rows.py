"""Running a plain Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that leave a task together, and characters or list items; a row with more leaves alone.
BATCH_ROWS, BATCH_ITEMS = 5_000, 1 << 24

SPARK_TYPES = {
    pa.int64(): "bigint",
    pa.int32(): "int",
    pa.float64(): "double",
    pa.bool_(): "boolean",
    pa.string(): "string",
    pa.binary(): "binary",
}


def spark_type(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"array<{SPARK_TYPES[kind.value_type]}>"
    return SPARK_TYPES[kind]


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema) -> DataFrame:
    """Apply ``function`` to the stream of a partition's rows; it yields the result's rows.

    Rows go through one at a time, so a task holds one batch of input and one of output.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    yield from zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))

        def packed(some: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*some), schema.types)], schema=schema
            )

        some, items = [], 0
        for row in function(rows()):
            size = sum(len(value) for value in row if hasattr(value, "__len__"))
            if some and (len(some) == BATCH_ROWS or items + size > BATCH_ITEMS):
                yield packed(some)
                some, items = [], 0
            some.append(row)
            items += size
        if some:
            yield packed(some)

    return df.mapInArrow(run, ", ".join(f"`{f.name}` {spark_type(f.type)}" for f in schema))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text as UTF-8 bytes, so that no other column's name or value matters."""
    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
