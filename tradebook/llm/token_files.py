"""Counting the tokens of each document in flat token files that have no index.

A file is a sequence of little-endian token ids; one id ends a document. Blocks of a file are
searched independently, so that large files spread over many tasks. A document that begins in
one block and ends in a later one gets its length from a running maximum over the blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.llm.rows import map_rows
from tradebook.session import materialize

#: Tokens that are searched together.
BLOCK_TOKENS = 1 << 22

BLOCKS = pa.schema({"path": pa.string(), "block": pa.int64(), "ends": pa.list_(pa.int64())}.items())


def block_ends(rows: Iterator[tuple], separator: int, width: int, block_tokens: int) -> Iterator[tuple]:
    """Per block the positions in its file where a document ends."""
    for path, length, block in rows:
        store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
        first, total = block * block_tokens, length // width
        with store.open_input_file(name) as file:
            data = file.read_at(min(block_tokens, total - first) * width, first * width)
        tokens = np.frombuffer(data, f"<u{width}")
        ends = first + np.flatnonzero(tokens == separator)
        if first + len(tokens) == total and tokens[-1] != separator:
            ends = np.append(ends, total)  # the last document may lack its end
        yield path, block, ends.tolist()


def document_lengths(
    spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """A row for each document of the files in ``folder``: ``path``, ``start`` and ``n_tokens``.

    ``start`` counts tokens from the beginning of the file; the separator belongs to no document.
    Two separators in a row make an empty document. An empty file has none, and an incomplete id
    at the end of a file is left out.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").filter(F.col("length") >= width)
    last = F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    search = partial(block_ends, separator=separator, width=width, block_tokens=block_tokens)
    found = materialize(spark, map_rows(blocks.repartition("path", "block"), search, BLOCKS), "document_ends")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = found.select(
        "path", "block", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before) + 1, F.lit(0)).alias("begin")
    )
    starts = F.concat(F.array("begin"), F.transform("ends", lambda end: end + 1))
    document = F.explode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end")))
    return (
        found.join(begins, ["path", "block"])
        .select("path", document.alias("d"))
        .select("path", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
    )
