"""Telling most rows without a partner from the others before a join moves them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has this many 64-bit words at most, whatever the number of keys, so it can be broadcast.
SLOTS = 1 << 18


def _slot(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(SLOTS))


def _bit(key_hash: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int"))


def _filled_slots(key_hash: str, keys: DataFrame) -> DataFrame:
    column = F.col(key_hash)
    return keys.groupBy(_slot(column).alias("_slot")).agg(F.bit_or(_bit(column)).alias("_bits"))


def key_filter(key_hash: str, keys: DataFrame) -> np.ndarray:
    """The filter as an array for ``maybe_in``, of the same size for any number of keys."""
    filled = _filled_slots(key_hash, keys).toArrow()
    bits = np.zeros(SLOTS, np.int64)
    bits[filled["_slot"].to_numpy()] = filled["_bits"].to_numpy()
    return bits


def maybe_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` may be keys; false means surely not."""
    return (bits[(hashes >> 6) % len(bits)] >> (hashes & 63)) & 1 == 1


def mark_possible(rows: DataFrame, key_hash: str, keys: DataFrame) -> DataFrame:
    """Add ``possible``: false if ``keys`` surely lacks the row's 64-bit ``key_hash``.

    ``keys`` has a column of that name too. Many keys make the filter pass more rows than needed,
    but never fewer.
    """
    column = F.col(key_hash)
    return (
        rows.withColumn("_slot", _slot(column))
        .join(F.broadcast(_filled_slots(key_hash, keys)), "_slot", "left")
        .withColumn("possible", F.coalesce(F.col("_bits").bitwiseAND(_bit(column)) != 0, F.lit(False)))
        .drop("_slot", "_bits")
    )
