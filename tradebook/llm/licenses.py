"""Finding licence notices in texts, also where they were slightly reworded.

Windows of a text, as long as a notice and overlapping by three quarters, are compared with it by
MinHash. Each band is a single value, so that a window which shares half of its shingles with a
notice agrees with it on one of ``BANDS`` in 99.9 % of the cases. The share of the notice's
shingles that are really there decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.llm.license_texts import NOTICES, SHORT_FORMS
from tradebook.llm.rows import read_table
from tradebook.llm.words import IN_PLAIN_WORD, SHINGLE_WORDS, windows, word_hashes

BANDS = 12
#: Percent of a notice's shingles that a text needs.
CONTAINED = 80

_random = np.random.default_rng(6)
_MASKS = _random.integers(0, 1 << 63, (BANDS, 1), dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, (BANDS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIEVE = 1 << 16
#: The bits of a shingle that tell at once that most of them are in no notice.
_ANY = np.uint64((1 << 20) - 1)


def window_minima(shingles: np.ndarray, size: int) -> tuple[int, np.ndarray]:
    """The stride of the windows of ``size`` shingles, and per band and window the least hash."""
    blocks = min(4, size)
    stride = size // blocks
    bands = slice(None) if size > 1 else slice(1)  # all bands of a single shingle say the same
    n = max(len(shingles) // stride - blocks + 1, 0)
    least = np.full((len(_MASKS[bands]), n), ~np.uint64(0))
    for band, (mask, factor) in enumerate(zip(_MASKS[bands, 0], _FACTORS[bands, 0])):
        hashes = (shingles[: len(shingles) // stride * stride] ^ mask) * factor
        parts = hashes.reshape(-1, stride).min(axis=1) if stride > 1 else hashes
        for k in range(blocks if n else 0):
            np.minimum(least[band], parts[k : k + n], out=least[band])
    return stride, least


class Notices:
    """Licence notices by the width of their shingles and their length, ready to be looked up."""

    def __init__(self, notices: tuple[tuple[str, str], ...] = NOTICES + SHORT_FORMS):
        self.by_width, self.shingles = {}, {}
        for name, text in notices:
            words = word_hashes(text.encode(), in_word=IN_PLAIN_WORD)
            width = min(len(words), SHINGLE_WORDS)
            own = windows(words, width)
            known, by_size = self.by_width.setdefault(width, (np.zeros(int(_ANY) + 1, bool), {}))
            known[own & _ANY] = True
            self.shingles[width] = np.union1d(self.shingles.get(width, own), own)
            sieve, some = by_size.setdefault(len(own), (np.zeros((BANDS, _SIEVE), bool), []))
            _, least = window_minima(own, len(own))
            for band, values in enumerate(least):
                sieve[band, values % _SIEVE] = True
            some.append((name, np.unique(own)))

    def find(self, text: bytes) -> list[dict]:
        """Per licence the percentage of its best notice that the text holds, and where in words.

        Only windows around enough shingles of some notice are hashed; no others can hold one.
        """
        words, best = word_hashes(text, in_word=IN_PLAIN_WORD), {}
        for width, (known, by_size) in self.by_width.items():
            own = windows(words, width)
            hits = np.flatnonzero(known[own & _ANY])
            hits = hits[np.isin(own[hits], self.shingles[width])] if len(hits) else hits
            for size, (sieve, notices) in by_size.items() if len(hits) else ():
                some = hits[np.isin(own[hits], np.concatenate([notice for _, notice in notices]))]
                needed = min(len(notice) for _, notice in notices) * CONTAINED / 100
                enough = np.searchsorted(some, some + 2 * size) - np.arange(len(some)) >= needed
                some = some[enough]
                for near in np.split(some, np.flatnonzero(np.diff(some) > 2 * size + 64) + 1) if len(some) else ():
                    start = max(0, int(near[0]) - size)
                    for name, contained, at in matches(own[start : near[-1] + 3 * size], size, sieve, notices):
                        best[name] = max(best.get(name, (0, 0)), (contained, -start - at))
        return [{"license": name, "contained": c, "first_word": -at} for name, (c, at) in sorted(best.items())]


def matches(shingles: np.ndarray, size: int, sieve: np.ndarray, notices: list) -> Iterator[tuple[str, int, int]]:
    """Notices of ``size`` shingles that windows contain: the name, the percentage and the first shingle."""
    # The last shingle again and again, so that windows also reach over the end of the text.
    stride, least = window_minima(np.concatenate([shingles, np.repeat(shingles[-1:], size)]), size)
    near = np.zeros(least.shape[1], bool)
    for band, values in enumerate(least):
        near |= sieve[band, values % _SIEVE]
    for at in np.flatnonzero(near) * stride:
        first = max(0, int(at) - stride)
        region = shingles[first : at + size + stride]
        for name, notice in notices:
            there = np.isin(region, notice)
            contained = 100 * len(np.unique(region[there])) // len(notice)
            if contained >= CONTAINED:
                yield name, contained, first + int(there.argmax())


def licenses_in(text: Column, notices: Notices) -> Column:
    fields = [("license", T.StringType(), pa.string()), ("contained", T.LongType(), pa.int64()), ("first_word", T.LongType(), pa.int64())]

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind, _ in fields])))
    def search(texts: pa.Array) -> pa.Array:
        found = [notices.find(t.as_py() or b"") for t in texts]
        return pa.array(found, pa.list_(pa.struct([(name, kind) for name, _, kind in fields])))

    return search(text.cast("binary"))


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES + SHORT_FORMS) -> DataFrame:
    """A row for each row of ``docs`` and licence whose notice it holds; none for a null or empty text."""
    found = docs.select("doc_id", F.explode(licenses_in(F.col("text"), Notices(notices))).alias("found"))
    return found.select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return find_licenses(read_table(spark, data_dir, "documents"))
