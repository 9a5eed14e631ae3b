"""Finding credentials in texts: known forms, and strings that their surroundings don't explain.

A string near a word such as "secret" is compressed behind the text around it, by a compressor
primed with common identifiers. Names and prose add few bytes that way; a random key adds about
as many as it has characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.llm.rows import read_table

#: Kind, pattern, the group whose length counts, and its least length.
FORMS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
    ),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)
NOVEL = "novel"

#: A value ends at "=", so that the name before it counts as its surroundings. Shorter ones stand alone,
#: or parts of paths, host names and identifiers would be among them.
CANDIDATE = re.compile(
    r"[A-Za-z0-9+/_.-]{20,}={0,2}|(?<![A-Za-z0-9+/_.-])[A-Za-z0-9]{12,19}(?![A-Za-z0-9+/_-]|\.[A-Za-z0-9])={0,2}"
)
#: Words alone are no keys, nor are numbers, though a short text around them may not explain them.
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
SENSITIVE = re.compile("secret|token|passw|pwd|credential|auth|bearer|private|api|key", re.ASCII | re.IGNORECASE)
#: Characters before a candidate where a sensitive word counts, and those on each side that explain it.
NEAR, AROUND = 48, 200
#: Compressed bytes that a character of a secret adds at least.
NOVELTY = 0.72

#: Identifiers and values that surround credentials in code and settings.
IDENTIFIERS = """
access_key access_token account api_key application attribute authorization base64 bearer bucket
certificate client_id client_secret config configuration connection credentials database default
description development document element endpoint environment example exception factory function
getAttribute handler header hostname https://www.example.com/index.html identifier import index
instance interface localhost manager message namespace number object option parameter password
private_key production property protocol provider public_key reference region registry repository
request resource response return secret_key server service session_id setAttribute setting signature
source string template timestamp undefined user_name username utf-8 validation value variable version
"""

SPANS = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def novelty(compressor: zstandard.ZstdCompressor, candidate: str, around: str) -> float:
    """Compressed bytes that the candidate adds to its surroundings, for each of its own."""
    known, new = around.encode(), candidate.encode()
    return (len(compressor.compress(known + new)) - len(compressor.compress(known))) / len(new)


def known_forms(text: str) -> list[tuple[int, int, str, int]]:
    """Spans as (start, place of the kind, kind, end). A match that is too short is passed over whole."""
    return sorted(
        (m.start(), place, kind, m.end())
        for place, (kind, pattern, group, least) in enumerate(FORMS)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    )


def novel_strings(text: str, compressor: zstandard.ZstdCompressor) -> list[tuple[int, int, str, int]]:
    found = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if DIGIT.search(m[0]) and LETTER.search(m[0]) and SENSITIVE.search(text, max(0, start - NEAR), start):
            around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
            if novelty(compressor, m[0], around) >= NOVELTY:
                found.append((start, len(FORMS), NOVEL, end))
    return found


def secrets_in(text: str, compressor: zstandard.ZstdCompressor) -> list[tuple[str, int, int]]:
    """All spans by start, as (kind, start, end) in code points; novel strings only where no known form is."""
    known = known_forms(text)
    starts = [start for start, *_ in known]
    reached = [0, *accumulate((end for *_, end in known), max)]  # the furthest end of the first spans
    novel = [s for s in novel_strings(text, compressor) if reached[bisect_left(starts, s[3])] <= s[0]]
    return [(kind, start, end) for start, _, kind, end in sorted(known + novel)]


@F.arrow_udf(T.ArrayType(SPANS))
def secret_spans(texts: pa.Array) -> pa.Array:
    """Where a text holds secrets; none for a null or empty one."""
    identifiers = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=identifiers, write_content_size=False)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = [secrets_in(text.as_py() or "", compressor) for text in texts]
    return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in rows], kind)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and its ``secrets``, an array of (kind, start, end)."""
    return docs.select("doc_id", secret_spans("text").alias("secrets"))


def listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count(kind) for kind, *_ in FORMS),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != NOVEL)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
