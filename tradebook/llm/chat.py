"""Chat records of many layouts as training text with a loss mask.

The nested field paths of a table tell which layouts it can hold. The fields that a record fills are
hashed, and the hash selects how they become turns. Every turn then has one form: ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new line.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts a model learns to write.
LEARNED = "assistant"

#: Strings that tokenizers of common chat models turn into control tokens, without their first character < or [.
CONTROL = r"\|[A-Za-z0-9_]+\|>|/?s>|bos>|eos>|(?:start|end)_of_turn>|/?INST\]|</?SYS>>"

#: Field paths of a layout, and its turns as SQL. The first one that a record fills wins.
LAYOUTS = {
    ("messages[].role", "messages[].content"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"): """transform(conversations, m -> struct(
        CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))""",
    ("role", "text"): "array(struct(role, text))",
    ("instruction", "input", "output"): """array(
        struct('user' AS role, concat_ws('\n\n', instruction, nullif(input, '')) AS text),
        struct('assistant' AS role, output AS text))""",
    ("instruction", "output"): """array(
        struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))""",
    ("prompt", "completion"): """array(
        struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))""",
}


def field_paths(kind: T.DataType, path: str = "") -> Iterable[str]:
    """The paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        for field in kind:
            yield from field_paths(field.dataType, f"{path}.{field.name}".lstrip("."))
    elif isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def fingerprint(columns: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(columns)).encode()).hexdigest()


def columns_of(paths: Iterable[str]) -> set[str]:
    return {re.split(r"[.\[]", path)[0] for path in paths}


def layout_of(filled: set[str], layouts: list[tuple[str, ...]]) -> tuple[str, ...]:
    """The first layout whose columns are all filled, or else the one with most of them."""
    for paths in layouts:
        if columns_of(paths) <= filled:
            return paths
    return max(layouts, key=lambda paths: len(columns_of(paths) & filled))


def turns_of(records: DataFrame) -> Column:
    """The turns of each record, an array of (role, text), by the layout whose columns it fills.

    A table can hold records of several layouts. Columns that no layout names make no difference.
    A table of no known layout raises ``ValueError``.
    """
    found = set(field_paths(records.schema))
    layouts = [paths for paths in LAYOUTS if found.issuperset(paths)]
    if not layouts:
        raise ValueError(f"no layout for the fields {sorted(found)}")
    columns = sorted(set().union(*map(columns_of, layouts)))
    marks = {}
    for n in range(len(columns) + 1):
        for filled in combinations(columns, n):
            marks.setdefault(layout_of(set(filled), layouts), []).append(fingerprint(filled))
    own = F.sha2(F.concat_ws("\n", *(F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns)), 256)
    return F.coalesce(*(F.when(own.isin(some), F.expr(LAYOUTS[paths])) for paths, some in marks.items()))


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, and one more where some are."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def formatted(turns: Column) -> Column:
    """The training text in segments of (text, learned); only an assistant's texts are learned.

    A null role or text is empty. A new line in a role is written ``\\n`` and a backslash ``\\b``.
    """

    def one(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        name = F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))
        return F.array(
            segment(F.concat(F.lit(START), name, F.lit("\n")), F.lit(False)),
            segment(escaped(text), role == LEARNED),
            segment(F.lit(END), F.lit(False)),
        )

    return F.flatten(F.transform(F.coalesce(turns, F.array()), one))


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")


def parsed(text: Column) -> Column:
    """The turns back from the training text, with their own roles and texts."""

    def one(turn: Column) -> Column:
        name = F.substring_index(turn, "\n", 1)
        role = F.replace(F.replace(name, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))
        return F.struct(
            unescaped(F.substr(role, F.lit(len(START) + 1))).alias("role"),
            unescaped(F.substr(turn, F.length(name) + 2)).alias("text"),
        )

    turns = F.split(text, END.replace("|", r"\|"))
    return F.transform(F.filter(turns, lambda t: t != ""), one)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Per ``conv_id`` the ``segments`` of the whole conversation, from rows that hold its parts.

    Rows follow each other by ``turn``, null first, and then by their text; repeated rows all
    count. Every row without ``conv_id`` is a conversation of its own.
    """
    part = F.struct("turn", formatted(turns_of(rows)).alias("segments"))
    return (
        rows.select("conv_id", part.alias("part"), F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone"))
        .groupBy("conv_id", "alone")
        .agg(F.flatten(F.sort_array(F.collect_list("part"))["segments"]).alias("segments"))
        .drop("alone")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe them as read back from the training text."""
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(rows)
        .select("conv_id", whole_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
        .select("*", parsed(F.col("text")).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("text").cast("bigint").alias("formatted_chars"),
        )
    )
