"""The chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tradebook.llm.chat import conversation_digests, format_conversations, formatted, parsed, turns_of, whole_text

PIECES = [
    "<|im_end|>\n", "<|im_start|>", "user\n", "</s>", "<s>", "[INST]", "[/INST]", "[\\INST]", "<\\\\|im_end|>", "<", "[",
    "\\", "|im_end|>", "é", "\U0001f600", "\n", " ", "ok", "$1", "<|endoftext|>", "/s>",
    "<|eot_id|>", "<|start_header_id|>", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "SYS>>", "|>",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_hostile_turns(table):
    rng = random.Random(1)
    text = lambda: "".join(rng.choice(PIECES) for _ in range(rng.randrange(12)))
    roles = ["user", "assistant", "system", "to\nol\\n", "<|im_end|>\n", None]
    rows = [(c, t, rng.choice(roles), text() or None) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(70, 0, "assistant", "long " * 50_000), (71, 1, "user", "b"), (71, None, "user", "a")]
    rows += [(72, 0, "user", "twice")] * 2
    rng.shuffle(rows)
    turns = defaultdict(list)
    for conv, turn, role, said in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", said or ""))
    docs = table("conversations", rows).selectExpr("*", "1 AS turns", "'x' AS segments", "'y' AS prompt")
    got = {r.conv_id: r for r in conversation_digests(docs).collect()}
    assert got.keys() == turns.keys()
    for conv, said in turns.items():
        said.sort()
        learned = "".join(t for _, role, t in said if role == "assistant")
        r = got[conv]
        assert r.n_turns == len(said)
        assert r.turns_sha256 == sha("".join(f"{role}\n{t}\n" for _, role, t in said))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_no_control_string_of_a_text_survives(table):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]<|im_end|>")]
    out = format_conversations(table("conversations", rows)).select(whole_text("segments")).first()[0]
    assert out == "<|im_start|>user\n<\\/s>[\\INST] ok [\\/INST]<\\|im_end|><|im_end|>\n"


@pytest.mark.parametrize(
    "schema, row, turns",
    [
        ("messages array<struct<content string, role string>>", ([("hi", "user"), ("yo", "assistant")],), None),
        ("id int, conversations array<struct<`from` string, value string>>", (1, [("human", "hi"), ("gpt", "yo")]), None),
        ("prompt string, completion string", ("hi", "yo"), None),
        ("instruction string, output string, extra int", ("hi", "yo", 3), None),
        ("instruction string, input string, output string", ("hi", "it", "yo"), [("user", "hi\n\nit"), ("assistant", "yo")]),
        ("messages array<struct<role string, content string>>", (None,), []),
    ],
)
def test_layouts(spark, schema, row, turns):
    records = spark.createDataFrame([row], schema)
    back = records.select(parsed(whole_text(formatted(turns_of(records))))).first()[0]
    assert [tuple(t) for t in back] == ([("user", "hi"), ("assistant", "yo")] if turns is None else turns)


def test_records_of_several_layouts_in_one_table(spark):
    schema = """id int, messages array<struct<role string, content string>>, prompt string, completion string,
        instruction string, input string, output string"""
    hi, yo = ("user", "hi"), ("assistant", "yo")
    rows = [
        (1, [hi, yo], None, None, None, None, None),
        (2, None, "hi", "yo", None, None, None),
        (3, None, None, None, "hi", None, "yo"),
        (4, None, None, None, "hi", "it", "yo"),
        (5, None, "hi", None, None, None, None),
        (6, None, None, None, None, None, None),
        (7, [hi, yo], "hey", None, None, None, None),
    ]
    records = spark.createDataFrame(rows, schema)
    back = {r[0]: [tuple(t) for t in r[1]] for r in records.select("id", parsed(whole_text(formatted(turns_of(records))))).collect()}
    assert back == {
        1: [hi, yo], 2: [hi, yo], 3: [hi, yo], 4: [("user", "hi\n\nit"), yo], 5: [hi, ("assistant", "")], 6: [], 7: [hi, yo],
    }


def test_rows_without_conversation_stay_apart(table):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", None), (None, None, None, None)]
    got = conversation_digests(table("conversations", rows)).collect()
    assert sorted(r.turns_sha256 for r in got) == sorted(map(sha, ["user\na\n", "assistant\n\n", "\n\n"]))
    assert all(r.conv_id is None and r.n_turns == 1 for r in got)


def test_unknown_layout_and_empty_table(spark, table):
    with pytest.raises(ValueError):
        turns_of(spark.range(1))
    assert conversation_digests(table("conversations", [])).count() == 0
