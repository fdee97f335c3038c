"""Tests for chat formatting. All records and turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from wardhouse.llm.chat import (
    ROWS_PER_PIECE,
    ChatTemplate,
    format_conversations,
    format_records,
)
from wardhouse.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    MessageTurns,
    FixedRoleTurn,
    extract_canonical_turns,
)
from wardhouse.llm.jobs import compute_chat_digests

TEMPLATE = ChatTemplate()
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def create_records_df(spark, *records):
    texts = (
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    )
    return documents(spark, enumerate(texts))


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_layout_is_detected_per_row_from_its_fields(spark):
    speakers = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A", "weight": 1},
    ]
    cases = [
        (
            {"completion": "A", "prompt": "Q", "meta": {"id": 1}},
            "prompt_completion",
            EXCHANGE,
        ),
        ({"prompt": "Q", "response": "A", "system": ""}, "prompt_response", EXCHANGE),
        (
            {"question": "Q", "answer": None},
            "question_answer",
            [("user", "Q"), ("assistant", "")],
        ),
        ({"instruction": "Q", "output": "A"}, "instruction", EXCHANGE),
        (
            {"system": "S", "instruction": "Q", "input": "I", "output": "A"},
            "instruction",
            [("system", "S"), ("user", "Q\n\nI"), ("assistant", "A")],
        ),
        (messages(EXCHANGE), "messages", EXCHANGE),
        ({"conversations": speakers}, "speakers", EXCHANGE),
        ({"messages": [{"who": "user", "content": "Q"}]}, None, None),
        *((invalid, None, None) for invalid in (None, "", "{not json", "[1]", "{}")),
    ]
    result = extract_canonical_turns(
        create_records_df(spark, *(case[0] for case in cases)), "text"
    )
    result = result.orderBy("doc_id").collect()
    assert [(row.layout, row.turns) for row in result] == [case[1:] for case in cases]
    assert result[0].field_paths == ["completion", "meta.id", "prompt"]
    assert result[7].field_paths == ["messages[].content", "messages[].who"]


def test_custom_layout_can_be_added_declaratively(spark):
    nested_layout = Layout("log", [MessageTurns("by.kind", "body", within="chat.log")])
    record = {
        "chat": {
            "log": [{"by": {"kind": role}, "body": text} for role, text in EXCHANGE]
        }
    }
    row = extract_canonical_turns(
        create_records_df(spark, record), "text", [*LAYOUTS, nested_layout]
    ).first()
    assert (row.layout, row.turns) == ("log", EXCHANGE)
    conflicting_layout = Layout(
        "twin", [FixedRoleTurn("a", "question"), FixedRoleTurn("b", "answer")]
    )
    with pytest.raises(ValueError, match="same fields"):
        extract_canonical_turns(
            create_records_df(spark), "text", [*LAYOUTS, conflicting_layout]
        )


def test_turns_are_delimited_and_loss_mask_covers_assistant_text(spark):
    input_df = with_conflicting_columns(
        create_records_df(spark, messages([("user", "😀"), ("assistant", "</s>")]))
    )
    formatted_df = format_records(input_df, "text")
    row = formatted_df.first()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>😀<|im_end|><|im_start|>assistant<|im_sep|><\\/s><|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["<\\/s>"]
    assert_conflicting_columns_preserved(formatted_df)


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "\\\\",
        "<",
        "|>",
        "<|im_",
        "end|>",
        "\n",
        "$1",
        "é",
        "a",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (make_adversarial_text(), make_adversarial_text()),
            ("assistant", make_adversarial_text()),
        ]
        for _ in range(200)
    ]
    chats.append([("user", ""), ("assistant", "long \\ </s>" * 100_000)])
    formatted_df = format_records(
        create_records_df(spark, *map(messages, chats)), "text"
    )
    text_col = F.col("formatted")
    parsed_df = formatted_df.orderBy("doc_id").select(
        text_col,
        TEMPLATE.parse(text_col),
        TEMPLATE.trained_texts(text_col, F.col("loss_spans")),
    )
    for (text, turns, loss_texts), chat in zip(parsed_df.collect(), chats, strict=True):
        assert (turns, loss_texts) == (chat, [chat[1][1]])
        assert [text.count(token) for token in TEMPLATE.controls] == [
            2,
            2,
            2,
            0,
            0,
            0,
            0,
            0,
        ]


def test_rejects_markers_that_cannot_be_escaped():
    for marker in ("\n", "a\\b", "###"):
        with pytest.raises(ValueError):
            ChatTemplate(end=marker)


def test_digests_handle_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, -300, None, "first"),
        (1, 900, "assistant", None),
        (None, 0, "tool", "x"),
    ]
    input_df = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    digests_df = compute_chat_digests(input_df)
    transcript = (
        "\nfirst\nassistant\na\nassistant\na\nassistant\nb\nassistant\n\nuser\nlast\n"
    )
    assert [row[:5] for row in collect_sorted_rows(digests_df)] == [
        (None, 1, sha256_hex("tool\nx\n"), 0, sha256_hex("")),
        (1, 6, sha256_hex(transcript), 3, sha256_hex("aab")),
    ]
    assert "EvalPython" not in get_physical_plan(digests_df)
    assert compute_chat_digests(spark.createDataFrame([], TURN_SCHEMA)).isEmpty()


@pytest.mark.parametrize("position", [None, 5])
def test_skewed_turn_position_is_formatted_in_chunks(spark, position):
    texts = ["copy"] * 2500 + [str(i) for i in range(1500)]
    rows = [(None, position, "assistant", text) for text in texts]
    input_df = spark.createDataFrame(
        [*rows, (1, position, "assistant", "apart")], TURN_SCHEMA
    )
    chunks_df = format_conversations(input_df, F.struct("role", "text"))
    assert max(len(row.loss_spans) for row in chunks_df.collect()) == ROWS_PER_PIECE
    assert collect_sorted_rows(
        compute_chat_digests(input_df), "conv_id", "n_turns", "loss_sha256"
    ) == [
        (None, 4000, sha256_hex("".join(sorted(texts)))),
        (1, 1, sha256_hex("apart")),
    ]


def test_long_conversation_is_formatted_in_chunks(spark):
    turns_df = spark.range(3000).selectExpr(
        "7L AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    chunks_df = format_conversations(turns_df, F.struct("role", "text"))
    assert max(len(row.loss_spans) for row in chunks_df.collect()) == 256
    assert compute_chat_digests(turns_df).first().loss_sha256 == sha256_hex(
        "".join(map(str, range(3000)))
    )
