"""Exact round-trip tests for chat formatting. All turns defined here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, size

from shelfscore.llm import queries
from shelfscore.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from shelfscore.operators.reshape import literal_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_no_python_udfs, read_rows

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
HEADER_TEMPLATE = ChatTemplate("<|header|>", "<|/header|>\n\n", "<|more|>", "<|done|>")


def make_turns_df(spark, rows):
    extra_columns = {name: lit(0) for name in ("id", "turns", "segment", "messages")}
    return (
        literal_table(spark, rows, TURNS_SCHEMA)
        .withColumns(extra_columns)
        .repartition(3)
    )


def compute_expected_digests(rows):
    turns_by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conversation[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in turns_by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "b😀"),
        (1, 0, "user", "hi <|x"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", None),
    ]
    formatted_df = format_chats(make_turns_df(spark, rows))
    chat = formatted_df.first()
    assert chat.text == (
        "<|im_start|>user\nhi <\\|x<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b😀<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "a",
        "b😀",
    ] and chat.n_messages == 3
    assert_no_python_udfs(formatted_df)


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(3)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "😀",
        "$1",
        "<|line_break|>",
        *vars(template).values(),
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(6)
        ]
        for _ in range(100)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    parsed_df = format_chats(make_turns_df(spark, rows), template).select(
        "conv_id",
        parse_turns(col("text"), template),
        extract_loss_texts(col("text"), col("loss_spans")),
    )
    for (_, turns, loss_texts), chat in zip(
        sorted(parsed_df.collect()), chats, strict=True
    ):
        assert list(map(tuple, turns)) == chat
        assert loss_texts == [text for role, text in chat if role == "assistant"]


def test_query_handles_sample_and_edge_case_rows(spark, sample_dir):
    rows = [
        *read_rows(sample_dir, "conversations", *TURNS_SCHEMA),
        *[(-2, 0, "assistant", "twice")] * 2,
        (-2, 0, None, None),
        (-2, None, "assistant", "unnumbered"),
        (-2, -5, "user", "é" * 300_000),
        (None, 0, "assistant", ""),
        *(
            (-3, turn, ("user", "assistant")[turn % 3 > 0], str(turn))
            for turn in range(3000)
        ),
    ]
    result_df = queries.chat_round_trip(make_turns_df(spark, rows))
    assert_same_rows(
        result_df.drop("formatted_chars", "n_messages"), compute_expected_digests(rows)
    )


def test_splits_long_conversation_into_segments(spark):
    segments_df = format_chats(
        make_turns_df(spark, [(1, turn, "user", "x") for turn in range(25)]),
        turns_per_segment=10,
    )
    assert_same_rows(
        segments_df.select("segment", size(parse_turns(col("text")))),
        [(0, 10), (1, 10), (2, 5)],
    )


def test_handles_empty_input_and_rejects_unsafe_template(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(start="### ")
