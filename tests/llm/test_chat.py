"""Tests for chat formatting. All conversation turns are synthetic."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ratewright.llm.chat import ChatFormat, format_conversations
from ratewright.sources.scratch import small_table
from tests.llm import corpus

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "<|says|>",
    "[INST]",
    "<|endoftext|>",
    "\\",
    "<",
    "/s>",
    " ",
    "\n",
    "word",
    "😀",
    "\x00",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def chat_format() -> ChatFormat:
    return ChatFormat()


@pytest.fixture(scope="module")
def json_format() -> ChatFormat:
    return ChatFormat(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(deadline=None)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "", "assistant<|says|>"]), TEXTS
        ),
        max_size=5,
    )
)
def test_turns_and_loss_targets_round_trip_for_any_content(chat_format, turns):
    formatted, token_ids, mask = chat_format.encode(turns)
    assert chat_format.decode_turns(token_ids) == turns
    assert chat_format.decode_learned(token_ids, mask) == "".join(
        text for role, text in turns if role == "assistant"
    )
    control_ids = chat_format.tokenizer.controls.values()
    assert (
        sum(token in control_ids for token in token_ids) == 3 * len(turns)
        and "[INST]" not in formatted
    )


@settings(deadline=None)
@given(
    turns=st.lists(st.tuples(st.sampled_from(["user", "assistant"]), TEXTS), max_size=5)
)
def test_tokenizer_file_formats_produce_same_tokens_and_masks(
    chat_format, json_format, turns
):
    (*from_ranks, rank_mask), (*from_json, json_mask) = chat_format.encode(
        turns
    ), json_format.encode(turns)
    assert from_ranks == from_json and rank_mask.tolist() == json_mask.tolist()
    assert json_format.decode_turns(from_json[1]) == turns


def test_tokens_of_split_character_share_offsets(chat_format):
    _, starts, ends = chat_format.tokenizer.encode("a😀 word</s>")
    assert list(zip(starts, ends, strict=True)) == [
        (0, 1),
        (1, 2),
        (1, 2),
        (2, 7),
        (7, 11),
    ]


def test_encodes_long_whitespace_run_without_truncation(chat_format):
    text = " " * 2_000_000 + "end"
    _, token_ids, mask = chat_format.encode([("assistant", text), ("user", "so")])
    assert chat_format.decode_learned(token_ids, mask) == text


def test_learn_closing_includes_end_of_turn_token_in_loss_mask():
    chat_format = ChatFormat(learn_closing=True)
    _, token_ids, mask = chat_format.encode(
        [("user", "hi"), ("assistant", "ho"), ("user", "so")]
    )
    assert chat_format.decode_learned(token_ids, mask) == "ho</s>"


def test_handles_edge_case_rows(spark, chat_format):
    long_text = corpus.random_text(0, 30_000)
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, -1, None, None),
    ]
    turns_df = small_table(
        spark, [*rows, (None, 0, "assistant", long_text)], TURNS_SCHEMA
    )
    formatted_df = format_conversations(
        turns_df.withColumns({"part": lit("extra"), "turns": lit(0)}), chat_format
    )
    assert {
        row.conv_id: chat_format.decode_turns(row.token_ids)
        for row in formatted_df.collect()
    } == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")],
        None: [("assistant", long_text)],
    }
    assert format_conversations(turns_df.limit(0), chat_format).collect() == []


def test_split_conversation_parts_concatenate_to_full_encoding(spark, chat_format):
    turns = [
        (("user", "assistant")[index % 2], f" turn {index} ") for index in range(95)
    ]
    rows = [(None, index * 1000, *turn) for index, turn in enumerate(turns)] + [
        (2, 0, "user", "short")
    ]
    parts = format_conversations(
        small_table(spark, rows, TURNS_SCHEMA), chat_format, max_turns=10
    ).collect()
    split_parts = sorted(
        (row for row in parts if row.conv_id is None), key=lambda row: row.part
    )
    assert len(parts) == 11 and [(row.part, row.n_parts) for row in split_parts] == [
        (part, 10) for part in range(10)
    ]
    formatted, token_ids, mask = chat_format.encode(turns)
    assert "".join(row.formatted for row in split_parts) == formatted
    assert [token for row in split_parts for token in row.token_ids] == token_ids
    assert [flag for row in split_parts for flag in row.loss_mask] == mask.tolist()
