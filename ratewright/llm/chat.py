"""Encode conversations as token sequences with a loss mask.

Each conversation is rendered in full and tokenized once, recording character offsets. The spans of the turns to
train on are then mapped to tokens by binary search over those offsets. This guarantees that the tokens match what
the model sees later, which tokenizing turn by turn does not.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from ratewright.errors import SettingsError
from ratewright.llm.batches import make_text_udf
from ratewright.llm.columns import broadcast_if_few_rows, empty_if_null
from ratewright.llm.vocabularies import read_vocabulary
from ratewright.operators.ordering import with_row_number
from ratewright.sources.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
MAX_TURNS = 4096

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class Template:
    """Turn format: `opening`, role, `separator`, text, `closing`. These and the `reserved` strings are escaped."""

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")


class ChatFormat:
    """A chat template paired with a tokenizer that treats the template's delimiters as special tokens.

    `tokenizer_file` is a .tiktoken or (slower) .json file, and defaults to one in TOKENIZER_DIR. The loss mask covers
    the text of turns from `learned_roles`, plus their closing delimiter if `learn_closing` is set.
    """

    def __init__(
        self,
        tokenizer_file: str | None = None,
        template: Template | None = None,
        learned_roles: Sequence[str] = ("assistant",),
        learn_closing: bool = False,
    ):
        if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
            raise SettingsError("Name a tokenizer file, or set TOKENIZER_DIR.")
        tokenizer_file = tokenizer_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )
        self.template = template = template or Template()
        self.learned_roles = frozenset(learned_roles)
        self.learn_closing = learn_closing
        self.tokenizer = read_vocabulary(
            tokenizer_file, [template.opening, template.separator, template.closing]
        )
        control_strings = sorted({*self.tokenizer.controls, *template.reserved})
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise SettingsError(
                "A control string needs two characters or more and no backslash."
            )
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        self._to_escape = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after every backslash and after the first character of every control string."""
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted conversation and the sorted character spans included in the loss."""
        segments, loss_spans, length = [], [], 0
        for role, text in turns:
            header = self.template.opening + self.escape(role) + self.template.separator
            body = self.escape(text)
            start = length + len(header)
            length = start + len(body) + len(self.template.closing)
            segments += [header, body, self.template.closing]
            if role in self.learned_roles:
                loss_spans.append(
                    (start, length if self.learn_closing else start + len(body))
                )
        return "".join(segments), loss_spans

    def encode(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, list[int], np.ndarray]:
        """Return the formatted conversation, its token IDs, and a mask of the tokens that overlap a loss span."""
        formatted, loss_spans = self.render(turns)
        token_ids, token_starts, token_ends = self.tokenizer.encode(formatted)
        loss_mask = np.zeros(len(token_starts), bool)
        for start, end in loss_spans:
            loss_mask[
                np.searchsorted(token_ends, start, side="right") : np.searchsorted(
                    token_starts, end
                )
            ] = True
        return formatted, token_ids, loss_mask

    def decode_turns(self, token_ids: Sequence[int]) -> list[tuple[str, str]]:
        """Decode token IDs into one (role, text) pair per turn."""
        turns = self.tokenizer.decode(token_ids).split(self.template.closing)[:-1]
        pairs = (
            turn.removeprefix(self.template.opening).split(self.template.separator)
            for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in pairs]

    def decode_learned(
        self, token_ids: Sequence[int], loss_mask: Sequence[bool]
    ) -> str:
        """Decode only the tokens selected by the loss mask."""
        target_ids = [
            token_id
            for token_id, is_target in zip(token_ids, loss_mask, strict=True)
            if is_target
        ]
        return self.unescape(self.tokenizer.decode(target_ids))


def _with_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `part` and `n_parts`. Only conversations that are too long for one task need a distributed sort."""
    oversized = materialize(
        turns.groupBy("conversation").count().filter(col("count") > max_turns)
    )
    single_part_cols = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    if oversized.isEmpty():
        return turns.withColumns(single_part_cols)
    oversized = broadcast_if_few_rows(oversized)
    numbered = with_row_number(
        turns.join(oversized, "conversation"), ["conversation", "turn"], "number"
    )
    start_offsets = broadcast_if_few_rows(
        numbered.groupBy("conversation").agg(F.min("number").alias("start"))
    )
    split_turns = numbered.join(start_offsets, "conversation").selectExpr(
        "conversation",
        "turn",
        f"(number - start) DIV {max_turns} AS part",
        f"ceil(count / {max_turns}) AS n_parts",
    )
    return (
        turns.join(oversized, "conversation", "left_anti")
        .withColumns(single_part_cols)
        .unionByName(split_turns)
    )


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Encode (conv_id, turn, role, text) rows as (conv_id, part, n_parts, formatted, token_ids, loss_mask).

    Returns one row per conversation. Conversations with more than `max_turns` turns are split into consecutive
    parts, which concatenate to the same text, tokens and mask. Null roles and texts are treated as empty strings,
    and rows with a null conv_id form a single conversation. Turns are ordered by turn number (nulls last), then by
    role and text. Duplicate rows are kept; other columns are ignored.
    """
    message_cols = [empty_if_null(name).alias(name) for name in ("role", "text")]
    sortable_turn = struct(isnull("turn").alias("is_unnumbered"), "turn", *message_cols)
    turns = turns.select(
        struct("conv_id").alias("conversation"), sortable_turn.alias("turn")
    )
    grouped = _with_parts(turns, max_turns).groupBy("conversation", "part", "n_parts")
    grouped = grouped.agg(sort_array(collect_list("turn")).alias("turns"))
    encode_udf = make_text_udf(
        lambda conversations: [
            chat_format.encode(json.loads(conversation))
            for conversation in conversations
        ],
        "struct<formatted: string, token_ids: array<int>, loss_mask: array<boolean>>",
    )
    turns_json = to_json(transform("turns", lambda turn: array(turn.role, turn.text)))
    encoded = grouped.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        encode_udf(turns_json).alias("encoded"),
    )
    return encoded.select("conv_id", "part", "n_parts", "encoded.*")
