"""A common interface to pretrained tokenizers in two file formats: encode to token IDs and offsets, and decode.

Vocabularies are loaded on the driver and serialized with the tasks, so executors do not need a copy of the file.
"""

import base64
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Not stored in rank files: the byte-level BPE pre-tokenization regex, and the special token after the last rank.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

# The regex backtracks over whitespace and fails on runs of about a million characters, so long runs are split.
_MAX_WHITESPACE_RUN = 2**17
_WHITESPACE_RUN = re.compile(r"\s{2,}")


class Tokens(NamedTuple):
    """Token IDs with offsets in code points. A character split across tokens is included in each token's span."""

    ids: list[int]
    starts: np.ndarray
    ends: np.ndarray


class JsonVocabulary:
    """Wrapper for any tokenizer saved by the `tokenizers` package."""

    def __init__(self, file: str, special_tokens: Sequence[str]):
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.add_special_tokens(list(special_tokens))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.controls = {
            token.content: token_id
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return Tokens(
            encoding.ids, *np.array(encoding.offsets, np.int64).reshape(-1, 2).T.copy()
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class RankVocabulary:
    """Byte-level BPE from a rank file. Tokens cover the text contiguously, so offsets are cumulative token lengths."""

    def __init__(self, file: str, special_tokens: Sequence[str]):
        lines = map(bytes.split, Path(file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        names = dict.fromkeys([END_OF_TEXT, *special_tokens])
        self.controls = {
            name: token_id
            for token_id, name in enumerate(names, start=max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            Path(file).name,
            pat_str=WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.controls,
        )
        self._characters_begun = np.zeros(self._encoding.n_vocab, np.int32)
        self._continues_character = np.zeros(self._encoding.n_vocab, bool)
        for token, token_id in (
            ranks
            | {name.encode(): token_id for name, token_id in self.controls.items()}
        ).items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._characters_begun[token_id], self._continues_character[token_id] = (
                is_continuation.count(False),
                is_continuation[0],
            )

    def encode(self, text: str) -> Tokens:
        whitespace_runs = (
            _WHITESPACE_RUN.finditer(text) if len(text) > _MAX_WHITESPACE_RUN else ()
        )
        split_offsets = [
            offset
            for run in whitespace_runs
            for offset in range(*run.span(), _MAX_WHITESPACE_RUN)[1:]
        ]
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_offsets, len(text)])
        )
        ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(chunk, allowed_special="all")
                for chunk in chunks
            ]
        )
        char_counts = self._characters_begun.take(ids)
        ends = np.cumsum(char_counts)
        return Tokens(
            ids.tolist(), ends - char_counts - self._continues_character.take(ids), ends
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(ids)


def read_vocabulary(
    file: str, special_tokens: Sequence[str]
) -> JsonVocabulary | RankVocabulary:
    """Load a tokenizer from a .tiktoken or .json file. `special_tokens` are registered and listed in its `controls`."""
    return (RankVocabulary if Path(file).suffix == ".tiktoken" else JsonVocabulary)(
        str(file), special_tokens
    )
