"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. Each phrase points to
one of the reference's n bytes or is one of 256 literal bytes, so c phrases have a code length of c * log(n + 256).
The language with the shortest code is predicted. Longest matches are found with a suffix automaton per reference.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewright.llm.batches import make_text_udf
from ratewright.llm.samples import sample_per_class

UNDETERMINED = "und"

# Texts are split into segments of this many bytes for vectorized parsing. Phrases never cross a segment boundary.
SEGMENT_LENGTH = 256

_PADDING = b"\xff"  # This byte never occurs in valid UTF-8.
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_REPEATED_SPACES = re.compile(rb"  +")


def normalise(text: str) -> bytes:
    """Return space-padded, lowercase UTF-8, with each run of ASCII non-letters collapsed to a single space."""
    return _REPEATED_SPACES.sub(
        b" ", f" {text} ".lower().encode().translate(_NON_LETTERS_TO_SPACES)
    )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the automaton that accepts the substrings of `reference` from state 0."""
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if length[target] == length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        length.append(length[state] + 1)
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
        suffix_link[target] = suffix_link[last] = clone
    return transitions


@dataclass(frozen=True)
class LanguageProfile:
    """A language's name, reference text size and automaton transitions, as (state, byte, next state) rows."""

    name: str
    specimen_bytes: int
    moves: np.ndarray


class PhraseCounter:
    """An automaton expanded into a dense transition table, where a byte with no transition starts a new phrase.

    Each entry is the offset of the next state's row. Offsets are even, and the lowest bit flags a new phrase.
    """

    def __init__(self, moves: np.ndarray):
        state, byte, target = moves.T
        alphabet = np.unique(byte)
        unseen, padding = len(alphabet), len(alphabet) + 1
        width = (padding + 2) & ~1
        self.symbols = np.full(256, unseen, np.uint8)
        self.symbols[alphabet] = range(len(alphabet))
        self.symbols[_PADDING[0]] = padding
        # Add an extra state for the boundary between phrases, where there is no current phrase to extend.
        self.between = (int(target.max()) + 1) * width
        default_row = np.full(width, self.between + 1, np.int32)
        default_row[self.symbols[byte[state == 0]]] = target[state == 0] * width + 1
        default_row[padding] = self.between
        self.table = np.tile(default_row, self.between // width + 1)
        self.table[state * width + self.symbols[byte]] = target * width

    def count(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each segment, given as one column of bytes."""
        states = np.full(segments.shape[1], self.between, np.int32)
        counts = np.zeros_like(states)
        for symbols in self.symbols.take(segments):
            states = self.table.take((states & ~1) + symbols)
            counts += states & 1
        return counts


class LanguageModel:
    """Fitted language profiles, serialized as sparse transitions and expanded lazily where texts are scored."""

    def __init__(self, languages: Sequence[LanguageProfile]):
        self.languages = sorted(languages, key=lambda language: language.name)
        self._counters = []

    def phrase_counts(self, texts: Sequence[str]) -> np.ndarray:
        """Return the phrase count for each text (row) and language (column)."""
        self._counters = self._counters or [
            PhraseCounter(language.moves) for language in self.languages
        ]
        padded = [
            data + _PADDING * (-len(data) % SEGMENT_LENGTH)
            for data in map(normalise, texts)
        ]
        offsets = np.cumsum([0, *map(len, padded[:-1])]) // SEGMENT_LENGTH
        segments = (
            np.frombuffer(b"".join(padded), np.uint8)
            .reshape(-1, SEGMENT_LENGTH)
            .T.copy()
        )
        return np.column_stack(
            [
                np.add.reduceat(counter.count(segments), offsets)
                for counter in self._counters
            ]
        )

    def identify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's predicted language and its probability among the fitted languages."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        phrase_costs = np.log(
            [language.specimen_bytes + 256 for language in self.languages]
        )
        code_lengths = self.phrase_counts(texts) * phrase_costs
        scores = 1 / np.exp(code_lengths.min(axis=1, keepdims=True) - code_lengths).sum(
            axis=1
        )
        return [
            (
                (self.languages[best].name, score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best, score in zip(
                texts, code_lengths.argmin(axis=1), scores.tolist(), strict=True
            )
        ]


def fit(
    documents: DataFrame,
    sample_size: int = 400,
    reference_bytes: int = 50_000,
    max_languages: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the documents that have a `lang` label and contain at least one letter.

    The training sample is bounded: per language, `reference_bytes` drawn from `sample_size` distinct texts. Each
    automaton is built in a task, and uses about 200 bytes per reference byte in the scoring tasks. Input with more
    than `max_languages` labels is rejected.
    """
    labelled = documents.filter(col("text").rlike(r"\p{L}")).selectExpr(
        "doc_id", "string(lang) AS label", "text"
    )
    sample = sample_per_class(labelled, sample_size, max_languages, seed)
    profiles = sample.groupBy("label").applyInArrow(
        lambda rows: _fit_language_profile(rows, reference_bytes),
        "name string, size int, moves binary",
    )
    return LanguageModel(
        [
            LanguageProfile(
                name, size, np.frombuffer(transitions, np.int32).reshape(-1, 3)
            )
            for name, size, transitions in profiles.collect()
        ]
    )


def _fit_language_profile(sample: pa.Table, reference_bytes: int) -> pa.Table:
    """Fit one profile, drawing segments from across the sample so that no long text fills the whole reference."""
    texts = map(normalise, sample["text"].to_pylist())
    segments = {
        data[start : start + SEGMENT_LENGTH]
        for data in texts
        for start in range(0, len(data), SEGMENT_LENGTH)
    }
    reference = b"".join(
        sorted(segments, key=lambda segment: (zlib.crc32(segment), segment))
    )[:reference_bytes]
    transitions = [
        (state, *edge)
        for state, edges in enumerate(build_suffix_automaton(reference))
        for edge in edges.items()
    ]
    size = pa.array([len(reference)], pa.int32())
    return pa.table(
        {
            "name": sample["label"][:1],
            "size": size,
            "moves": [np.array(transitions, np.int32).tobytes()],
        }
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `lang_score`, using only each row's full text and no shuffle.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has no languages.
    Ties go to the first language by name.
    """
    prediction = make_text_udf(
        model.identify, "struct<name: string, score: double>", limit=2**21
    )("text")
    return documents.withColumns(
        {"lang_pred": prediction["name"], "lang_score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Keep documents whose predicted language scores at least `min_score` and is in `languages`, if specified."""

    def passes_filter(texts: list[str]) -> list[bool]:
        allowed = set(languages or (language.name for language in model.languages)) - {
            UNDETERMINED
        }
        return [
            name in allowed and score >= min_score
            for name, score in model.identify(texts)
        ]

    return documents.filter(
        make_text_udf(passes_filter, "boolean", limit=2**21)("text")
    )
