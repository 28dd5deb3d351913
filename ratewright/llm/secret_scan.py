"""Detect and redact credentials using regexes for high-confidence matches and a trained tagger for the rest.

The tagger is a linear-chain conditional random field (CRF). It assigns each token a BIO (begin, inside, outside) tag
based on the token's shape, the surrounding words and document-level features.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, pmod, substring, xxhash64

from ratewright.llm import crf
from ratewright.llm.batches import make_text_udf
from ratewright.llm.characters import SpanHasher, classify_code_points, to_code_points
from ratewright.llm.samples import sample_per_class
from ratewright.llm.secret_examples import generate_tagged_examples

# Secret kind -> (regex, minimum secret length). The last capture group of each regex is the secret value.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)
PLACEHOLDER = "[SECRET]"

# Character classes are bit flags so that they can be OR-ed together across a token.
_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _FOREIGN, _MARK = (1 << bit for bit in range(6))
_FEATURE_BITS = 14
_NUM_FEATURE_TEMPLATES = 17
_SEQUENCE_LENGTH = 64
_PASSAGE_CHARS = 2000


class Secret(NamedTuple):
    """A span in code points, end exclusive. For assignments, the key begins at `start`, the value at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


def match_secret_patterns(text: str) -> list[Secret]:
    """Return the leftmost non-overlapping matches of each pattern that meet its minimum length."""
    return [
        Secret(kind, match.start(), match.end(), match.start(pattern.groups))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def _character_class(character: str) -> int:
    if not character.isalnum():
        return 0 if character.isspace() else _MARK
    case = _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
    return (
        case
        | _BEYOND_HEX * (character.lower() > "f")
        | _FOREIGN * (not character.isascii())
    )


class Tokens:
    """A batch of texts as one token sequence: alphanumeric runs, single symbols, and an end token after each text."""

    def __init__(self, texts: Sequence[str]):
        self.points, self.offsets = to_code_points(texts)
        self.classes = classify_code_points(self.points, _character_class)
        self.classes[self.offsets[1:] - 1] = _MARK
        in_word = (self.classes != 0) & (self.classes != _MARK)
        is_continuation = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
        self.starts = np.flatnonzero((self.classes != 0) & ~is_continuation[:-1])
        self.ends = np.flatnonzero((self.classes != 0) & ~is_continuation[1:]) + 1
        self.text_ends = np.searchsorted(self.ends, self.offsets[1:])
        self.text_starts = np.concatenate([[0], self.text_ends[:-1] + 1])

    def _neighbour(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the values `offset` tokens ahead, zero-padded at text boundaries to keep texts independent."""
        shifted = np.roll(values, -offset)
        for distance in range(abs(offset)):
            boundary_indices = (
                self.text_ends - distance if offset > 0 else self.text_starts + distance
            )
            shifted[np.clip(boundary_indices, self.text_starts, self.text_ends)] = 0
        return shifted

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array of feature IDs per template. The templates use disjoint ID ranges."""
        token_classes = np.bitwise_or.reduceat(self.classes, self.starts).astype(
            np.int32
        )
        cases = self.classes & (_LOWER | _UPPER | _DIGIT)
        switches = np.cumsum(
            (cases != np.roll(cases, 1)) & (cases != 0) & (np.roll(cases, 1) != 0),
            dtype=np.int32,
        )

        def encode_shape(
            classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
        ) -> np.ndarray:
            """Pack the character classes, length and number of case/digit switches (high in random strings)."""
            length = _bucketize(ends - starts, (2, 4, 6, 9, 14, 20, 32))
            return (
                classes << 5
                | length << 2
                | _bucketize(switches.take(ends - 1) - switches.take(starts), (2, 4, 8))
            )

        shape = encode_shape(token_classes, self.starts, self.ends)
        is_attached = self.starts == np.roll(self.ends, 1)
        is_attached[self.text_starts] = is_attached[self.text_ends] = False
        # A chunk is a whitespace-delimited run of tokens.
        chunk_starts = np.flatnonzero(~is_attached)
        sizes = np.diff(chunk_starts, append=len(shape))
        chunk = encode_shape(
            np.bitwise_or.reduceat(token_classes, chunk_starts),
            self.starts[chunk_starts],
            self.ends[chunk_starts + sizes - 1],
        )
        chunk = np.repeat(chunk, sizes) << 1 | is_attached
        case_folded = np.where(self.classes & _UPPER, self.points | 32, self.points)
        word = SpanHasher(case_folded).buckets(
            self.starts, self.ends, _FEATURE_BITS - 1
        )
        shape_with_spacing = shape << 1 | is_attached
        word_before_chunk = self._neighbour(word, -1)[chunk_starts]
        templates = (
            shape_with_spacing,
            chunk << 1 | self._neighbour(is_attached, 1),
            self._neighbour(shape_with_spacing, -1) << 1 | is_attached,
            self._neighbour(shape_with_spacing, 1),
            self._neighbour(shape_with_spacing, 2),
            word << 1 | self._neighbour(is_attached, 1),
            *(
                self._neighbour(word, offset) << 1 | (shape & 3 > 0)
                for offset in (-4, -3, -2, -1, 1, 2)
            ),
            self._neighbour(word, -1) << 1 | is_attached,
            np.repeat(word[chunk_starts], sizes) << 1 | is_attached,
            np.repeat(word_before_chunk, sizes) << 1 | is_attached,
            (self._neighbour(word, -2) * 31 + self._neighbour(word, -1))
            & (2**_FEATURE_BITS - 1),
            shape << 3 | self._file_kinds(token_classes),
        )
        return (
            ids + (index << _FEATURE_BITS)
            for index, ids in zip(range(_NUM_FEATURE_TEMPLATES), templates, strict=True)
        )

    def _file_kinds(self, token_classes: np.ndarray) -> np.ndarray:
        """Return, per token, its text's bucketed fractions of symbol and digit tokens, which signal code or data."""
        sizes = self.text_ends - self.text_starts + 1
        symbols, digits = (
            np.add.reduceat(token_classes & bit != 0, self.text_starts, dtype=int)
            for bit in (_MARK, _DIGIT)
        )
        return np.repeat(
            _bucketize(100 * symbols // sizes, (20, 35, 50)) << 1
            | (10 * digits > sizes),
            sizes,
        )


def _bucketize(values: np.ndarray, edges: Sequence[int]) -> np.ndarray:
    """Return each value's bucket index: the number of ascending `edges` less than or equal to it."""
    return (
        np.searchsorted(edges, range(edges[-1] + 1), side="right")
        .astype(np.int32)
        .take(values, mode="clip")
    )


@dataclass(frozen=True)
class SecretScanner:
    field: crf.LinearChainCRF

    def tagged_spans(self, texts: Sequence[str]) -> list[list[tuple[int, int]]]:
        """Return the (start, end) spans that the tagger predicts for each text."""
        tokens = Tokens(texts)
        emissions = self.field.emissions(tokens.features())
        emissions[tokens.text_ends] = -np.inf
        tags = self.field.decode(emissions)
        is_span_start = (tags == crf.BEGIN) | (
            (tags == crf.INSIDE) & (np.roll(tags, 1) == crf.OUTSIDE)
        )
        is_span_end = (tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE)
        spans = [[] for _ in texts]
        for start, end in zip(
            tokens.starts[is_span_start], tokens.ends[is_span_end], strict=True
        ):
            text_index = np.searchsorted(tokens.offsets, start, side="right") - 1
            spans[text_index].append(
                (
                    int(start - tokens.offsets[text_index]),
                    int(end - tokens.offsets[text_index]),
                )
            )
        return spans

    def scan(self, texts: Sequence[str]) -> list[list[Secret]]:
        """Return each text's regex matches plus tagged spans they do not fully cover, ordered by start, then KINDS."""
        results = []
        for text, spans in zip(texts, self.tagged_spans(texts), strict=True):
            secrets = match_secret_patterns(text)
            is_matched = np.zeros(len(text), bool)
            for secret in secrets:
                is_matched[secret.start : secret.end] = True
            secrets += [
                Secret(TAGGED, start, end, start)
                for start, end in spans
                if not is_matched[start:end].all()
            ]
            results.append(
                sorted(
                    secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind))
                )
            )
        return results


def train_scanner(
    texts: Sequence[str], num_examples: int = 8000, epochs: int = 6, seed: int = 0
) -> SecretScanner:
    """Train on `num_examples` passages of `texts` with synthetic secrets. Existing regex matches are removed first."""
    clean_texts = [
        redact(
            text,
            [
                secret._replace(value_start=secret.start)
                for secret in match_secret_patterns(text)
            ],
            " ",
        )
        for text in texts
    ]
    passages, spans = zip(
        *generate_tagged_examples(clean_texts, num_examples, seed), strict=True
    )
    tokens = Tokens(passages)
    tags = np.zeros(len(tokens.starts), np.int64)
    for offset, passage_spans in zip(tokens.offsets, spans, strict=False):
        for span in passage_spans:
            first, stop = np.searchsorted(tokens.starts, offset + np.array(span))
            tags[first:stop], tags[first] = crf.INSIDE, crf.BEGIN
    # Sequences start at a passage and continue into the following ones, so they have equal length without padding.
    sequences = (tokens.text_starts[::2, None] + np.arange(_SEQUENCE_LENGTH)) % len(
        tags
    )
    features = np.stack([ids[sequences] for ids in tokens.features()])
    return SecretScanner(
        crf.train_crf(
            features,
            tags[sequences],
            _NUM_FEATURE_TEMPLATES << _FEATURE_BITS,
            epochs,
            seed,
        )
    )


def fit(documents: DataFrame, sample_size: int = 1000, seed: int = 0) -> SecretScanner:
    """Fit a scanner to this corpus, using one passage from each of `sample_size` documents as background text."""
    sample = sample_per_class(
        documents.select("doc_id", lit(0).alias("label"), "text"), sample_size, 1, seed
    )
    start = 1 + pmod(
        xxhash64("text"), greatest(F.length("text") - _PASSAGE_CHARS, lit(1))
    ).cast("int")
    passages = sample.select("draw", substring("text", start, _PASSAGE_CHARS)).collect()
    return train_scanner([passage for _, passage in sorted(passages)], seed=seed)


def redact(text: str, secrets: Sequence[Secret], placeholder: str = PLACEHOLDER) -> str:
    """Replace secret values with `placeholder`, merging overlapping or adjacent spans."""
    parts, position = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > position or not parts:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def with_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a `secrets` column with the sorted spans (kind, start, end, value_start) found in the full text.

    Null texts have no spans. Rows are scanned independently, without a shuffle.
    """
    scan_udf = make_text_udf(
        scanner.scan,
        "array<struct<kind: string, start: int, end: int, value_start: int>>",
    )
    return documents.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact every secret in the `text` column. Nulls and texts without secrets are left unchanged."""

    def redact_batch(texts: list[str]) -> list[str | None]:
        scanned = zip(texts, scanner.scan(texts), strict=True)
        return [
            redact(text, secrets, placeholder) if secrets else None
            for text, secrets in scanned
        ]

    return documents.withColumn(
        "text", coalesce(make_text_udf(redact_batch, "string")("text"), "text")
    )
