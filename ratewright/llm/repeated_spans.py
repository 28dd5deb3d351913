"""Deduplicate passages across a corpus using a sliding window of sentences.

A span starts at every sentence. Spans are hashed and grouped by hash across the whole corpus. The first occurrence,
ordered by doc_id and position, is kept; every sentence covered by a later occurrence is removed.
"""

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    length,
    rank,
    struct,
    when,
)

from ratewright.llm.batches import make_text_udf
from ratewright.llm.columns import document_key, join_on_document_key
from ratewright.operators.joins import frequent_keys
from ratewright.sources.scratch import materialize

# A sentence ends at a line break, at terminal punctuation followed by whitespace, or at a full-width terminator.
_SENTENCE = re.compile(r"(?=\S)(?:[^.!?。！？\n]++|[.!?](?!\s))*+[.!?。！？]?")

# (hash, start, end), with offsets in code points.
Span = tuple[int, int, int]


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as the shortest run of at least `sentences` sentences and `min_words` words.

    The minimum word count prevents coincidental matches between short sentences. A run of `enough_words` words is a
    span regardless of its sentence count, so passages of one or two long sentences are also detected.

    An excerpt that starts and ends inside long sentences may contain no such run. Where that is possible, n-grams of
    exactly `enough_words` words are also emitted as spans, at content-defined anchors. Two texts with a common passage
    of more than twice `enough_words` words, with the same line breaks, therefore always share a span.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25

    def spans(self, text: str) -> list[Span]:
        """Return all spans, sorted by start offset. Case and whitespace are normalized before hashing."""
        matches = list(_SENTENCE.finditer(text))
        words = [sentence[0].lower().split() for sentence in matches]
        normalized = [" ".join(sentence_words) for sentence_words in words]
        word_offsets = [0, *accumulate(map(len, words))]
        spans, anchors = [], []
        for i, sentence in enumerate(matches):
            stop = max(
                i + self.sentences,
                bisect_left(word_offsets, word_offsets[i] + self.min_words, i),
            )
            stop = min(
                stop, bisect_left(word_offsets, word_offsets[i] + self.enough_words, i)
            )
            if stop > len(matches):
                break
            spans.append(
                (
                    _hash_tokens(normalized[i:stop]),
                    sentence.start(),
                    matches[stop - 1].end(),
                )
            )
            num_preceding_words = min(len(words[i - 1]), self.enough_words)
            if (
                i
                and num_preceding_words + word_offsets[stop] - word_offsets[i]
                > 2 * self.enough_words
            ):
                anchors.append(sentence.start())
            if len(words[i]) > self.enough_words:
                minimizers = _find_minimizer_positions(
                    normalized[i], self.enough_words + 1
                )
                anchors += [
                    sentence.end() - len(sentence[0].split(maxsplit=pos)[-1])
                    for pos in minimizers
                ]
        return sorted([*spans, *self._stretches(text, anchors)], key=itemgetter(1, 2))

    def _stretches(self, text: str, anchors: Sequence[int]) -> Iterator[Span]:
        """Yield a span of `enough_words` words starting at each anchor, skipping anchors with too few words left."""
        ngram_pattern = re.compile(rf"(?:\S++\s++){{{self.enough_words - 1}}}\S+")
        for anchor in set(anchors):
            if match := ngram_pattern.match(text, anchor):
                yield _hash_tokens(match[0].lower().split()), *match.span()


def _hash_tokens(tokens: Sequence[str]) -> int:
    return int.from_bytes(
        hashlib.blake2b(" ".join(tokens).encode(), digest_size=8).digest(), signed=True
    )


def _find_minimizer_positions(sentence: str, window_size: int) -> Iterator[int]:
    """Yield the distinct positions of the minimum-hash word in each sliding window, taking the leftmost on ties."""
    hashes = list(map(zlib.crc32, sentence.encode().split()))
    min_index = -1
    for start in range(len(hashes) - window_size + 1):
        if min_index < start or hashes[start + window_size - 1] < hashes[min_index]:
            min_index = hashes.index(min(hashes[start : start + window_size]), start)
            yield min_index


def find_repeated_spans(documents: DataFrame, rule: SpanRule) -> DataFrame:
    """Return (document, start, end) for every span that also occurs earlier in the corpus.

    Most spans are shuffled once. Hot keys bypass that shuffle to avoid skew: their first occurrences are found with a
    min aggregation and broadcast, which is cheap because there are only a few hot keys per task.
    """
    spans_udf = make_text_udf(
        lambda texts: [rule.spans(text) for text in texts],
        "array<struct<hash: bigint, start: int, end: int>>",
    )
    document_spans = materialize(
        documents.select(
            document_key().alias("document"), spans_udf("text").alias("spans")
        )
    )
    spans = document_spans.select("document.*", inline("spans"))
    sort_key = struct(
        isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash", "start"
    )
    hot_keys = list(frequent_keys(spans, "hash"))
    is_hot = col("hash").isin(hot_keys)
    hash_window = Window.partitionBy("hash").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "start"
    )
    duplicates = (
        spans.filter(~is_hot)
        .withColumn("turn", rank().over(hash_window))
        .filter("turn > 1")
        .drop("turn")
    )
    if hot_keys:
        first_occurrences = (
            spans.filter(is_hot).groupBy("hash").agg(F.min(sort_key).alias("first"))
        )
        hot_duplicates = spans.join(broadcast(first_occurrences), "hash").filter(
            sort_key != col("first")
        )
        duplicates = duplicates.unionByName(hot_duplicates.drop("first"))
    return duplicates.select(
        struct("doc_id", "text_hash").alias("document"), "start", "end"
    )


def remove_spans(
    text: str, spans: Sequence[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with `spans` removed, and the merged spans. Whitespace is kept from one side of each removal."""
    merged = []
    for start, end in sorted(spans):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    if not merged:
        return text, merged
    boundaries = [0, *(offset for span in merged for offset in span), len(text)]
    parts, trailing = [], ""
    for segment in (
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ):
        if segment.strip():
            leading = segment[: len(segment) - len(segment.lstrip())]
            parts += [
                (
                    max(trailing, leading, key=lambda space: space.count("\n"))
                    if parts
                    else ""
                ),
                segment.strip(),
            ]
            trailing = segment[len(segment.rstrip()) :]
    return "".join(parts), merged


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule | None = None
) -> DataFrame:
    """Remove repeated spans from `text`, adding `removed_spans` (offsets in the original text) and `n_removed_chars`.

    Null texts and texts without repeats are unchanged, and a fully duplicated text becomes empty. Repeats within a
    document are also removed. Rows with a null ID sort last in the corpus. Rows with the same ID and text are treated
    as one document: they do not count as repeats of each other, and each is returned with the same result. Spans are
    compared by a 64-bit hash.
    """
    repeated_spans = find_repeated_spans(documents, rule or SpanRule())
    document_spans = repeated_spans.groupBy("document").agg(
        collect_set(array("start", "end")).alias("removed_spans")
    )
    remove_spans_udf = make_text_udf(
        lambda texts, span_lists: [
            remove_spans(text, spans or ())
            for text, spans in zip(texts, span_lists, strict=True)
        ],
        "struct<text: string, spans: array<struct<start: int, end: int>>>",
    )
    has_repeats = isnotnull("removed_spans")
    result = remove_spans_udf(when(has_repeats, col("text")), "removed_spans")
    text = when(has_repeats, result["text"]).otherwise(col("text"))
    n_removed_chars = (
        when(has_repeats, length("text") - length(result["text"]))
        .otherwise(0)
        .cast("bigint")
    )
    return join_on_document_key(documents, document_spans).withColumns(
        {
            "text": text,
            "removed_spans": result["spans"],
            "n_removed_chars": n_removed_chars,
        }
    )
