"""Column expressions for text and arrays, and helpers for joining results back to their documents."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ratewright.functions.columns import get_unused_column_name
from ratewright.operators.joins import MAX_BROADCAST_KEYS

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_lowercase_words(text: Column | str, pattern: str = WORD) -> Column:
    """Lowercase ASCII letters only, then extract all matches of `pattern`. Null text yields an empty array."""
    text = empty_if_null(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        translated
    )
    return regexp_extract_all(lowercased, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in an array function, it is evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def ngram_hashes(words: Column, n: int) -> Column:
    """Hash each word n-gram, in order. An array with fewer than `n` words, even if empty, yields one hash."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(word_hashes) - n, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(*[get(word_hashes, start + i) for i in range(n)]),
        )

    return let(transform(words, lambda word: xxhash64(word)), hash_ngrams)


def document_key() -> Column:
    """Build a join key that handles duplicate and null IDs. Rows with the same ID and text share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def join_on_document_key(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `results`, which must have at most one row per `document_key` in its `document` column."""
    join_key = get_unused_column_name(documents, "_document")
    keyed = documents.withColumn(join_key, document_key()).drop(
        *results.drop("document").columns
    )
    return keyed.join(
        results.withColumnRenamed("document", join_key), join_key, how
    ).drop(join_key)


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if its row count is small, to avoid shuffling the texts."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df
