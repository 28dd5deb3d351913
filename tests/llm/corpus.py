"""Small corpora for the tests. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewright.sources.scratch import small_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "document",
    "_document",
    "_row",
    "row",
    "words",
    "hash",
    "node",
    "label",
    "count",
    "start",
    "lot",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate six-word sentences from a vocabulary large enough to avoid accidental duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=6)) + "." * (index % 6 == 5)
        for index in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples and add `COLLIDING_COLUMNS`."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return small_table(spark, padded_rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, lit("extra"))
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \n\t ", "en", None),
        (4, "12345 !!!", "en", "web"),
        (5, random_text(5, 30_000), "en", "books"),
        (6, random_text(6, 60), "en", "web"),
        (6, random_text(6, 60), "en", "web"),
        (7, random_text(7, 60), "en", "web"),
        (7, random_text(8, 60), "en", "web"),
        (None, random_text(9, 60), None, None),
        (-8, "Größe 😀 文字 \x00 İ", "en", "web"),
    ]


def assert_extra_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS
    )


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
