import random
import re

import duckdb
import pytest

from ratewright.llm import columns, decontamination, jobs, jobs_sql
from ratewright.operators import joins
from ratewright.sources.scratch import small_table
from tests.compare import assert_same_rows
from tests.llm import corpus

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_matches_sql(spark, source_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(
                name,
                jobs.read_table(spark, source_dir, name)
                .drop(*corpus.COLLIDING_COLUMNS)
                .toArrow(),
            )
        expected = connection.sql(jobs_sql.BENCHMARK_OVERLAP).to_arrow_table()
    actual_df = jobs.benchmark_overlap(spark, source_dir)
    assert_same_rows(actual_df, expected)
    assert set(expected["contaminated"].to_pylist()) == {False, True}
    assert not re.search("Python|Arrow|Pandas", corpus.executed_plan(actual_df))


def test_sample_documents_match_brute_force(spark, small_book):
    assert_matches_sql(spark, small_book)


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "shuffled"])
def test_finds_items_of_any_length_in_repetitive_text(
    spark, tmp_path, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(columns, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def random_words(num_words: int) -> list[str]:
        return rng.choices(["a", "B", "é", "É", "c,"], k=num_words)

    items = [
        ["rare"],
        ["a"] * 30,
        *(random_words(length) for length in (3, 5, 7, 8, 12, 13, 14, 40, 40)),
    ]
    excerpts = [
        rng.choice(items)[rng.randrange(2) : rng.randrange(5, 30)] for _ in range(200)
    ]
    texts = [
        " ".join(
            random_words(rng.randrange(20)) + excerpt + random_words(rng.randrange(20))
        )
        for excerpt in excerpts
    ]
    benchmark_rows = [
        *enumerate(map("-".join, items)),
        (3, "rare"),
        (None, "rare"),
        (20, None),
        (21, "?!"),
    ]
    corpus.documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    small_table(spark, benchmark_rows * 2, ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_matches_sql(spark, str(tmp_path))


def test_handles_edge_case_rows(spark):
    documents_df = corpus.documents(spark, corpus.edge_case_rows())
    last_words = " ".join(corpus.random_text(5, 30_000).split()[-13:])
    benchmark_df = small_table(
        spark,
        [
            (1, last_words),
            (2, corpus.random_text(8, 20)),
            (3, corpus.random_text(9, 14)),
        ],
        ITEMS_SCHEMA,
    )
    rows = decontamination.with_contamination(documents_df, benchmark_df).collect()
    corpus.assert_extra_columns_preserved(rows)
    hits = {
        row.doc_id: (row.hit_spans, row.item_ids, row.contaminated)
        for row in rows
        if row.n_hit
    }
    assert hits == {
        5: ([(29_987, 30_000)], [1], False),
        7: ([(0, 20)], [2], True),
        None: ([(0, 14)], [3], True),
    }
    clean_df = decontamination.drop_contaminated(documents_df, benchmark_df)
    assert (
        len(rows) == 11
        and clean_df.count() == 9
        and clean_df.columns == documents_df.columns
    )


def test_handles_empty_input(spark):
    empty_benchmark_df = small_table(spark, [], ITEMS_SCHEMA)
    (row,) = decontamination.with_contamination(
        corpus.documents(spark, [(1, "a b")]), empty_benchmark_df
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    assert (
        decontamination.drop_contaminated(
            corpus.documents(spark, []), empty_benchmark_df
        ).collect()
        == []
    )
