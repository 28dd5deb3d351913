import random
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from ratewright.llm import jobs, mixing
from ratewright.operators import joins
from ratewright.sources.scratch import small_table
from tests.compare import to_sorted_pandas
from tests.llm import corpus

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights: B 5, a 2, é 1, null 5. Of the 1,500 budget, B is capped at 20, then null at 800; a and é split 680 2:1.
    sizes_df = small_table(
        spark,
        [(1, "a", 290), (2, "B", 10), (3, "é", 300), (4, None, 400)],
        DOC_SIZE_SCHEMA,
    )
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2
    )
    expected = {"B": 20, None: 800, "a": 680 * 2 / 3, "é": 680 / 3}
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )


def test_copy_counts_are_balanced_across_sizes_and_independent_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(0)
    sizes_df = small_table(
        spark,
        [(n, "hot", 7 if n % 3 else rng.randint(1, 900)) for n in range(6000)],
        DOC_SIZE_SCHEMA,
    )
    targets_df = small_table(
        spark,
        [("hot", 1000, 1370.0)],
        "source string, source_size bigint, target double",
    )
    copy_counts = to_sorted_pandas(
        mixing.with_copy_counts(sizes_df, targets_df), "doc_id"
    )
    assert set(copy_counts["copies"]) == {1, 2}
    cumulative_by_size = (
        copy_counts.groupby("size")["copies"].agg(["sum", "count"]).cumsum()
    )
    assert (
        cumulative_by_size["sum"] - 1.37 * cumulative_by_size["count"]
    ).abs().max() < 1
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = sizes_df.repartition(5).sortWithinPartitions(rand(1))
    assert copy_counts.equals(
        to_sorted_pandas(mixing.with_copy_counts(shuffled_df, targets_df), "doc_id")
    )


def test_default_mix_meets_source_targets(spark, small_book):
    mix = to_sorted_pandas(jobs.source_mix(spark, small_book), "doc_id")
    source_stats = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert len(mix) == 200 and (mix["taken"] <= 2 * mix["size"]).all()
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs() < source_stats["size"]
    ).all()


def test_handles_edge_case_rows(spark):
    weighting = mixing.named_weights({"books": 0}, default=1.0)
    rows = mixing.mix(
        corpus.documents(spark, corpus.edge_case_rows()),
        weighting,
        budget=5,
        max_epochs=2,
    ).collect()
    corpus.assert_extra_columns_preserved(rows)
    assert Counter(row.doc_id for row in rows) == {4: 2, 6: 4, 7: 4, None: 2, -8: 2}
    assert {row["copy"] for row in rows} == {1, 2}


def test_handles_empty_input(spark):
    assert (
        mixing.mix(corpus.documents(spark, []), mixing.cyclic_weights([1])).collect()
        == []
    )
