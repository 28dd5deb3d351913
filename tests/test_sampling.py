import math

import numpy as np
import pytest

from ratewright.errors import SettingsError
from ratewright.operators.sampling import sample_rows, with_holdout, with_random_parent
from ratewright.plans import preparation
from tests import books
from tests.compare import assert_same_rows, to_sorted_pandas, run_sql


def assert_uniformly_sampled(sample_mask, fraction: float) -> None:
    for chunk in np.array_split(np.asarray(sample_mask), 10):
        assert abs(chunk.sum() - fraction * len(chunk)) <= 2 * math.sqrt(len(chunk))


def test_holdout_split_has_exact_test_fraction(spark, medium_book):
    split = to_sorted_pandas(
        preparation.policy_holdout_split(spark, medium_book), "policy_id"
    )
    assert split["policy_id"].tolist() == sorted(
        books.read(medium_book, "policies")["policy_id"].to_pylist()
    )
    assert split["is_test"].sum() == math.ceil(len(split) / 5)
    assert_uniformly_sampled(split["is_test"], 0.2)


@pytest.mark.parametrize(
    ("size", "share", "wanted"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (10, 0, 0), (10, 1, 10)],
)
def test_holdout_size_is_exact_for_edge_cases(spark, size, share, wanted):
    assert (
        with_holdout(spark.range(size), "id", share).where("is_test").count() == wanted
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    shuffled_df = spark.range(499, -1, -1).repartition(3)
    assert_same_rows(with_holdout(df, "id"), with_holdout(shuffled_df, "id"))
    assert_same_rows(sample_rows(df, "id", 20), sample_rows(shuffled_df, "id", 20))
    assert set(sample_rows(df, "id", 20).collect()) != set(
        sample_rows(df, "id", 20, seed=1).collect()
    )


def test_holdout_rejects_out_of_range_fraction(spark):
    with pytest.raises(SettingsError, match="between 0 and 1"):
        with_holdout(spark.range(5), "id", 20)


def test_stratified_split_holds_out_20_percent_of_each_class(spark, book):
    split = preparation.claim_stratified_split(spark, book).toArrow()
    labeled_claims = run_sql(
        book,
        "SELECT DISTINCT claim_id, fraud_label FROM claims WHERE fraud_label IS NOT NULL",
    )
    assert_same_rows(split.drop_columns("is_test"), labeled_claims)
    for _, claims in to_sorted_pandas(split, "claim_id").groupby("fraud_label"):
        assert claims["is_test"].sum() == math.ceil(len(claims) / 5)
        assert_uniformly_sampled(claims["is_test"], 0.2)


def test_portfolio_sample_returns_500_source_policies(spark, book):
    sample = preparation.portfolio_sample(spark, book).toArrow()
    population = run_sql(
        book,
        """SELECT book_policy_id, premium, expected_claim_frequency * expected_claim_severity AS expected_loss,
                  total_claim_amount FROM scored_portfolio ORDER BY book_policy_id""",
    )
    sample_mask = np.isin(population["book_policy_id"], sample["book_policy_id"])
    assert sample_mask.sum() == 500
    assert_same_rows(sample, population.filter(sample_mask))
    assert_uniformly_sampled(sample_mask, 500 / len(population))


def test_claim_assignment_fills_only_missing_policy_numbers(spark, book):
    assigned_claims = preparation.unkeyed_claim_assignment(spark, book).toArrow()
    source_cols = assigned_claims.column_names[:3]
    assert_same_rows(
        assigned_claims.select(source_cols),
        books.read(book, "broker_claims").select(source_cols),
    )
    policy_numbers = set(
        books.read(book, "broker_policies")["policy_number"].to_pylist()
    )
    for claim in assigned_claims.to_pylist():
        allowed = policy_numbers if claim["policy_no"] is None else {claim["policy_no"]}
        assert claim["assigned_policy_number"] in allowed


def test_duplicate_rows_are_assigned_parents_independently(spark):
    duplicates_df = spark.range(6000).selectExpr("1 AS amount")
    parent_df = spark.range(30).selectExpr("IF(id < 10, 0, id) AS key")
    counts_by_parent = to_sorted_pandas(
        with_random_parent(duplicates_df, parent_df, "key", "parent")
    )["parent"].value_counts()
    assert counts_by_parent.sum() == 6000
    assert counts_by_parent[0] == pytest.approx(2000, abs=150)
    assert (
        counts_by_parent.drop(0).between(140, 260).all() and len(counts_by_parent) == 21
    )


def test_random_parent_is_null_when_parent_table_is_empty(spark):
    assert with_random_parent(
        spark.range(1), spark.range(0), "id", "parent"
    ).collect() == [(0, None)]
