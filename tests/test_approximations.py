import numpy as np
import pandas as pd
import pytest

from ratewright.insurance.pricing import RISK_SEGMENTS
from ratewright.operators.classification import approximate_auc_by_group
from ratewright.operators.quantiles import approximate_quantiles
from ratewright.plans import exploration, fraud, pricing, warehouse, warehouse_sql
from tests import books, brute_force
from tests.compare import to_sorted_pandas, run_sql


@pytest.fixture(params=["medium_book", "odd_book", "empty_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


def test_amount_quantiles_are_within_rank_error_bound(spark, book):
    claims = to_sorted_pandas(run_sql(book, warehouse_sql.CLAIM_MASTER)).dropna(
        subset="claim_amount"
    )
    actual = exploration.approx_amount_quantiles(spark, book).collect()
    assert len(actual) == 4 * (claims["region"].nunique() + (len(claims) > 0))
    for row in actual:
        amounts = claims["claim_amount"][
            (claims["region"] == row.level) | (row.dimension == "all")
        ]
        rank = len(amounts) * row.percent / 100
        tolerance = len(amounts) / 1000 + 1
        assert row.claim_count == len(amounts)
        assert (amounts < row.amount).sum() <= rank + tolerance and (
            amounts <= row.amount
        ).sum() >= rank - tolerance


def test_approximate_segments_are_ordered_and_split_near_quartiles(spark, book):
    policies = to_sorted_pandas(
        pricing.approx_risk_segments(spark, book), "pure_premium"
    )
    assert len(policies) == len(books.read(book, "scored_portfolio"))
    assert policies["risk_segment"].isna().equals(policies["pure_premium"].isna())
    priced = policies.dropna()
    tier = priced["risk_segment"].map(RISK_SEGMENTS.index)
    premium = priced["pure_premium"]
    assert tier.is_monotonic_increasing and (tier.groupby(premium).nunique() == 1).all()
    for quartile in (1, 2, 3):
        cutoff = premium[tier < quartile].max()
        rank = len(priced) * quartile / 4
        tolerance = len(priced) / 1000 + 1
        assert (premium < cutoff).sum() <= rank + tolerance and (
            premium <= cutoff
        ).sum() >= rank - tolerance


def test_distinct_estimates_are_close_and_cardinality_flags_are_exact(spark, book):
    profile = warehouse.approx_distinct_profile(spark, book).collect()
    counts = {
        name: to_sorted_pandas(books.read(book, name)).nunique()
        for name in ("customers", "policies", "claims")
    }
    assert len(profile) == sum(map(len, counts.values()))
    for row in profile:
        exact = counts[row.table_name][row.column_name]
        assert abs(row.distinct_estimate - exact) <= 0.03 * exact
        assert (row.has_two_values, row.has_three_values) == (exact >= 2, exact >= 3)


def test_regional_auc_is_within_tolerance(spark, book):
    policies = to_sorted_pandas(books.read(book, "scored_portfolio")).dropna(
        subset=["region", "fraud_label", "fraud_probability"]
    )
    actual = {row.region: row for row in fraud.approx_fraud_auc(spark, book).collect()}
    assert set(actual) == set(policies["region"])
    for region, rows in policies.groupby("region"):
        labels = rows["fraud_label"]
        exact = brute_force.auc(rows["fraud_label"], rows["fraud_probability"])
        assert actual[region][1:] == (
            (labels == 1).sum(),
            (labels == 0).sum(),
            pytest.approx(exact, abs=0.005),
        )


def test_auc_is_exact_for_tightly_clustered_scores(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 2000)
    noise = rng.random(2000)
    scores = {
        "crowded": 0.3 + 1e-9 * (noise + labels / 2),
        "spread": (noise + labels / 2) / 2,
    }
    rows = pd.concat(
        [
            pd.DataFrame({"name": name, "label": labels, "score": x})
            for name, x in scores.items()
        ]
    )
    actual = to_sorted_pandas(
        approximate_auc_by_group(spark.createDataFrame(rows), "label", "score", "name"),
        "name",
    )
    assert actual["auc"][0] == pytest.approx(
        brute_force.auc(labels, scores["crowded"]), abs=1e-12
    )
    assert actual["auc"][1] == pytest.approx(
        brute_force.auc(labels, scores["spread"]), abs=0.005
    )


def test_quantile_sketches_keep_rank_error_bound_across_many_partitions(spark):
    row_count = 3_000_000
    probabilities = [0.001, 0.25, 0.5, 0.9]
    actual = approximate_quantiles(
        spark.range(row_count, numPartitions=1100), "id", probabilities
    ).first()
    assert actual["size"] == row_count and np.divide(
        actual.quantiles, row_count
    ) == pytest.approx(probabilities, abs=0.001)
