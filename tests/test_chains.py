"""Every job that reads a scored book takes the output of a pricing run or a modelling batch, or says what it lacks."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratewright import cli
from ratewright.errors import MissingColumnError
from ratewright.plans import batch, pricing
from tests.compare import to_sorted_pandas, output

JOBS_REQUIRING_FRAUD_SCORES = {
    "fraud_score_metrics",
    "fraud_roc_curve",
    "approx_fraud_auc",
    "fraud_savings_by_signal",
}
JOBS_REQUIRING_REGIONS = {
    "approx_fraud_auc",
    "policy_claim_expansion",
    "pure_premium_by_group",
}
BOOK_JOBS = {
    *JOBS_REQUIRING_FRAUD_SCORES,
    *JOBS_REQUIRING_REGIONS,
    *(
        name
        for name, job in cli.discover_jobs().items()
        if job.__module__.endswith("dashboards")
    ),
    *"portfolio_sample frequency_score_metrics severity_score_metrics business_impact_report".split(),
    *"policy_risk_segments approx_risk_segments segment_profitability pricing_histograms pricing_validation".split(),
    *"premium_adjustment_sweep severity_stress_histograms".split(),
}


@pytest.mark.parametrize(
    ("producer", "settings", "table", "fraud", "refused"),
    [
        (
            pricing.pricing_run,
            {},
            "priced_policies",
            "fraud_count_per_policy",
            JOBS_REQUIRING_FRAUD_SCORES,
        ),
        (
            batch.risk_models_batch,
            {"tree_count": 5},
            "scored_policies",
            "fraud_label",
            JOBS_REQUIRING_REGIONS,
        ),
    ],
    ids=["pricing run", "modelling batch"],
)
def test_reports_accept_upstream_output(
    spark, small_book, tmp_path, producer, settings, table, fraud, refused
):
    producer(spark, small_book, output_dir=tmp_path, **settings)
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda job: to_sorted_pandas(job(spark, tmp_path)),
                cli.discover_jobs()[name],
            )
            for name in BOOK_JOBS
        }
    assert {
        name
        for name, future in futures.items()
        if isinstance(future.exception(), MissingColumnError)
    } == refused
    results = {
        name: future.result() for name, future in futures.items() if name not in refused
    }
    assert all(len(rows) for rows in results.values())

    policies = to_sorted_pandas(output(spark, tmp_path, table))
    counts_by_label = (
        results["dashboard_loss_histogram"].groupby("fraud_label")["policy_count"].sum()
    )
    assert counts_by_label.tolist() == [
        (policies[fraud] == 0).sum(),
        (policies[fraud] > 0).sum(),
    ]
    assert results["dashboard_group_means"]["fraud_rate"].between(0, 1).all()
    assert (
        results["frequency_score_metrics"]["policy_count"][0]
        == policies["expected_claim_frequency"].count()
    )
    assert (
        not results["dashboard_filtered_export"]["risk_segment"]
        .str.startswith("Low")
        .any()
    )
    sample = results["portfolio_sample"].merge(
        policies, left_on="book_policy_id", right_on="policy_id"
    )
    assert len(sample) == 500 and sample["premium"].equals(sample["annual_premium"])
