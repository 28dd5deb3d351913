import math
import shutil

import numpy as np
import pandas as pd
import pytest

from ratewright.errors import MissingSourceError
from ratewright.insurance import modeling
from ratewright.insurance.batch_models import BatchModels
from ratewright.plans import batch, dashboards, preparation, preparation_sql
from ratewright.sources.outputs import Outputs
from tests import books, brute_force
from tests.compare import assert_same_rows, to_sorted_pandas, output, run_sql


@pytest.fixture(scope="module")
def run(spark, medium_book, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("batch")
    scored_df = batch.risk_models_batch(
        spark, medium_book, output_dir=output_dir, model_dir=output_dir / "models"
    )
    return output_dir, to_sorted_pandas(scored_df, "policy_id")


def test_each_model_holds_out_20_percent(run):
    _, scored = run
    assert not scored["severity_test"][scored["claim_amount"] <= 0].any()
    for held_out in (
        scored["frequency_test"],
        scored["severity_test"][scored["claim_amount"] > 0],
    ):
        assert abs(held_out.sum() - len(held_out) / 5) <= 2 * math.sqrt(len(held_out))
    for _, policies in scored.groupby("fraud_label"):
        assert policies["fraud_test"].sum() == math.ceil(len(policies) / 5)


def test_both_regressions_satisfy_likelihood_equations(run, medium_book):
    _, scored = run
    rows = to_sorted_pandas(
        run_sql(medium_book, preparation_sql.MODELING_DATASET), "policy_id"
    )
    np.testing.assert_allclose(
        scored[list(modeling.TARGETS)], rows[list(modeling.TARGETS)]
    )
    features = rows.drop(columns=["policy_id", "total_claim_amount", *modeling.TARGETS])
    design_matrix = brute_force.with_intercept(pd.get_dummies(features).to_numpy(float))
    frequency_residuals = (
        scored["number_of_claims"] - scored["expected_claim_frequency"]
    ) * ~scored["frequency_test"]
    severity_residuals = scored["claim_amount"] / scored["expected_claim_severity"] - 1
    for residuals in (
        frequency_residuals,
        severity_residuals.where(
            (scored["claim_amount"] > 0) & ~scored["severity_test"], 0
        ),
    ):
        np.testing.assert_allclose(
            residuals @ design_matrix / np.abs(design_matrix).sum(axis=0), 0, atol=1e-9
        )
    pure_premium = (
        scored["expected_claim_frequency"] * scored["expected_claim_severity"]
    )
    loss_ratio = (pure_premium / rows["annual_premium"]).where(
        rows["annual_premium"] != 0, 0
    )
    np.testing.assert_allclose(
        scored[["pure_premium", "expected_loss_ratio"]].T, [pure_premium, loss_ratio]
    )


def test_metrics_are_computed_on_held_out_policies(spark, run):
    output_dir, scored = run
    test_set = scored[scored["fraud_test"]]
    fraud_metrics = output(spark, output_dir, "fraud_test_metrics").first()
    assert fraud_metrics.roc_auc == pytest.approx(
        brute_force.auc(test_set["fraud_label"], test_set["fraud_probability"])
    )
    assert fraud_metrics.roc_auc > 0.75
    assert fraud_metrics.true_positives == len(
        test_set.query("fraud_label == 1 and fraud_probability >= 0.5")
    )
    residuals = scored.eval("number_of_claims - expected_claim_frequency")[
        scored["frequency_test"]
    ]
    frequency_metrics = (
        output(spark, output_dir, "regression_test_metrics")
        .where("model = 'frequency'")
        .first()
    )
    assert frequency_metrics.mae == pytest.approx(residuals.abs().mean())


def test_feature_contributions_and_base_value_sum_to_fraud_probability(spark, run):
    output_dir, scored = run
    contributions = to_sorted_pandas(output(spark, output_dir, "policy_contributions"))
    totals = (
        contributions.groupby("policy_id")["contribution"].sum()
        + contributions["base_value"][0]
    )
    assert len(totals) == 500
    np.testing.assert_allclose(
        totals,
        scored.set_index("policy_id")["fraud_probability"][totals.index],
        atol=1e-12,
    )


def test_reloaded_models_reproduce_exported_scores(spark, run, medium_book):
    output_dir, model_dir = run[0], run[0] / "models"
    rescored_df = BatchModels.load(Outputs(spark, model_dir)).score(
        preparation.modeling_dataset(spark, medium_book)
    )
    exported_df = output(spark, output_dir, "modeling_dataset")
    columns = ["policy_id", "pure_premium", "fraud_probability"]
    assert_same_rows(rescored_df.select(columns), exported_df.select(columns))
    assert "vehicle_type_sedan" in exported_df.columns
    assert (
        next(output_dir.glob("modeling_dataset/*/*.csv"))
        .read_text()
        .startswith("policy_id,")
    )


def test_new_book_scoring_reuses_fitted_preprocessing_and_models(
    spark, run, medium_book, tmp_path, caplog
):
    training = to_sorted_pandas(run_sql(medium_book, preparation_sql.MODELING_DATASET))
    large_claim_threshold = training["claim_amount"].quantile(0.9)
    zero_premium_bus = {
        "policy_number": "B",
        "vehicle_type": "bus",
        "vehicle_year": "2020",
        "premium": 0,
    }
    policies = [{"policy_number": "A"}, zero_premium_bus]
    dates = {"incident_date": "2025-01-01", "claim_report_date": "2025-01-08"}
    claims = [
        {"policy_no": key, "claim_amount": large_claim_threshold + offset, **dates}
        for key, offset in (("A", 1), ("B", -1))
    ]
    source_dir = books.write(
        tmp_path, broker_policies=policies * 2, broker_claims=claims
    )
    scored_df = batch.new_book_scoring(
        spark, source_dir, model_dir=run[0] / "models", export_dir=tmp_path / "export"
    )
    imputed_row, unseen_category_row = (
        row.asDict() for row in sorted(scored_df.collect())
    )
    assert "no column vehicle_power" in caplog.text
    for name in ("vehicle_age", "annual_mileage", "annual_premium"):
        assert imputed_row[name] == pytest.approx(training[name].median())
    assert (imputed_row["vehicle_type"], imputed_row["large_and_fast_flag"]) == (
        training["vehicle_type"].mode()[0],
        1,
    )
    columns = (
        "vehicle_type",
        "vehicle_age",
        "days_to_report",
        "large_and_fast_flag",
        "expected_loss_ratio",
    )
    assert [unseen_category_row[name] for name in columns] == ["bus", 6, 7, 0, 0]

    terms = output(spark, run[0] / "models", "batch_frequency_model").collect()
    features = unseen_category_row | {
        "const": 1,
        f"coverage_type_{unseen_category_row['coverage_type']}": 1,
    }
    linear_predictor = sum(
        term.coefficient * features.get(term.term, 0) for term in terms
    )
    assert unseen_category_row["expected_claim_frequency"] == pytest.approx(
        math.exp(linear_predictor)
    )
    exported = pd.concat(
        map(pd.read_csv, (tmp_path / "export").glob("*.csv"))
    ).set_index("policy_number")
    assert exported["fraud_probability"]["A"] == pytest.approx(
        imputed_row["fraud_probability"]
    )


def test_incomplete_model_directory_is_rejected(spark, run, small_book, tmp_path):
    shutil.copytree(
        run[0] / "models",
        tmp_path / "partial",
        ignore=shutil.ignore_patterns("batch_fraud_trees"),
    )
    for dir_name, missing_table in (
        ("partial", "batch_fraud_trees"),
        ("absent", "batch_preparation"),
    ):
        with pytest.raises(MissingSourceError, match=missing_table):
            batch.new_book_scoring(spark, small_book, model_dir=tmp_path / dir_name)


def test_dashboard_reads_batch_export(spark, run):
    output_dir, scored = run
    kpis = dashboards.pricing_dashboard_refresh(
        spark, output_dir, locations=["modeling_dataset"]
    ).first()
    assert kpis.policy_count == len(scored)
    assert kpis.avg_pure_premium == pytest.approx(scored["pure_premium"].mean())


def test_skips_models_with_insufficient_data_and_overwrites_on_rerun(spark, tmp_path):
    policies = books.edge_case_tables()["policies"]
    claims = [
        {
            "claim_id": key,
            "policy_id": key,
            "claim_amount": 100.0 + key,
            "fraud_label": 0,
        }
        for key in range(10)
    ]
    for size in (400, 300):
        source_dir = books.write(
            tmp_path / str(size), policies=policies[:size], claims=claims
        )
        scored = to_sorted_pandas(
            batch.risk_models_batch(
                spark, source_dir, output_dir=tmp_path, exclude=modeling.CLAIM_FEATURES
            )
        )
        assert output(spark, tmp_path, "modeling_dataset").count() == size
    assert (scored["expected_claim_severity"] == 0).all() and scored[
        "fraud_probability"
    ].isna().all()
    assert not (scored["severity_test"] | scored["fraud_test"]).any()


def test_batch_accepts_feed_with_duplicate_string_keys(spark, small_book, tmp_path):
    feed = {
        name: books.read(small_book, f"broker_{name}")
        for name in ("policies", "claims")
    }
    scored = to_sorted_pandas(
        batch.risk_models_batch(spark, books.write(tmp_path, **feed), tree_count=10)
    )
    assert len(scored) == len(to_sorted_pandas(feed["policies"]).drop_duplicates())
    assert brute_force.auc(scored["fraud_label"], scored["fraud_probability"]) > 0.9


def test_batch_fits_heavily_skewed_claim_counts(spark, odd_book):
    scored = to_sorted_pandas(batch.risk_models_batch(spark, odd_book, tree_count=10))
    training = scored[~scored["frequency_test"]]
    assert training["expected_claim_frequency"].sum() == pytest.approx(
        training["number_of_claims"].sum()
    )
    assert (
        np.isfinite(scored["pure_premium"]).all()
        and scored["fraud_probability"].between(0, 1).all()
    )


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="claims.parquet"):
        batch.risk_models_batch(spark, books.write(tmp_path, policies=[]))
