import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratewright.insurance import designs
from ratewright.insurance.pricing import RISK_SEGMENTS
from ratewright.models import newton
from ratewright.models.linear import LinearModel
from ratewright.operators.encoding import FeatureLayout
from ratewright.plans import claim_models, claim_models_sql, pricing, warehouse_sql
from tests import books, brute_force
from tests.compare import assert_same_rows, to_sorted_pandas, output, run_sql


def build_frequency_design(book: str) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = to_sorted_pandas(
        run_sql(book, claim_models_sql.FREQUENCY_DESIGN), "policy_id"
    )
    return pdf, brute_force.with_intercept(
        brute_force.feature_matrix(pdf, designs.FREQUENCY_TERMS)
    )


def build_severity_design(book: str) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = to_sorted_pandas(run_sql(book, claim_models_sql.SEVERITY_DESIGN), "claim_id")
    return pdf, brute_force.with_intercept(
        brute_force.feature_matrix(pdf, designs.SEVERITY_TERMS)
    )


def poisson(pdf: pd.DataFrame, design: np.ndarray):
    counts = pdf["claim_count"].to_numpy(float)
    offset = pdf["log_exposure"].to_numpy()
    return brute_force.log_link_regression(design, counts, "poisson", offset)


def gamma(pdf: pd.DataFrame, design: np.ndarray):
    return brute_force.log_link_regression(
        design, pdf["claim_amount"].to_numpy(), "gamma"
    )


def assert_coefficients(
    coefficients_df, numeric_terms, coefficients: np.ndarray, std_errors: np.ndarray
) -> None:
    ranked = to_sorted_pandas(coefficients_df, "impact_rank")
    assert ranked["impact_rank"].tolist() == list(range(1, len(coefficients) + 1))
    assert ranked["coefficient"].abs().is_monotonic_decreasing
    leading_terms = ["const", *numeric_terms]
    actual = ranked.set_index("term").loc[
        leading_terms + sorted(set(ranked["term"]) - set(leading_terms))
    ]
    np.testing.assert_allclose(actual["coefficient"], coefficients, rtol=1e-7)
    np.testing.assert_allclose(actual["std_error"], std_errors, rtol=1e-6)
    np.testing.assert_allclose(
        actual["exp_coefficient"], np.exp(coefficients), rtol=1e-7
    )


def assert_test_split_fraction(is_test: pd.Series) -> None:
    assert abs(is_test.sum() - len(is_test) / 5) <= 2 * math.sqrt(len(is_test))


def test_frequency_coefficients_match_irls(spark, book):
    actual_df = claim_models.frequency_coefficients(spark, book)
    assert_coefficients(
        actual_df, designs.FREQUENCY_TERMS, *poisson(*build_frequency_design(book))
    )


def test_severity_coefficients_match_irls(spark, book):
    actual_df = claim_models.severity_coefficients(spark, book)
    assert_coefficients(
        actual_df, designs.SEVERITY_TERMS, *gamma(*build_severity_design(book))
    )


def test_frequency_run_fits_on_training_split_only(spark, book, tmp_path, caplog):
    scored = to_sorted_pandas(
        claim_models.frequency_model_run(spark, book, output_dir=tmp_path), "policy_id"
    )
    (pdf, design), is_train = build_frequency_design(book), ~scored["is_test"]
    assert_test_split_fraction(scored["is_test"])
    expected = np.exp(
        design @ poisson(pdf[is_train], design[is_train])[0] + pdf["log_exposure"]
    )
    # For a category level with no training claims, both fits only approach the limiting prediction of 0.
    np.testing.assert_allclose(
        scored["expected_claims"], expected, rtol=1e-7, atol=1e-10
    )

    errors = (pdf["claim_count"] - expected)[~is_train]
    counts = pdf["claim_count"][is_train]
    metrics = output(spark, tmp_path, "frequency_test_metrics").first()
    assert (metrics.mae, metrics.rmse) == pytest.approx(
        (errors.abs().mean(), math.sqrt((errors**2).mean()))
    )
    dispersion = (
        output(spark, tmp_path, "frequency_training_dispersion").first().dispersion
    )
    assert dispersion == pytest.approx(counts.var() / counts.mean())
    assert ("overdispersed" in caplog.text) == (dispersion > 1.5)
    assert output(spark, tmp_path, "frequency_top_terms").count() == 10


def test_severity_run_fits_on_training_split_only(spark, book, tmp_path):
    scored = to_sorted_pandas(
        claim_models.severity_model_run(spark, book, output_dir=tmp_path), "claim_id"
    )
    (pdf, design), is_train = build_severity_design(book), ~scored["is_test"]
    assert_test_split_fraction(scored["is_test"])
    expected = np.exp(design @ gamma(pdf[is_train], design[is_train])[0])
    np.testing.assert_allclose(scored["expected_amount"], expected, rtol=1e-7)
    np.testing.assert_allclose(
        scored["residual"], pdf["claim_amount"] - expected, atol=1e-3
    )

    test = scored[~is_train]
    metrics = output(spark, tmp_path, "severity_test_metrics").first()
    assert metrics.mape == pytest.approx(
        100 * (test["residual"].abs() / test["claim_amount"]).mean()
    )
    histogram = to_sorted_pandas(
        output(spark, tmp_path, "severity_test_residual_histogram")
    )
    assert (len(histogram), histogram["claim_count"].sum()) == (30, len(test))


def test_residual_diagnostics_cover_full_dataset(spark, book, tmp_path):
    pdf, design = build_severity_design(book)
    residuals = pdf["claim_amount"] - np.exp(design @ gamma(pdf, design)[0])
    z_scores = (residuals - residuals.mean()) / residuals.std(ddof=0)
    moments = [
        len(pdf),
        math.sqrt((residuals**2).mean()),
        (z_scores**3).mean(),
        (z_scores**4).mean(),
    ]
    *actual, heavy_tailed = claim_models.severity_residual_diagnostics(
        spark, book, output_dir=tmp_path
    ).first()
    assert actual == pytest.approx(moments) and heavy_tailed == (moments[3] > 5)
    points = to_sorted_pandas(
        output(spark, tmp_path, "severity_residual_qq"), "position"
    )
    np.testing.assert_allclose(points["residual"], np.sort(residuals), atol=1e-3)


def test_missing_reported_amount_falls_back_to_final_amount_with_leakage_warning(
    spark, small_book, tmp_path, caplog
):
    tables = {
        name: books.read(small_book, name)
        for name in ("customers", "policies", "claims")
    }
    input_dir = books.write(
        tmp_path,
        **tables | {"claims": tables["claims"].drop_columns("reported_claim_amount")},
    )
    pdf = to_sorted_pandas(claim_models.severity_design(spark, input_dir))
    assert "leaks" in caplog.text
    assert (
        pdf["large_and_fast_flag"]
        == pdf.eval("claim_amount > 4000 and claim_report_delay_days <= 3")
    ).all()


def predicted(master: pd.DataFrame, coefficients_df) -> pd.Series:
    features = master.assign(
        const=1.0, claim_report_delay_days=0, **dict.fromkeys(designs.COST_SIGNALS, 0)
    )
    features = pd.get_dummies(
        features, columns=list(designs.CATEGORICAL_COLUMNS), dtype=float
    )
    features = features.assign(
        **{name: master.eval(formula) for name, formula in designs.INTERACTIONS.items()}
    )
    return np.exp(
        sum(
            features.get(row.term, 0) * row.coefficient
            for row in coefficients_df.collect()
        )
    )


def assert_pricing_matches_models(
    priced: pd.DataFrame, book: str, frequency_df, severity_df
) -> None:
    master = to_sorted_pandas(run_sql(book, warehouse_sql.POLICY_MASTER), "policy_id")
    frequency = predicted(master, frequency_df) * master["exposure_years"].where(
        master["exposure_years"] > 0, 1
    )
    frequency = frequency.clip(lower=1e-9)
    severity = predicted(master, severity_df).clip(lower=1e-9)
    assert priced["policy_id"].equals(master["policy_id"])
    np.testing.assert_allclose(priced["expected_claim_frequency"], frequency, rtol=1e-7)
    np.testing.assert_allclose(priced["expected_claim_severity"], severity, rtol=1e-7)
    loss_ratio = frequency * severity / master["annual_premium"].replace(0, np.nan)
    np.testing.assert_allclose(priced["expected_loss_ratio"], loss_ratio, rtol=1e-7)
    quartiles = pd.qcut(priced["pure_premium"], 4, labels=RISK_SEGMENTS).astype(object)
    assert priced["risk_segment"].fillna("").equals(quartiles.fillna(""))


def test_pricing_run_applies_both_fitted_models(spark, book, tmp_path):
    priced = to_sorted_pandas(
        pricing.pricing_run(spark, book, output_dir=tmp_path), "policy_id"
    )
    model_dfs = claim_models.frequency_coefficients(
        spark, book
    ), claim_models.severity_coefficients(spark, book)
    assert_pricing_matches_models(priced, book, *model_dfs)
    means = to_sorted_pandas(output(spark, tmp_path, "pure_premium_by_group"))
    assert set(means["dimension"]) == {"region", "vehicle_type", "risk_segment"}
    assert (
        output(spark, tmp_path, "price_validation").first().policy_count
        == priced["pure_premium"].count()
    )


@pytest.fixture
def written_from_customers(monkeypatch) -> list[list[str]]:
    """Record the columns of each Parquet write that reads directly from the customers source."""
    original_parquet = DataFrameWriter.parquet
    written_columns = []

    def spy_parquet(writer, *args, **kwargs):
        if any("customers.parquet" in file for file in writer._df.inputFiles()):
            written_columns.append(writer._df.columns)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_columns


def test_pricing_run_joins_customers_once(spark, odd_book, written_from_customers):
    pricing.pricing_run(spark, odd_book)
    assert len(written_from_customers) == 1


def test_pricing_run_accepts_saved_models(spark, small_book, odd_book, tmp_path):
    claim_models.frequency_model_run(spark, small_book, output_dir=tmp_path)
    claim_models.severity_model_run(spark, small_book, output_dir=tmp_path)
    priced = to_sorted_pandas(
        pricing.pricing_run(spark, odd_book, model_dir=tmp_path), "policy_id"
    )
    model_dfs = [
        output(spark, tmp_path, f"{name}_model") for name in ("frequency", "severity")
    ]
    assert_pricing_matches_models(priced, odd_book, *model_dfs)


def test_own_book_business_case_matches_priced_policies(spark, odd_book, tmp_path):
    pricing.pricing_run(spark, odd_book, output_dir=tmp_path)
    priced = to_sorted_pandas(output(spark, tmp_path, "priced_policies"))
    report_df = pricing.own_book_business_case(spark, odd_book)
    new_premiums = priced["annual_premium"] * np.where(
        priced["risk_segment"].isin(RISK_SEGMENTS[2:]), 1.1, 1
    )
    fraud_savings = priced.query("fraud_count_per_policy > 0")[
        "total_claim_amount_per_policy"
    ].sum()
    expected = (
        priced["pure_premium"].sum(),
        fraud_savings,
        (new_premiums - priced["pure_premium"]).sum(),
    )
    assert report_df.select(
        "total_expected_loss", "fraud_savings", "new_profit"
    ).first() == pytest.approx(expected)
    assert_same_rows(pricing.business_impact_report(spark, tmp_path), report_df)


def test_business_case_joins_once_and_prunes_unused_columns(
    spark, odd_book, written_from_customers
):
    pricing.own_book_business_case(spark, odd_book)
    (columns,) = written_from_customers
    assert not {"gender", "coverage_type", "customer_id", "loss_ratio"} & set(columns)


def make_synthetic_claim_counts(num_rows: int = 4000) -> pd.DataFrame:
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {"x": rng.normal(size=num_rows), "kind": rng.choice(["a", "b"], num_rows)}
    )
    return pdf.assign(
        claims=rng.poisson(np.exp(-1 + 0.5 * pdf["x"] + 0.7 * (pdf["kind"] == "b")))
    )


def test_redundant_terms_get_zero_coefficients_and_model_round_trips(
    spark, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_COLLECTED_NUMBERS", 100)
    df = spark.createDataFrame(
        make_synthetic_claim_counts().assign(
            constant=0.1, twice=lambda pdf: 2 * pdf["x"] + 1
        )
    )
    layout = FeatureLayout(("x", "constant", "twice"), {"kind": ("b", "never")})
    model = LinearModel.fit(df, newton.POISSON, layout, "claims")
    assert model.coefficients == pytest.approx((-1, 0.5, 0, 0, 0.7, 0), abs=0.08)
    assert [error is None for error in model.std_errors] == [
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert LinearModel.from_table(model.to_table(spark)) == model
    significance_rows = model.significance_table(spark).collect()
    for term, true_coefficient in zip(significance_rows, (-1, 0.5, 0.7), strict=True):
        assert term.ci_low < true_coefficient < term.ci_high and term.p_value < 1e-9


def test_fit_converges_with_extreme_outlier_and_zero_claim_level(spark, caplog):
    counts = make_synthetic_claim_counts()
    counts.loc[0, ["x", "claims"]] = 40.0, 1_000_000
    counts.loc[1:9, ["kind", "claims"]] = "c", 0
    df = spark.createDataFrame(counts)
    model = LinearModel.fit(
        df, newton.POISSON, FeatureLayout.fit(df, ["x"], ["kind"]), "claims"
    )
    residual = col("claims") - model.predict()
    assert df.agg(F.sum(residual), F.sum(residual * col("x"))).first() == pytest.approx(
        (0, 0), abs=1e-4
    )
    assert "not converged" not in caplog.text


def test_model_jobs_accept_empty_sources(spark, empty_book):
    for job in (
        claim_models.frequency_model_run,
        claim_models.severity_model_run,
        pricing.pricing_run,
    ):
        assert job(spark, empty_book).isEmpty()
    assert claim_models.severity_residual_diagnostics(spark, empty_book).collect() == [
        (0, None, None, None, False)
    ]
