import math

import numpy as np
import pytest

from ratewright.errors import UnsuitableDataError
from ratewright.insurance.designs import FREQUENCY_TERMS, SEVERITY_TERMS
from ratewright.models import newton
from ratewright.plans import claim_models, claim_models_sql, pricing
from tests import brute_force
from tests.compare import to_sorted_pandas, output, run_sql


def compute_irls_fitted_means(
    design: np.ndarray, target: np.ndarray, offset: np.ndarray, variance_power: int
) -> np.ndarray:
    """Return fitted means from iteratively reweighted least squares (IRLS) with a log link."""
    mean = np.full(len(target), target.mean())
    for _ in range(200):
        sqrt_weights = mean ** (1 - variance_power / 2)
        working_y = np.log(mean) - offset + (target - mean) / mean
        mean = np.exp(
            design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], working_y * sqrt_weights)[
                0
            ]
            + offset
        )
    return mean


def deviance(y: np.ndarray, mu: np.ndarray, variance_power: int) -> float:
    if variance_power == 1:
        return 2 * (y * np.log(np.maximum(y, 1) / mu) - y + mu).sum()
    return 2 * ((y - mu) / mu - np.log(y / mu)).sum()


def test_fit_summary_matches_reference_formulas(spark, small_book, tmp_path):
    summary = claim_models.claim_model_fit_summary(
        spark, small_book, output_dir=tmp_path
    ).collect()
    cases = {
        "frequency": (
            claim_models_sql.FREQUENCY_DESIGN,
            FREQUENCY_TERMS,
            "claim_count",
            1,
        ),
        "severity": (
            claim_models_sql.SEVERITY_DESIGN,
            SEVERITY_TERMS,
            "claim_amount",
            2,
        ),
    }
    assert sorted(row.model for row in summary) == list(cases)
    for row in summary:
        query, terms, target, power = cases[row.model]
        pdf = to_sorted_pandas(run_sql(small_book, query))
        design = brute_force.with_intercept(brute_force.feature_matrix(pdf, terms))
        y = pdf[target].to_numpy(float)
        offset = np.asarray(pdf.get("log_exposure", 0))
        mu = compute_irls_fitted_means(design, y, offset, power)
        null_mu = compute_irls_fitted_means(design[:, :1], y, offset, power)
        residual_dof = len(y) - np.linalg.matrix_rank(design)
        chi2 = ((y - mu) ** 2 / mu**power).sum()
        if power == 1:
            scale = 1
            loglik = (y * np.log(mu) - mu).sum() - sum(map(math.lgamma, y + 1))
        else:
            scale = chi2 / residual_dof
            k = residual_dof / chi2
            loglik = (
                k * np.log(k * y / mu) - k * y / mu - np.log(y) - math.lgamma(k)
            ).sum()
        model_deviance = deviance(y, mu, power)
        null_deviance = deviance(y, null_mu, power)
        r2 = 1 - math.exp((model_deviance - null_deviance) / (scale * len(y)))
        assert row[1:9] == pytest.approx(
            (
                len(y),
                residual_dof,
                model_deviance,
                null_deviance,
                chi2,
                scale,
                loglik,
                r2,
            )
        )
        assert row.converged and 1 < row.iterations < 20
        assert (
            output(spark, tmp_path, f"{row.model}_significance").count()
            == len(y) - residual_dof
        )
    assert (
        0.15
        < output(spark, tmp_path, "severity_test_residual_qq").count()
        / max(summary).row_count
        < 0.25
    )


def test_fit_statistics_are_null_for_empty_input(spark, empty_book):
    summary = claim_models.claim_model_fit_summary(spark, empty_book).collect()
    assert [(row.row_count, row.deviance, row.pseudo_r2) for row in summary] == [
        (0, None, None)
    ] * 2


def test_pricing_rejects_unconverged_saved_model(
    spark, small_book, tmp_path, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    claim_models.frequency_model_run(spark, small_book, output_dir=tmp_path)
    claim_models.severity_model_run(spark, small_book, output_dir=tmp_path)
    assert output(spark, tmp_path, "severity_fit").select(
        "iterations", "converged"
    ).first() == (1, False)
    with pytest.raises(UnsuitableDataError, match="frequency model has not converged"):
        pricing.pricing_run(spark, small_book, model_dir=tmp_path)
    assert (
        pricing.own_book_business_case(
            spark, small_book, model_dir=tmp_path, allow_unconverged=True
        ).count()
        == 1
    )
