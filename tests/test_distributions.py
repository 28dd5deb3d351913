import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from ratewright.functions.distributions import gamma_quantiles
from ratewright.operators.correlation import correlation_matrix
from ratewright.operators.fit_checks import fit_gamma, gamma_qq, normal_qq
from ratewright.operators.histograms import density_curves, histograms
from ratewright.plans import exploration, shared_sql
from ratewright.sources.scratch import small_table
from tests import books, brute_force
from tests.compare import to_sorted_pandas, run_sql


def column(spark, values):
    return small_table(spark, [(value,) for value in values], "x double")


def read_sorted_claim_amounts(book: str) -> np.ndarray:
    return np.sort(books.read(book, "claims")["claim_amount"].drop_null().to_numpy())


def assert_near_exact_density(curve: pd.DataFrame, values: np.ndarray) -> None:
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / math.sqrt(2 * math.pi)
    )
    assert curve["point"].tolist() == list(range(200))
    np.testing.assert_allclose(curve["x"], grid, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(
        curve["density"], exact, atol=0.001 * exact.max(), rtol=0
    )


def test_density_curves_match_exact_kde(spark, book):
    curves = to_sorted_pandas(
        exploration.portfolio_density_curves(spark, book), "point"
    )
    master = run_sql(
        book,
        f"WITH {shared_sql.POLICY_MASTER} SELECT claim_frequency, loss_ratio FROM policy_master",
    )
    for measure in master.column_names:
        assert_near_exact_density(
            curves[curves["measure"] == measure], master[measure].drop_null().to_numpy()
        )


def test_kde_handles_spike_between_grid_points(spark):
    values = np.concatenate(
        [np.random.default_rng(3).normal(0, 1, 50_000), [-1e4, 1e4]]
    )
    curve_df = density_curves(spark.createDataFrame(pd.DataFrame({"x": values})), ["x"])
    assert_near_exact_density(to_sorted_pandas(curve_df, "point"), values)


@pytest.mark.parametrize("values", [[], [None], [2.0, 2.0]])
def test_kde_and_gamma_fit_require_two_distinct_values(spark, values):
    df = column(spark, values)
    assert density_curves(df, ["x"]).isEmpty()
    assert fit_gamma(df, "x").shape is None
    assert gamma_qq(df, "x").isEmpty()


def test_histogram_centres_constant_and_ignores_non_finite_values(spark):
    bins = to_sorted_pandas(
        histograms(
            column(spark, [7.0, 7.0, None, math.inf, math.nan]), {"x": 4}, "size"
        ),
        "bin",
    )
    assert bins[["bin_start", "size"]].values.tolist() == [
        [6.5, 0],
        [6.75, 0],
        [7.0, 2],
        [7.25, 0],
    ]


def test_normal_qq_matches_standard_library(spark, book):
    points = to_sorted_pandas(exploration.severity_normal_qq(spark, book), "position")
    values = read_sorted_claim_amounts(book)
    theoretical = [
        NormalDist().inv_cdf(probability)
        for probability in brute_force.plotting_positions(len(values))
    ]
    assert points["position"].tolist() == list(range(1, len(values) + 1))
    assert points["claim_amount"].tolist() == values.tolist()
    np.testing.assert_allclose(points["theoretical_quantile"], theoretical, atol=1e-10)
    np.testing.assert_allclose(
        points[["slope", "intercept"]].drop_duplicates(),
        [np.polyfit(theoretical, values, 1)],
    )


def test_normal_qq_median_is_exactly_zero_and_single_point_has_no_fit_line(spark):
    assert normal_qq(column(spark, [4.0]), "x").collect() == [(1, 4.0, 0.0, None, None)]
    assert (
        to_sorted_pandas(normal_qq(column(spark, [1.0] * 7), "x"), "position")[
            "theoretical_quantile"
        ][3]
        == 0
    )


def test_gamma_fit_maximises_likelihood(spark, book):
    count, shape, scale, loglik = exploration.severity_gamma_fit(spark, book).collect()[
        0
    ]
    values = read_sorted_claim_amounts(book)[read_sorted_claim_amounts(book) > 0]

    def compute_loglik(shape: float) -> float:
        scale = values.mean() / shape
        return (
            (shape - 1) * np.log(values)
            - values / scale
            - shape * math.log(scale)
            - math.lgamma(shape)
        ).sum()

    assert (count, shape * scale, loglik) == pytest.approx(
        (len(values), values.mean(), compute_loglik(shape)), rel=1e-12
    )
    assert compute_loglik(shape) > max(
        compute_loglik(shape * (1 - 1e-6)), compute_loglik(shape * (1 + 1e-6))
    )


def test_gamma_fit_is_numerically_stable_for_nearly_equal_values(spark):
    assert fit_gamma(column(spark, [1e6 - 1, 1e6 + 1]), "x").shape == pytest.approx(
        1e12, rel=1e-6
    )


def test_gamma_qq_quantiles_match_plotting_positions(spark, book):
    points = to_sorted_pandas(exploration.severity_gamma_qq(spark, book), "position")
    values = read_sorted_claim_amounts(book)[read_sorted_claim_amounts(book) > 0]
    fit = exploration.severity_gamma_fit(spark, book).collect()[0]
    theoretical = points["theoretical_quantile"]
    assert points["claim_amount"].tolist() == values.tolist()
    assert (np.diff(theoretical) > 0).all()
    for index in [*range(0, len(values), 97), len(values) - 1]:
        cdf = brute_force.gamma_tail(
            fit.shape, theoretical[index] / fit.scale, upper=False
        )
        assert cdf == pytest.approx(
            brute_force.plotting_positions(len(values))[index], rel=1e-9
        )
    np.testing.assert_allclose(
        points[["slope", "intercept"]].drop_duplicates(),
        [np.polyfit(theoretical, values, 1)],
    )


@pytest.mark.parametrize("shape", [0.05, 0.3, 1.0, 2.2, 40.0, 5e3, 9e5, 2e6])
@pytest.mark.parametrize("upper", [False, True])
def test_gamma_quantiles_are_accurate_in_extreme_tails(shape, upper):
    probs = np.array([1e-12, 1e-6, 0.01, 0.2, 0.5])
    actual = gamma_quantiles(probs, np.full(len(probs), upper), shape)
    assert [brute_force.gamma_tail(shape, x, upper) for x in actual] == pytest.approx(
        probs, rel=1e-9 + shape * 1e-11
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"a": rng.normal(size=3000), "constant": 0.1, "absent": np.nan})
    pdf["far"] = 1e9 + pdf["a"] + rng.normal(size=3000)
    pdf["early"] = pdf["a"].where(pdf.index < 100)
    pdf["late"] = pdf["a"].where(pdf.index > 2900)
    pdf["constant_early"] = pdf["far"].where(pdf.index >= 100, 0.3)
    actual = to_sorted_pandas(
        correlation_matrix(spark.createDataFrame(pdf).repartition(5), list(pdf))
    )
    reference = pdf.drop(columns="absent").sort_index(axis=1)
    matrix = actual.pivot(index="variable_a", columns="variable_b")
    np.testing.assert_allclose(
        matrix["correlation"],
        reference.assign(far=reference["far"] - 1e9).corr(),
        atol=1e-8,
    )
    np.testing.assert_array_equal(
        matrix["pair_count"],
        reference.notna().T.astype(int) @ reference.notna().astype(int),
    )
