"""Goodness-of-fit checks for a column: gamma distribution fitting and quantile-quantile (Q-Q) points."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from ratewright.functions import distributions
from ratewright.functions.aggregates import linear_fit_coefficients
from ratewright.operators.ordering import repeat_rows, running_counts
from ratewright.sources.scratch import materialize

# Below this, ln(mean) - mean(ln) loses precision to cancellation and is recomputed from deviations about the mean.
_LOG_GAP_CANCELLATION_THRESHOLD = 1e-4


@dataclass(frozen=True)
class GammaFit:
    """A fitted gamma distribution with location 0. The parameters are None with fewer than two distinct values."""

    count: int
    shape: float | None = None
    scale: float | None = None
    log_likelihood: float | None = None


def fit_gamma(df: DataFrame, column: str) -> GammaFit:
    """Fit a gamma distribution to the positive values of `column` by maximum likelihood."""
    positive_df = df.filter(f"{column} > 0")
    count, mean, mean_log, has_variance = positive_df.selectExpr(
        "count(*)",
        f"avg({column})",
        f"avg(ln({column}))",
        f"min({column}) < max({column})",
    ).collect()[0]
    if not has_variance:
        return GammaFit(count)
    log_gap = math.log(mean) - mean_log
    if log_gap < _LOG_GAP_CANCELLATION_THRESHOLD:
        deviation = f"({column} - {mean!r}D) / {mean!r}D"
        log_gap = positive_df.selectExpr(
            f"avg({deviation} - log1p({deviation}))"
        ).collect()[0][0]
    if log_gap <= 0:
        return GammaFit(count)
    shape = distributions.estimate_gamma_shape(log_gap)
    return GammaFit(
        count,
        shape,
        mean / shape,
        count * distributions.gamma_log_density(shape, mean_log, log_gap),
    )


def normal_qq(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value with its rank, its standard normal quantile and the fitted line's coefficients."""
    return _qq_points(df, column, distributions.normal_quantile)


def gamma_qq(df: DataFrame, column: str, fit: GammaFit | None = None) -> DataFrame:
    """Like `normal_qq`, for the positive values and their fitted gamma distribution. Empty if no fit is possible."""
    fit = fit or fit_gamma(df, column)
    if fit.shape is None:
        return normal_qq(df.limit(0), column)
    quantile_fn = partial(
        distributions.gamma_quantile, shape=fit.shape, scale=fit.scale
    )
    return _qq_points(df.filter(f"{column} > 0"), column, quantile_fn)


def _qq_points(
    df: DataFrame, column: str, quantile_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    expanded_df = repeat_rows(
        running_counts(df.select(column), column, {"n": lit(True)}), "n", "copy"
    )
    ranked_df = expanded_df.selectExpr("n_below + copy AS position", column, "n_total")
    # Filliben's (1975) plotting positions are symmetric, so they can be computed from the nearer tail.
    tail_rank = "least(position, n_total + 1 - position)"
    tail_prob = expr(f"""CASE WHEN 2 * position = n_total + 1 THEN 0.5D
                 WHEN {tail_rank} = 1 THEN -expm1(ln(0.5D) / n_total)
                 ELSE ({tail_rank} - 0.3175D) / (n_total + 0.365D) END""")
    theoretical = quantile_fn(col("tail"), expr("2 * position > n_total + 1")).alias(
        "theoretical_quantile"
    )
    points_df = materialize(
        ranked_df.withColumn("tail", tail_prob).select("position", column, theoretical)
    )
    coefficients = points_df.agg(
        *linear_fit_coefficients("theoretical_quantile", column)
    ).collect()[0]
    return points_df.withColumns(
        {
            name: lit(value).cast("double")
            for name, value in coefficients.asDict().items()
        }
    )
