"""In-sample goodness-of-fit statistics for Poisson and Gamma regressions."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide

from ratewright.functions.distributions import gamma_log_density
from ratewright.models.linear import LinearModel

COLUMNS = """
    row_count bigint, residual_df bigint, deviance double, null_deviance double, pearson_chi2 double, scale double,
    log_likelihood double, pseudo_r2 double
"""


class FitStatistics(NamedTuple):
    """`null_deviance` is the intercept-only deviance and `pseudo_r2` is Cox-Snell. Undefined statistics are None."""

    row_count: int = 0
    residual_df: int = 0
    deviance: float | None = None
    null_deviance: float | None = None
    pearson_chi2: float | None = None
    scale: float | None = None
    log_likelihood: float | None = None
    pseudo_r2: float | None = None


def poisson_statistics(
    df: DataFrame, model: LinearModel, target: str, offset: str
) -> FitStatistics:
    """Compute Poisson fit statistics in one scan grouped by count; n events give at most sqrt(2 n) + 1 groups."""
    fitted = df.select(
        col(target).alias("y"),
        model.predict(offset).alias("p"),
        col(offset).alias("offset"),
    )
    sum_exprs = {
        "size": "1",
        "deviance": "2 * (IF(y = 0, 0, y * ln(try_divide(y, p))) - y + p)",
        "chi2": "IF(y = 0, p, try_divide(pow(y - p, 2), p))",
        "exposure": "exp(offset)",
        "log_rates": "IF(y = 0, 0, y * (ln(y) - offset))",
    }
    groups = (
        fitted.groupBy("y")
        .agg(*[expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items()])
        .collect()
    )
    if not groups:
        return FitStatistics(scale=1.0)
    row_count, deviance, chi2, exposure, log_rates = (
        sum(group[name] or 0 for group in groups) for name in sum_exprs
    )
    events = sum(group.y * group.size for group in groups)
    null_deviance = (
        2 * (log_rates - events * math.log(events / exposure)) if events else 0.0
    )
    saturated_log_likelihood = sum(
        size * (y * math.log(y) - y - math.lgamma(y + 1)) for y, size, *_ in groups if y
    )
    stats = (
        float(deviance),
        null_deviance,
        float(chi2),
        1.0,
        saturated_log_likelihood - deviance / 2,
    )
    return _with_pseudo_r2(
        FitStatistics(row_count, row_count - model.course.rank, *stats)
    )


def gamma_statistics(df: DataFrame, model: LinearModel, target: str) -> FitStatistics:
    """Compute Gamma fit statistics in one scan. The log-likelihood is evaluated at the Pearson scale estimate."""
    fitted = df.select(
        col(target).alias("y"), try_divide(target, model.predict()).alias("ratio")
    )
    row_count, deviance, chi2, mean, mean_log = fitted.selectExpr(
        "count(*)",
        "2 * sum(ratio - 1 - ln(ratio))",
        "sum(pow(ratio - 1, 2))",
        "avg(y)",
        "avg(ln(y))",
    ).first()
    if not row_count:
        return FitStatistics()
    residual_dof = row_count - model.course.rank
    scale = chi2 / residual_dof if residual_dof > 0 else None
    log_likelihood = (
        row_count * gamma_log_density(1 / scale, mean_log, deviance / (2 * row_count))
        if scale
        else None
    )
    null_deviance = 2 * row_count * (math.log(mean) - mean_log)
    return _with_pseudo_r2(
        FitStatistics(
            row_count,
            residual_dof,
            deviance,
            null_deviance,
            chi2,
            scale,
            log_likelihood,
        )
    )


def _with_pseudo_r2(stats: FitStatistics) -> FitStatistics:
    if not stats.scale:
        return stats
    explained_deviance = max(stats.null_deviance - stats.deviance, 0)
    return stats._replace(
        pseudo_r2=-math.expm1(-explained_deviance / (stats.scale * stats.row_count))
    )
