"""Aggregate expressions with fixed-size state. They ignore nulls and return null where undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    isnotnull,
    kurtosis,
    ln,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    skewness,
    spark_partition_id,
    sqrt,
    var_samp,
    when,
)

from ratewright.functions.columns import (
    ColumnOrName,
    named,
    zero_if_null,
    ratio,
    ratio_if_positive,
)


def total(column: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(column))


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check for at least two distinct values. Variance is unreliable: merging partial aggregates adds rounding error."""
    return F.min(column) < F.max(column)


def _has_multiple_paired_values(
    column: ColumnOrName, paired_column: ColumnOrName
) -> Column:
    return has_multiple_values(when(isnotnull(paired_column), named(column)))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows where both values are non-null."""
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    return when(
        _has_multiple_paired_values(x, y) & _has_multiple_paired_values(y, x),
        ratio(regr_sxy(y, x), denominator),
    )


def linear_fit_coefficients(x: ColumnOrName, y: ColumnOrName) -> list[Column]:
    """Return the `slope` and `intercept` of the least-squares regression of y on x."""
    is_defined = _has_multiple_paired_values(x, y)
    return [
        when(is_defined, regr_slope(y, x)).alias("slope"),
        when(is_defined, regr_intercept(y, x)).alias("intercept"),
    ]


def skewness_and_kurtosis(column: ColumnOrName) -> list[Column]:
    """Return the population `skewness` and `kurtosis` (0 and 3 for a normal distribution)."""
    is_defined = has_multiple_values(column)
    return [
        when(is_defined, skewness(column)).alias("skewness"),
        when(is_defined, kurtosis(column) + 3).alias("kurtosis"),
    ]


def dispersion(count: ColumnOrName) -> Column:
    """Return the sample variance-to-mean ratio, which is 1 for Poisson counts."""
    return ratio_if_positive(var_samp(count), avg(count))


def root_mean_square(column: ColumnOrName) -> Column:
    column = named(column)
    return sqrt(avg(column * column))


def prediction_errors(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    """Return the mean absolute error (`mae`) and root mean squared error (`rmse`)."""
    error = named(actual) - named(predicted)
    return [avg(F.abs(error)).alias("mae"), root_mean_square(error).alias("rmse")]


def poisson_deviance(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the mean Poisson deviance. Predictions must be positive."""
    actual = named(actual)
    predicted = named(predicted)
    log_term = when(actual > 0, actual * ln(actual / predicted)).otherwise(0.0)
    return avg(2 * (log_term - actual + predicted))


def sketch_merge_key(num_buckets: int = 1024) -> Column:
    """Return a grouping key for a two-stage sketch merge, so that no single task receives every partial sketch."""
    return spark_partition_id() % num_buckets
