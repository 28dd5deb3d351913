"""Quantile functions of the normal and gamma distributions, which Spark SQL lacks.

Both take the smaller tail probability (`tail`) and a flag marking it as the upper tail (`upper`),
because 1 - p loses most of its precision in the upper tail of a very large table.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import log, pandas_udf, sqrt, when

# Above this shape, the Wilson-Hilferty (1931) cubed-normal approximation of the gamma is accurate to nine digits.
_NORMAL_APPROX_MIN_SHAPE = 1e6

# Numerator and denominator coefficients of Wichura's (1988) algorithm AS 241, highest degree first: for the central
# region of the normal distribution, for its tails, and for tail probabilities below exp(-25).
_CENTRAL_COEFFS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_TAIL_COEFFS = (
    (
        7.745450142783414e-4,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-9,
        5.475938084995345e-4,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.0103343992922881e-7,
        2.7115555687434876e-5,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-7,
        1.8463183175100548e-5,
        7.868691311456133e-4,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)
_CENTRAL_HALF_WIDTH = 0.425


def _evaluate_rational(
    coefficients: Sequence[Sequence[float]], x: Column | np.ndarray
) -> Column | np.ndarray:
    numerator, denominator = (
        reduce(lambda acc, coeff: x * acc + coeff, polynomial)
        for polynomial in coefficients
    )
    return numerator / denominator


def normal_quantile(tail: Column, upper: Column) -> Column:
    """Return the standard normal quantile for tail probability `tail`, which should be a plain column reference."""
    q, r = 0.5 - tail, sqrt(-log(tail))
    abs_z = (
        when(
            q <= _CENTRAL_HALF_WIDTH,
            q * _evaluate_rational(_CENTRAL_COEFFS, _CENTRAL_HALF_WIDTH**2 - q * q),
        )
        .when(r <= 5, _evaluate_rational(_TAIL_COEFFS, r - 1.6))
        .otherwise(_evaluate_rational(_FAR_TAIL_COEFFS, r - 5))
    )
    return abs_z * when(upper, 1).otherwise(-1) + 0


def gamma_quantile(tail: Column, upper: Column, shape: float, scale: float) -> Column:
    """Return the gamma quantile for tail probability `tail`."""

    @pandas_udf("double")
    def quantile(tail_probs: pd.Series, is_upper: pd.Series) -> pd.Series:
        return pd.Series(
            scale * gamma_quantiles(tail_probs.to_numpy(), is_upper.to_numpy(), shape)
        )

    return quantile(tail, upper)


def normal_quantiles(tail: np.ndarray, upper: np.ndarray) -> np.ndarray:
    q, r = 0.5 - tail, np.sqrt(-np.log(tail))
    tail_abs_z = np.where(
        r <= 5,
        _evaluate_rational(_TAIL_COEFFS, r - 1.6),
        _evaluate_rational(_FAR_TAIL_COEFFS, r - 5),
    )
    abs_z = np.where(
        q <= _CENTRAL_HALF_WIDTH,
        q * _evaluate_rational(_CENTRAL_COEFFS, _CENTRAL_HALF_WIDTH**2 - q**2),
        tail_abs_z,
    )
    return np.where(upper, abs_z, -abs_z)


def gamma_quantiles(tail: np.ndarray, upper: np.ndarray, shape: float) -> np.ndarray:
    """Compute gamma quantiles by Newton's method on ln(tail) vs. ln(x). Concavity ensures convergence from any start."""
    cube_root = (
        1 - 1 / (9 * shape) + normal_quantiles(tail, upper) / (3 * math.sqrt(shape))
    )
    if shape > _NORMAL_APPROX_MIN_SHAPE:
        return shape * cube_root**3
    log_x_near_zero = (
        np.where(upper, np.log1p(-tail), np.log(tail)) + math.lgamma(shape + 1)
    ) / shape
    log_x = np.where(
        cube_root > 0.1,
        math.log(shape) + 3 * np.log(np.maximum(cube_root, 0.1)),
        log_x_near_zero,
    )
    for _ in range(100):
        log_slope = shape * log_x - np.exp(log_x) - math.lgamma(shape)
        log_tail = _log_gamma_tail(shape, np.exp(log_x), log_slope, upper)
        step = (np.log(tail) - log_tail) * np.exp(log_tail - log_slope)
        log_x += np.minimum(np.where(upper, -step, step), 2 + np.abs(log_x) / 2)
        if np.all(np.abs(step) < 1e-8):
            break
    return np.exp(log_x)


def _log_gamma_tail(
    shape: float, x: np.ndarray, log_slope: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Compute the log tail probability from a power series (lower tail) or a continued fraction (upper tail)."""
    num_terms = 50 + int(9 * math.sqrt(shape))
    is_large = x > shape + 2
    small_x, large_x = x[~is_large], x[is_large]
    series = np.ones_like(small_x)
    fraction = np.zeros_like(large_x)
    for k in range(num_terms, 0, -1):
        series = 1 + series * small_x / (shape + k)
        fraction = k * (k - shape) / (large_x + (2 * k + 1 - shape) - fraction)
    log_tail = log_slope.copy()
    log_tail[~is_large] += np.log(series / shape)
    log_tail[is_large] -= np.log(large_x + 1 - shape - fraction)
    return np.where(is_large == upper, log_tail, np.log(-np.expm1(log_tail)))


def estimate_gamma_shape(log_mean_ratio: float) -> float:
    """Return the maximum-likelihood shape estimate, given `log_mean_ratio` = ln(mean(x)) - mean(ln(x))."""
    low = 0.5 / log_mean_ratio
    high = 1 / log_mean_ratio
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _log_minus_digamma(mid) > log_mean_ratio else (low, mid)
        )
    return low


def _log_minus_digamma(x: float) -> float:
    """Compute ln(x) - digamma(x) by recurrence up to 30, where the asymptotic series reaches double precision."""
    num_steps = max(0, math.ceil(30 - x))
    y = x + num_steps
    series = (
        1 / (2 * y)
        + 1 / (12 * y**2)
        - 1 / (120 * y**4)
        + 1 / (252 * y**6)
        - 1 / (240 * y**8)
    )
    return series + math.log(x / y) + sum(1 / (x + step) for step in range(num_steps))


def gamma_log_density(shape: float, mean_log: float, log_mean_ratio: float) -> float:
    """Return the mean log density of a sample under its maximum-likelihood gamma fit."""
    if shape > _NORMAL_APPROX_MIN_SHAPE:
        shape_term = math.log(shape / (2 * math.pi)) / 2 - 1 / (12 * shape)
    else:
        shape_term = shape * (math.log(shape) - 1) - math.lgamma(shape)
    return shape_term - shape * log_mean_ratio - mean_log
