"""Score calibration by an additive shift that matches the mean score to a target rate."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

# Each scan covers this many bisection steps and returns at most 2 * 2^13 groups.
_BISECTIONS_PER_SCAN = 13


def find_shift(
    df: DataFrame,
    score_col: str,
    target: float,
    max_score: float,
    interval: tuple[float, float],
    bisections: int,
) -> float:
    """Bisect `interval` for the shift at which the mean of the scores, clipped to [0, max_score], reaches `target`.

    To avoid one scan per bisection step, each scan computes the mean at every midpoint the next 13 steps
    could visit. The mean is non-decreasing in the shift, so bisection converges where it crosses the target.
    """
    low, high = interval
    while bisections:
        scan_bisections = min(bisections, _BISECTIONS_PER_SCAN)
        width = (high - low) / 2**scan_bisections
        means = _means_on_grid(df, score_col, max_score, low, width, 2**scan_bisections)
        low += width * int(np.count_nonzero(means[1:] < target))
        high = low + width
        bisections = bisections - scan_bisections
    return (low + high) / 2


def _means_on_grid(
    df: DataFrame,
    score_col: str,
    max_score: float,
    low: float,
    width: float,
    steps: int,
) -> np.ndarray:
    """Return the mean clipped score for each shift on the grid `low + step * width`."""

    def first_step_above(limit: float):
        return expr(
            f"least({steps}, greatest(0, ceil(({limit - low!r}D - {score_col}) / {width!r}D)))"
        )

    groups = (
        df.filter(isnotnull(score_col))
        .groupBy(
            first_step_above(0.0).alias("enters"),
            first_step_above(max_score).alias("leaves"),
        )
        .agg(count("*").alias("count"), F.sum(score_col).alias("sum"))
        .toArrow()
    )
    start_steps, cap_steps, counts, sums = (
        column.to_numpy() for column in groups.columns
    )

    def running_total(step_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(step_indices, weights, steps + 1).cumsum()[:steps]

    capped_counts = running_total(cap_steps, counts)
    unclipped_counts = running_total(start_steps, counts) - capped_counts
    shifts = low + width * np.arange(steps)
    return (
        running_total(start_steps, sums)
        - running_total(cap_steps, sums)
        + unclipped_counts * shifts
        + capped_counts * max_score
    ) / max(counts.sum(), 1)
