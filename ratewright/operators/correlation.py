"""Pairwise-complete correlation matrix for DataFrames with missing values."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.columns import quoted

_PARTIAL_MOMENTS_SCHEMA = """
    variable_a string, variable_b string, pairs bigint, mean_a double, mean_b double,
    squares_a double, squares_b double, products double
"""

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of `variables`, using rows where both are present.

    All-null variables are omitted. MLlib requires complete rows, and one `corr` aggregate per pair
    exceeds codegen limits, so each task aggregates all pairs with a few matrix products instead.
    """
    numeric_df = df.selectExpr(*[f"double({quoted(name)})" for name in variables])
    partials_df = numeric_df.mapInArrow(
        partial(_compute_partial_moments, list(variables)), _PARTIAL_MOMENTS_SCHEMA
    )
    pair_window = "OVER (PARTITION BY variable_a, variable_b)"
    delta_template = f"mean_{{0}} - try_divide(sum(pairs * mean_{{0}}) {pair_window}, sum(pairs) {pair_window}) AS gap_{{0}}"
    squares_template = """IF(sum(squares_{0}) > 0 OR min(IF(pairs > 0, mean_{0}, NULL)) < max(IF(pairs > 0, mean_{0}, NULL)),
                    sum(squares_{0} + pairs * gap_{0} * gap_{0}), NULL)"""
    denominator = (
        f"sqrt({squares_template.format('a')} * {squares_template.format('b')})"
    )
    matrix_df = (
        partials_df.selectExpr(
            "*", delta_template.format("a"), delta_template.format("b")
        )
        .groupBy("variable_a", "variable_b")
        .agg(
            expr("sum(pairs) AS pair_count"),
            expr(
                f"try_divide(sum(products + pairs * (gap_a * gap_b)), {denominator}) AS correlation"
            ),
        )
    )
    has_values_template = "max(pair_count) OVER (PARTITION BY variable_{}) > 0"
    both_have_values = expr(
        f"{has_values_template.format('a')} AND {has_values_template.format('b')}"
    )
    return (
        matrix_df.withColumn("both_occur", both_have_values)
        .filter("both_occur")
        .drop("both_occur")
    )


class _Moments(NamedTuple):
    """Pairwise moments. Entry [a, b] of each matrix describes variable a over the rows where b is also present."""

    pairs: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_partial_moments(
    variables: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size = len(variables)
    pair_counts, mean, squares, products = reduce(
        _merge_moments,
        map(_compute_moments, batches),
        _Moments(*np.zeros((4, size, size))),
    )
    names = np.repeat(variables, size).reshape(size, size)
    matrices = [
        names,
        names.T,
        pair_counts.astype(np.int64),
        mean,
        mean.T,
        squares,
        squares.T,
        products,
    ]
    fields = [field.split()[0] for field in _PARTIAL_MOMENTS_SCHEMA.split(",")]
    yield pa.record_batch([matrix.ravel() for matrix in matrices], fields)


def _compute_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    present = ~np.isnan(values)
    mask = present.astype(float)
    pair_counts = mask @ mask.T
    column_means = np.nansum(values, axis=1) / np.maximum(pair_counts.diagonal(), 1)
    centred = np.where(present, values - column_means[:, None], 0)
    offset = centred @ mask.T / np.maximum(pair_counts, 1)
    raw_squares = centred**2 @ mask.T
    mean = column_means[:, None] + offset
    squares = raw_squares - pair_counts * offset**2
    products = centred @ centred.T - pair_counts * (offset * offset.T)
    # Recompute unstable pairs relative to their first observation. This restores precision and gives exactly 0 for constants.
    unstable = (squares <= _CANCELLATION_THRESHOLD * raw_squares) & (pair_counts > 0)
    for a, b in np.argwhere(np.triu(unstable | unstable.T)):
        pair_values = values[[a, b]][:, present[a] & present[b]]
        deviations = pair_values - pair_values[:, :1]
        mean[a, b], mean[b, a] = pair_values[:, 0] + deviations.mean(axis=1)
        deviations -= deviations.mean(axis=1, keepdims=True)
        (squares[a, b], products[a, b]), (products[b, a], squares[b, a]) = (
            deviations @ deviations.T
        )
    return _Moments(pair_counts, mean, squares, products)


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    pair_counts = first.pairs + second.pairs
    delta = second.mean - first.mean
    weight = second.pairs / np.maximum(pair_counts, 1)
    return _Moments(
        pair_counts,
        first.mean + weight * delta,
        first.squares + second.squares + first.pairs * weight * delta**2,
        first.products + second.products + first.pairs * weight * (delta * delta.T),
    )
