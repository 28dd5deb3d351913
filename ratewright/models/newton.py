"""Maximum likelihood estimation for generalised linear models, using Newton's method with one scan per iteration.

Each task sums the gradient and Hessian over its partition, and only those partial sums are collected.
MLlib's regression is not used because it never backtracks when a step overshoots, gives no standard
errors when terms are collinear, and cannot penalise the intercept.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ratewright.errors import UnsuitableDataError
from ratewright.functions.matrices import to_arrays, to_matrix
from ratewright.session import get_setting

log = logging.getLogger(__name__)

MAX_STEPS = 100

# Convergence tolerance: stop once a step would move the coefficients by about 1e-5 standard errors.
_CONVERGED = 1e-10

# Collinearity tolerance: a term is redundant if the preceding terms explain all but this fraction of it.
_REDUNDANT = 1e-11

# Maximum number of values collected to the driver per iteration. Above this, an extra stage merges partial sums first.
MAX_COLLECTED_NUMBERS = 2**22
MAX_TERMS = 2**11

_PARTIAL_SUMS = StructType([StructField("sums", ArrayType(DoubleType()))])


@dataclass(frozen=True)
class Family:
    """A GLM family. `derivatives` maps target and linear predictor to per-row loss, negative gradient and curvature.

    `guess` estimates the initial linear predictor from the target alone.
    """

    name: str
    derivatives: Callable[
        [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]
    guess: Callable[[np.ndarray], np.ndarray]
    has_dispersion: bool = False


def _poisson_derivatives(target: np.ndarray, linear: np.ndarray):
    mean = np.exp(linear)
    return mean - target * linear, target - mean, mean


def _gamma_derivatives(target: np.ndarray, linear: np.ndarray):
    ratio = target * np.exp(-linear)
    return ratio + linear, ratio - 1, ratio


def _logistic_derivatives(target: np.ndarray, linear: np.ndarray):
    softplus = np.logaddexp(0, linear)
    mean = np.exp(linear - softplus)
    return softplus - target * linear, target - mean, mean * np.exp(-softplus)


POISSON = Family("poisson", _poisson_derivatives, lambda target: np.log(target + 0.5))
GAMMA = Family("gamma", _gamma_derivatives, np.log, has_dispersion=True)
LOGISTIC = Family("logistic", _logistic_derivatives, np.zeros_like)


class ConvergenceInfo(NamedTuple):
    """Fit diagnostics: the number of linearly independent terms, the iteration count, and whether the fit converged."""

    rank: int
    steps: int
    converged: bool


@dataclass(frozen=True)
class _NewtonSums:
    rows: float
    loss: float
    squared_residuals: float
    gradient: np.ndarray
    curvature: np.ndarray


def maximise_likelihood(
    training_df: DataFrame,
    family: Family,
    terms: int,
    level_counts: Sequence[int] = (),
    penalty: float = 0.0,
) -> tuple[np.ndarray, np.ndarray, ConvergenceInfo]:
    """Fit a GLM and return its coefficients and standard errors (intercept first) and convergence info.

    `training_df` should be materialized. Its columns are target, offset, weight, the `numbers` array, and one level
    index per category in `level_counts`. One-hot indicators are sparse, so they are built inside each task.

    `penalty` is the L2 regularisation strength: `penalty` times half the sum of all squared coefficients is added
    to the loss. A term that is constant or collinear with earlier terms gets coefficient 0 and standard error NaN.
    """
    if terms > int(get_setting(training_df.sparkSession, "maxTerms", MAX_TERMS)):
        raise UnsuitableDataError(
            f"This regression would have {terms} terms, more than spark.ratewright.maxTerms."
        )
    partition_count = training_df.rdd.getNumPartitions()

    def compute_sums(at: np.ndarray | None) -> _NewtonSums:
        partials_df = training_df.mapInArrow(
            partial(_compute_partial_sums, family, terms, level_counts, at),
            _PARTIAL_SUMS,
        )
        return _collect_sums(partials_df, partition_count, terms)

    ridge = penalty * np.eye(terms)
    initial_sums = compute_sums(None)
    active_mask = _independent_terms(initial_sums.curvature + ridge)
    coefficients = np.zeros(terms)
    best_loss = initial_sums.loss
    step = (
        _invert_submatrix(initial_sums.curvature + ridge, active_mask)
        @ initial_sums.gradient
    )
    best_sums = initial_sums
    iterations = 0
    converged = False
    while iterations < MAX_STEPS and not converged:
        iterations += 1
        candidate = coefficients + step
        sums = compute_sums(candidate)
        loss = sums.loss + penalty * (candidate @ candidate) / 2
        if not (
            loss <= best_loss + 1e-10 * abs(best_loss)
            and np.isfinite(sums.curvature).all()
        ):
            step = step / 2
            continue
        coefficients = candidate
        best_loss = loss
        best_sums = sums
        gradient = sums.gradient - penalty * candidate
        step = _invert_submatrix(sums.curvature + ridge, active_mask) @ gradient
        converged = bool(gradient @ step < _CONVERGED)
    if converged:
        coefficients = coefficients + step
    else:
        log.warning(
            "The %s model has not converged after %d steps.", family.name, MAX_STEPS
        )

    if family.has_dispersion:
        # With a log link, the Gamma family's Fisher information is just X'X, which the first scan already computed.
        residual_dof = best_sums.rows - active_mask.sum()
        covariance = _invert_submatrix(initial_sums.curvature, active_mask) * (
            best_sums.squared_residuals / residual_dof if residual_dof else np.nan
        )
    else:
        covariance = _invert_submatrix(best_sums.curvature + ridge, active_mask)
    std_errors = np.where(active_mask, np.sqrt(np.abs(covariance.diagonal())), np.nan)
    return (
        coefficients,
        std_errors,
        ConvergenceInfo(int(active_mask.sum()), iterations, converged),
    )


def _collect_sums(
    partials_df: DataFrame, partition_count: int, terms: int
) -> _NewtonSums:
    max_partitions = MAX_COLLECTED_NUMBERS // terms**2
    if partition_count > max_partitions:
        partials_df = partials_df.repartition(max_partitions, "sums").mapInArrow(
            _merge_partial_sums, _PARTIAL_SUMS
        )
    sums = sum(
        (np.array(row.sums) for row in partials_df.collect()),
        np.zeros(3 + terms + terms**2),
    )
    return _NewtonSums(
        *sums[:3], sums[3 : 3 + terms], sums[3 + terms :].reshape(terms, terms)
    )


def _compute_partial_sums(
    family: Family,
    terms: int,
    level_counts: Sequence[int],
    at: np.ndarray | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's Newton sums at the coefficients `at`.

    If `at` is None, accumulate the least-squares system for the initial coefficients, and the loss at zero.
    """
    sums = np.zeros(3 + terms + terms**2)
    for batch in batches:
        target, offset, weight = (column.to_numpy() for column in batch.columns[:3])
        levels = zip(batch.columns[4:], level_counts, strict=True)
        indicators = [
            level.to_numpy()[:, None] == np.arange(1, count + 1)
            for level, count in levels
        ]
        design = np.hstack(
            [np.ones((batch.num_rows, 1)), to_matrix(batch["numbers"]), *indicators]
        )
        with np.errstate(over="ignore", invalid="ignore"):
            linear = family.guess(target) if at is None else design @ at + offset
            loss, residual, curvature = family.derivatives(target, linear)
            if at is None:
                loss, residual = family.derivatives(target, offset)[
                    0
                ], residual + curvature * (linear - offset)
            hessian = (design.T * (weight * curvature)) @ design
            totals = [batch.num_rows, weight @ loss, weight @ residual**2]
            sums += np.concatenate(
                [totals, (weight * residual) @ design, hessian.ravel()]
            )
    yield pa.record_batch({"sums": to_arrays(sums[None])})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = [to_matrix(batch["sums"]).sum(axis=0) for batch in batches]
    if totals:
        yield pa.record_batch({"sums": to_arrays(np.sum(totals, axis=0)[None])})


def _independent_terms(gram: np.ndarray) -> np.ndarray:
    """Return a mask of the terms that are linearly independent of all earlier terms, using Gaussian elimination."""
    residual = gram.copy()
    active_mask = np.zeros(len(gram), bool)
    for term in range(len(gram)):
        if residual[term, term] > _REDUNDANT * gram[term, term]:
            active_mask[term] = True
            residual -= np.outer(residual[term], residual[term]) / residual[term, term]
    return active_mask


def _invert_submatrix(matrix: np.ndarray, active_mask: np.ndarray) -> np.ndarray:
    """Invert the submatrix selected by `active_mask`, with zeros elsewhere.

    The submatrix is rescaled first to avoid losing precision when terms have very different scales.
    """
    block = np.ix_(active_mask, active_mask)
    norms = np.sqrt(np.maximum(matrix[block].diagonal(), np.finfo(float).tiny))
    scale = np.outer(norms, norms)
    inverse = np.zeros_like(matrix)
    inverse[block] = np.linalg.pinv(matrix[block] / scale, hermitian=True) / scale
    return inverse
