"""Naive single-machine reference implementations that the tests compare results against."""

import math
from itertools import combinations

import numpy as np
import pandas as pd


def feature_matrix(design: pd.DataFrame, terms) -> np.ndarray:
    return np.column_stack(
        [design[list(terms)].to_numpy(float), np.stack(design["indicators"])]
    )


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def log_link_regression(
    design: np.ndarray, target: np.ndarray, family: str, offset=0.0
):
    """Return GLM coefficients and standard errors, fitted by iteratively reweighted least squares (IRLS)."""
    linear_predictor = np.log((target + target.mean()) / 2)
    for _ in range(200):
        mean = np.exp(linear_predictor)
        sqrt_weight = np.sqrt(mean) if family == "poisson" else np.ones(len(target))
        working_response = linear_predictor - offset + (target - mean) / mean
        coefficients = np.linalg.lstsq(
            design * sqrt_weight[:, None], working_response * sqrt_weight
        )[0]
        linear_predictor = design @ coefficients + offset
    scale = (
        1
        if family == "poisson"
        else (((target - mean) / mean) ** 2).sum() / (len(target) - design.shape[1])
    )
    std_errors = np.sqrt(
        scale * (np.linalg.pinv(design * sqrt_weight[:, None]) ** 2).sum(axis=1)
    )
    return coefficients, std_errors


def auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (
        float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))
        if score_diffs.size
        else None
    )


def distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with the diagonal set to infinity."""
    distance_matrix = np.array(
        [np.linalg.norm(points - point, axis=1) for point in points]
    )
    np.fill_diagonal(distance_matrix, np.inf)
    return distance_matrix


def tree_expected_value(
    tree: dict, values: dict, known_features, node: int = 0
) -> float:
    """Return a tree's expected fraud share for a row, conditioned only on `known_features`."""
    left = tree["left_child"][node]
    right = tree["right_child"][node]
    feature = tree["feature"][node]
    if left < 0:
        return tree["fraud_share"][node]
    if feature in known_features:
        return tree_expected_value(
            tree,
            values,
            known_features,
            left if values[feature] <= tree["threshold"][node] else right,
        )
    weighted_sum = sum(
        tree["cover"][child] * tree_expected_value(tree, values, known_features, child)
        for child in (left, right)
    )
    return weighted_sum / tree["cover"][node]


def shapley_values(trees: list[dict], values: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all subsets of the features that each tree uses."""
    contributions = dict.fromkeys(values, 0.0)
    for tree in trees:
        features = sorted(set(tree["feature"]) - {""})
        subsets = [
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        ]
        expectations = {
            subset: tree_expected_value(tree, values, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in set(features) - subset:
                weight = 1 / (len(features) * math.comb(len(features) - 1, len(subset)))
                contributions[feature] += (
                    weight
                    * (expectations[subset | {feature}] - expectations[subset])
                    / len(trees)
                )
    return contributions


def plotting_positions(size: int) -> np.ndarray:
    positions = (np.arange(1, size + 1) - 0.3175) / (size + 0.365)
    positions[-1] = 0.5 ** (1 / size)
    positions[0] = 1 - positions[-1]
    return positions


def gamma_tail(shape: float, x: float, upper: bool) -> float:
    """Return the upper or lower gamma tail probability at `x`, using Simpson's rule on the density of ln(x)."""
    log_span = 12 / math.sqrt(shape) + 40 / shape
    end = math.log(x + 80 + 12 * math.sqrt(shape)) if upper else math.log(x) - log_span
    log_x, step = np.linspace(math.log(x), end, 200_001, retstep=True)
    density = np.exp(shape * log_x - np.exp(log_x) - math.lgamma(shape))
    return abs(step) / 3 * (density[:-1:2] + 4 * density[1::2] + density[2::2]).sum()
