"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001).

Each token has a fixed number of hashed features. Scores are relative to OUTSIDE, so each feature has two weights.
Every sequence is padded with an OUTSIDE token at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ratewright.llm.characters import find_true_runs

OUTSIDE, BEGIN, INSIDE = range(3)

_SEQUENCES_PER_BATCH = 128
_LEARNING_RATE = 0.3
_PENALTY = 0.02


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray  # Each feature's contribution to the BEGIN and INSIDE scores.
    transitions: (
        np.ndarray
    )  # Transition scores from the current tag (row) to the next tag (column).

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute BEGIN and INSIDE scores per token, given one array of feature IDs per feature template."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the most likely tags for one sequence using Viterbi decoding.

        A token whose emission scores are too low for any transition to offset is always OUTSIDE on the best path.
        Such tokens split the sequence into short independent segments, which are decoded as a batch, longest first.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        ).max(axis=1)
        starts, ends = find_true_runs(
            (emissions[:, 0] > -max_gain[BEGIN]) | (emissions[:, 1] > -max_gain[INSIDE])
        )
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        best_scores = np.tile([0, -np.inf, -np.inf], (len(starts), 1))
        backpointers = np.zeros((len(emissions), 3), np.int8)
        for step, n_active in enumerate(active_counts):
            positions = starts[:n_active] + step
            path_scores = best_scores[:n_active, :, None] + transitions
            backpointers[positions], best_scores[:n_active] = path_scores.argmax(
                axis=1
            ), path_scores.max(axis=1)
            best_scores[:n_active, BEGIN:] += emissions[positions]
        tags = np.zeros(len(emissions), np.int8)
        current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
        for step in reversed(range(len(active_counts))):
            positions = starts[: active_counts[step]] + step
            tags[positions] = current_tags[: len(positions)]
            current_tags[: len(positions)] = backpointers[positions, tags[positions]]
        return tags

    def expectations(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on (sequence, token, 2) scores; return tag marginals and expected transition counts."""
        scores = np.pad(
            emissions.astype(float), [(0, 0), (1, 1), (0, 0)], constant_values=-np.inf
        )
        scores = np.pad(scores, [(0, 0), (0, 0), (1, 0)])
        emission_factors = np.exp(scores - scores.max(axis=2, keepdims=True))
        transition_factors = np.exp(self.transitions)
        forward = emission_factors.copy()
        backward = emission_factors.copy()
        for step in range(1, emission_factors.shape[1]):
            forward[:, step] *= forward[:, step - 1] @ transition_factors
            forward[:, step] /= forward[:, step].sum(axis=1, keepdims=True)
            backward[:, -step - 1] *= backward[:, -step] @ transition_factors.T
            backward[:, -step - 1] /= backward[:, -step - 1].sum(axis=1, keepdims=True)
        pair_marginals = (
            forward[:, :-1, :, None] * transition_factors * backward[:, 1:, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)
        return pair_marginals[:, :-1].sum(axis=2), pair_marginals.sum(axis=(0, 1))


def train_crf(
    features: np.ndarray, tags: np.ndarray, n_features: int, epochs: int, seed: int
) -> LinearChainCRF:
    """Train a CRF by maximising the L2-regularised log-likelihood with AdaGrad.

    `features` has shape (template, sequence, token) and `tags` has shape (sequence, token).
    """
    model = LinearChainCRF(np.zeros((n_features, 2), np.float32), np.zeros((3, 3)))
    grad_sq_sums = [
        np.full(param.shape, 0.1) for param in (model.weights, model.transitions)
    ]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(tags)), 1 + len(tags) // _SEQUENCES_PER_BATCH
        ):
            feature_ids, true_tags = features[:, batch], tags[batch]
            marginals, grad_transitions = model.expectations(
                model.emissions(feature_ids)
            )
            errors = np.broadcast_to(
                marginals - np.eye(3)[true_tags], (*feature_ids.shape, 3)
            )
            grad_weights = [
                np.bincount(feature_ids.ravel(), errors[..., tag].ravel(), n_features)
                for tag in (BEGIN, INSIDE)
            ]
            padded_tags = np.pad(true_tags, [(0, 0), (1, 1)])
            np.subtract.at(
                grad_transitions, (padded_tags[:, :-1], padded_tags[:, 1:]), 1
            )
            for param, grad, grad_sq_sum in zip(
                (model.weights, model.transitions),
                (np.column_stack(grad_weights), grad_transitions),
                grad_sq_sums,
                strict=True,
            ):
                grad += _PENALTY * param
                grad_sq_sum += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return model
