"""A convolutional text classifier in NumPy (Kim, 2014): hashed word embeddings, filters of several widths, global
max pooling, and a logistic output.

Each word vector is the sum of the word and prefix embeddings, so the model generalises to unseen forms of a stem.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np

from ratewright.llm.characters import (
    SpanHasher,
    classify_code_points,
    to_code_points,
    find_true_runs,
)

HASH_BITS = 21
PREFIX_LETTERS = (4, 5, 6)
VOCAB_SIZE = 2**15
EMBEDDING_DIM = 12
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Convolve words in fixed-size rows so that memory usage does not depend on text length.
_WORDS_PER_ROW = 64
_ROWS_PER_BATCH = 256
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

# Quantizing weights to this step makes convolutions exact in float32, so results match across batches and CPUs.
_QUANTIZATION_STEP = 2**-8

_TEXTS_PER_BATCH = 32
_LEARNING_RATES = (0.003, 0.003, 0.01, 0.02, 0.02)


def hash_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Return an array per text with one row per alphanumeric word: hashes of the lowercased word and its prefixes."""
    code_points, offsets = to_code_points(texts)
    normalized = classify_code_points(
        code_points, lambda char: ord(char.lower()[0]) * char.isalnum(), np.uint32
    )
    starts, ends = find_true_runs(normalized != 0)
    hasher = SpanHasher(normalized)
    prefix_hashes = [
        hasher.buckets(starts, np.minimum(starts + size, ends), HASH_BITS, size)
        for size in PREFIX_LETTERS
    ]
    hashes = np.column_stack([hasher.buckets(starts, ends, HASH_BITS), *prefix_hashes])
    return np.split(hashes, np.searchsorted(starts, offsets[1:]))[:-1]


@dataclass(frozen=True)
class Network:
    slots: (
        np.ndarray
    )  # Maps hash to embedding index. Index 0 is the zero vector, used for padding and unknown words.
    embeddings: np.ndarray
    filters: (
        np.ndarray
    )  # Shape (offset, dimension, filter). Narrower filters are zero-padded at trailing offsets.
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds of the positive class for each hashed text."""
        rows, row_offsets = self._rows(texts)
        pooled = np.maximum.reduceat(
            np.concatenate([batch.max(axis=0) for batch in self._responses(rows)]),
            row_offsets,
        )
        return (
            np.maximum(pooled + self.filter_biases, 0).astype(float) * self.output
        ).sum(axis=1) + self.output_bias

    def _rows(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices with shape (row, word, feature) and the index of each text's first row.

        Rows overlap so that no convolution window is lost at a row boundary.
        """
        row_counts = [
            -(-(len(text) + _MAX_KERNEL_WIDTH - 1) // _WORDS_PER_ROW) for text in texts
        ]
        row_offsets = np.cumsum([0, *row_counts])
        padded = np.zeros(
            (
                row_offsets[-1] * _WORDS_PER_ROW + _MAX_KERNEL_WIDTH - 1,
                1 + len(PREFIX_LETTERS),
            ),
            self.slots.dtype,
        )
        for start, text in zip(row_offsets * _WORDS_PER_ROW, texts, strict=False):
            padded[start : start + len(text)] = self.slots.take(text)
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, _WORDS_PER_ROW + _MAX_KERNEL_WIDTH - 1, axis=0
        )
        return windows[::_WORDS_PER_ROW].transpose(0, 2, 1), row_offsets[:-1]

    def _responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        return map(
            self._convolved,
            np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH)),
        )

    def _convolved(self, rows: np.ndarray) -> np.ndarray:
        """Return the response of every filter at every word, with shape (word, row, filter)."""
        vectors = reduce(iadd, (self.embeddings.take(ids, axis=0) for ids in rows.T))
        shifted = (
            vectors[offset : offset + _WORDS_PER_ROW].reshape(-1, EMBEDDING_DIM)
            for offset in range(_MAX_KERNEL_WIDTH)
        )
        return reduce(iadd, map(np.matmul, shifted, self.filters)).reshape(
            _WORDS_PER_ROW, len(rows), -1
        )

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_biases,
            self.output,
            self.output_bias,
        ]

    def steps_from(self, baseline: "Network") -> np.ndarray:
        """Return parameter deltas from `baseline` as integer quantization steps, which sum exactly in any order."""
        deltas = [
            (new - old).ravel()
            for new, old in zip(self.parameters(), baseline.parameters(), strict=True)
        ]
        return np.round(np.concatenate(deltas) / _QUANTIZATION_STEP).astype(np.int16)

    def moved(self, steps: np.ndarray) -> "Network":
        """Return a new network with each parameter shifted by an integer number of quantization `steps`."""
        params = self.parameters()
        deltas = np.split(
            (steps * _QUANTIZATION_STEP).astype(np.float32),
            np.cumsum([param.size for param in params])[:-1],
        )
        return Network(
            self.slots,
            *(
                param + delta.reshape(param.shape)
                for param, delta in zip(params, deltas, strict=True)
            )
        )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean log loss. Only the windows selected by max pooling contribute."""
        rows, row_offsets = self._rows(texts)
        batch_maxima = [
            (batch.max(axis=0), batch.argmax(axis=0)) for batch in self._responses(rows)
        ]
        row_max, row_argmax = map(np.concatenate, zip(*batch_maxima, strict=True))
        best_rows = row_offsets[:, None] + [
            text_rows.argmax(axis=0) for text_rows in np.split(row_max, row_offsets[1:])
        ]
        pooled = np.maximum(
            np.take_along_axis(row_max, best_rows, axis=0) + self.filter_biases, 0
        )
        grad_logits = (sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            labels
        )
        grad_conv = grad_logits[:, None] * self.output * (pooled > 0)
        windows = rows[
            best_rows[..., None],
            np.take_along_axis(row_argmax, best_rows, axis=0)[..., None]
            + np.arange(_MAX_KERNEL_WIDTH),
        ]
        vectors = reduce(
            iadd,
            (self.embeddings.take(ids, axis=0) for ids in np.moveaxis(windows, 3, 0)),
        )
        grad_filters = (
            np.einsum("tf,tfod->odf", grad_conv, vectors) * _build_kernel_mask()
        )
        grad_embeddings = np.zeros_like(self.embeddings)
        grad_vectors = np.einsum("tf,odf->tfod", grad_conv, self.filters)[
            ..., None, :
        ].astype("f")
        flat_indices = windows[..., None].astype(np.intp) * EMBEDDING_DIM + np.arange(
            EMBEDDING_DIM
        )
        np.add.at(
            grad_embeddings.ravel(),
            flat_indices.ravel(),
            np.broadcast_to(grad_vectors, flat_indices.shape).ravel(),
        )
        grad_embeddings[0] = 0
        return [
            grad_embeddings,
            grad_filters,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_kernel_mask() -> np.ndarray:
    """Return a boolean mask of the offsets that each filter covers."""
    return np.arange(_MAX_KERNEL_WIDTH)[:, None, None] < np.repeat(
        KERNEL_WIDTHS, FILTERS_PER_WIDTH
    )


def count_document_frequencies(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return three rows: observed hashes, their document frequencies, and their positive-class document frequencies."""
    negative, positive = doc_freqs = np.zeros((2, 2**HASH_BITS), np.int32)
    for text, label in zip(texts, labels, strict=True):
        doc_freqs[label, text.ravel()] += 1
    hashes = np.flatnonzero(negative + positive)
    return np.stack([hashes, negative[hashes] + positive[hashes], positive[hashes]])


def init_network(
    counts: np.ndarray, base_rate: float, rng: np.random.Generator
) -> Network:
    """Initialise a network whose first embedding dimension encodes positive-class association (Li et al., 2017).

    `counts` is the output of `count_document_frequencies`, and `base_rate` is the fraction of positive texts. With
    random initialisation, max pooling rarely selects the few informative words, and the network overfits small
    training sets.
    """
    hashes, doc_freq, pos_freq = counts[:, counts[1] > 1]
    pos_freq = pos_freq.astype(float)
    # Lower bound of the Wilson score interval for the positive rate among texts containing the word.
    wilson_lower = (
        pos_freq + 2 - 2 * np.sqrt(pos_freq * (doc_freq - pos_freq) / doc_freq + 1)
    ) / (doc_freq + 4)
    top_indices = np.argsort(
        -np.abs(pos_freq - base_rate * doc_freq) / np.sqrt(doc_freq), kind="stable"
    )[: VOCAB_SIZE - 1]
    hash_to_index = np.zeros(2**HASH_BITS, np.uint16)
    hash_to_index[hashes[top_indices]] = np.arange(len(top_indices)) + 1
    embeddings = rng.normal(0, 0.01, (len(top_indices) + 1, EMBEDDING_DIM))
    embeddings[1:, 0], embeddings[0] = (
        np.maximum(wilson_lower[top_indices] - base_rate, 0) / (1 - base_rate),
        0,
    )
    n_filters = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
    filters = rng.normal(0, 0.1, (_MAX_KERNEL_WIDTH, EMBEDDING_DIM, n_filters))
    filters[:, 0] += 1
    params = (
        embeddings,
        filters * _build_kernel_mask(),
        -rng.uniform(0, 0.5, n_filters),
        np.full(n_filters, 0.2),
        np.array([-3.0]),
    )
    return _quantize(
        Network(hash_to_index, *(param.astype(np.float32) for param in params))
    )


def train_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    epochs: int,
    seed: int,
    initial_network: Network | None = None,
) -> Network:
    """Train on hashed texts with Adam. Without an `initial_network`, the labels must include both classes."""
    rng = np.random.default_rng(seed)
    initial_network = initial_network or init_network(
        count_document_frequencies(texts, labels), labels.mean(), rng
    )
    network = Network(
        initial_network.slots, *(param.copy() for param in initial_network.parameters())
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.parameters()] for _ in range(2)
    )
    batches = (
        np.array_split(rng.permutation(len(texts)), -(-len(texts) // _TEXTS_PER_BATCH))
        for _ in range(epochs)
    )
    for step, batch in enumerate(
        (batch for epoch in batches for batch in epoch), start=1
    ):
        grads = network.gradients([texts[i] for i in batch], labels[batch])
        bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, first_moment, second_moment, lr in zip(
            network.parameters(),
            grads,
            first_moments,
            second_moments,
            _LEARNING_RATES,
            strict=True,
        ):
            _adam_step(param, grad, first_moment, second_moment, lr * bias_correction)
    return _quantize(network)


def _adam_step(
    param: np.ndarray,
    grad: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    lr: float,
) -> None:
    """Apply one Adam update in place, since embedding gradients are sparse and full copies would dominate runtime."""
    nonzero_indices = np.flatnonzero(grad != 0)
    nonzero_grad = grad.take(nonzero_indices)
    first_moment *= 0.9
    first_moment.ravel()[nonzero_indices] += 0.1 * nonzero_grad
    second_moment *= 0.999
    second_moment.ravel()[nonzero_indices] += 0.001 * nonzero_grad**2
    update = np.sqrt(second_moment, out=grad)
    update += 1e-4
    np.divide(first_moment, update, out=update)
    update *= lr
    param -= update


def _quantize(network: Network) -> Network:
    for param in (network.embeddings, network.filters):
        param[:] = np.round(param / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    return network
