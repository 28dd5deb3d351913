"""Represent a batch of texts as one code point array for vectorised tokenization and hashing."""

from collections.abc import Callable, Sequence

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_HASH_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * _HASH_MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a newline after each text, and the n + 1 text boundary offsets."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, np.int32), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int], dtype: type = np.uint8
) -> np.ndarray:
    """Classify every character, calling `classify` once per distinct code point."""
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_code_points] = [
        classify(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class SpanHasher:
    """Polynomial rolling hash over arbitrary spans of an array. Hashes depend on content, not position."""

    BASE = 0x9E3779B1

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), self.BASE, np.uint32), dtype=np.uint32)
        self._inverse_powers = np.cumprod(
            np.full(len(values), pow(self.BASE, -1, 2**32), np.uint32), dtype=np.uint32
        )
        self._sums = np.zeros(len(values) + 1, np.uint32)
        np.cumsum(values.astype(np.uint32) * powers, out=self._sums[1:])

    def buckets(
        self, starts: np.ndarray, ends: np.ndarray, bits: int, seed: int = 0
    ) -> np.ndarray:
        """Hash each span to a bucket index below 2 ** `bits`."""
        span_hashes = (
            self._sums.take(ends) - self._sums.take(starts)
        ) * self._inverse_powers.take(starts)
        return (mixed(span_hashes + np.uint64(seed << 32)) >> (64 - bits)).astype(
            np.int32
        )
