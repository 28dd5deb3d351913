"""Text similarity primitives: shingling, MinHash LSH banding, and a sequential test for candidate pruning.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared batch by batch, a pair is
pruned as soon as it is very unlikely to reach the threshold, and remaining pairs are verified with exact Jaccard.
"""

import hashlib
import math
import zlib
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np

from ratewright.errors import SettingsError
from ratewright.llm.characters import mixed

MAX_BANDS = 32
MAX_BAND_ROWS = 12
BATCHES = 8
BATCH_HASHES = 32

_SHINGLES_PER_CHUNK = 1024


def compute_min_matches(
    num_hashes: int, threshold: float, miss_probability: float
) -> int:
    """Return the minimum number of matches out of `num_hashes` that a pair needs to avoid being pruned.

    With fewer matches, the posterior probability of reaching `threshold` is below `miss_probability`. Under a uniform
    prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its mass above t equals the probability of at
    most m successes in n + 1 trials with success probability t.
    """
    trials = num_hashes + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, cdf in enumerate(accumulate(pmf)) if cdf >= miss_probability),
        num_hashes,
    )


class SimilarityConfig:
    """MinHash LSH parameters and comparison methods for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. For a pair exactly at the threshold, banding and pruning each have a false negative rate of at most
    `miss_probability`; both rates drop quickly above it. Pairs below the threshold are never linked directly.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-5,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
            raise SettingsError(
                "Shingles need a word; the threshold and the miss probability lie between 0 and 1."
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        band_configs = [
            (rows, bands)
            for rows in range(MAX_BAND_ROWS, 0, -1)
            for bands in range(1, MAX_BANDS + 1)
            if (1 - threshold**rows) ** bands <= miss_probability
        ]
        if not band_configs:
            raise SettingsError(
                f"{MAX_BANDS} bands cannot reach this miss probability at so low a threshold."
            )
        self.band_rows, self.bands = band_configs[0]
        self.floors = [
            compute_min_matches(
                BATCH_HASHES * (batch + 1), threshold, miss_probability / BATCHES
            )
            for batch in range(BATCHES)
        ]
        # The sequential test needs independent hashes: the band hashes are biased for the candidates they generated.
        multipliers = (
            mixed(
                np.arange(BATCHES * BATCH_HASHES + self.bands * self.band_rows) + 1
            ).astype(np.uint32)
            | 1
        )
        self._testing, self._banding = np.split(multipliers, [BATCHES * BATCH_HASHES])

    def shingles(self, text: str) -> set[bytes]:
        """Return the distinct word shingles of `text`, lowercasing ASCII letters only.

        A text with fewer than `shingle_words` words produces one shingle, and a blank text produces none.
        """
        return self._shingles_of(text.encode().lower().split())

    def _shingles_of(self, words: list[bytes]) -> set[bytes]:
        shifted = [
            words[start:] for start in range(min(self.shingle_words, len(words)))
        ]
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def sketch(self, text: str) -> tuple[bytes, int, np.ndarray | None]:
        """Return a digest of the normalized text, its shingle count, and its LSH bucket for each band."""
        words = text.encode().lower().split()
        digest = hashlib.sha256(b" ".join(words)).digest()[:16]
        if not words:
            return digest, 0, None
        shingles = self._shingles_of(words)
        indexed_hashes = _minima(shingles, self._banding) + (
            np.arange(len(self._banding), dtype=np.uint64) << 32
        )
        return (
            digest,
            len(shingles),
            mixed(indexed_hashes).reshape(self.bands, -1).sum(axis=1).view(np.int64),
        )

    def signature(self, shingles: set[bytes]) -> np.ndarray:
        """Return the MinHash signature for the sequential test, with one row per batch."""
        return _minima(shingles, self._testing).reshape(BATCHES, -1)

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune candidates that are unlikely to be near duplicates of `probe` and return the rest, best match first.

        `signatures` has the axes (batch, text, hash).
        """
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(signatures, self.floors, strict=True):
            if not len(candidates):
                break
            matches += (batch.take(candidates, axis=0) == batch[probe]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def confirms(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return (
            overlap * self.threshold.denominator
            >= (len(left) + len(right) - overlap) * self.threshold.numerator
        )

    def connect(
        self, texts: Sequence[str], band_masks: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Label each text with the smallest index in its connected component of verified near duplicates.

        Candidate pairs share a bit in `band_masks`. If `sides` contains both values, only cross-side pairs are
        candidates. Pairs already in the same component are skipped, since another edge would not change the result.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        signatures = np.stack(
            [self.signature(shingles) for shingles in shingle_sets], axis=1
        )
        is_self_join = sides.min() == sides.max()
        component = np.arange(len(shingle_sets))
        for probe in range(1, len(shingle_sets)):
            is_eligible = (band_masks[:probe] & band_masks[probe] != 0) & (
                component[:probe] != component[probe]
            )
            candidates = np.flatnonzero(
                is_eligible & (is_self_join | (sides[:probe] != sides[probe]))
            )
            for other in self.survivors(signatures, probe, candidates).tolist():
                if component[other] != component[probe] and self.confirms(
                    shingle_sets[probe], shingle_sets[other]
                ):
                    low, high = sorted((component[other], component[probe]))
                    component[component == high] = low
        return component


def _minima(shingles: set[bytes], multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation. Each odd multiplier permutes the 32-bit integers."""
    hashes = (
        mixed(np.fromiter(map(zlib.crc32, shingles), np.uint64, len(shingles))).astype(
            np.uint32
        )
        | 1
    )
    chunks = (
        hashes[start : start + _SHINGLES_PER_CHUNK, None]
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK)
    )
    return np.minimum.reduce([(chunk * multipliers).min(axis=0) for chunk in chunks])
