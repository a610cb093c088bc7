"""Shingle sets, LSH band keys and b-bit signatures, with estimated and exact Jaccard checks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    factorize,
    concat_ranges,
)
from flowloom.llm.words import Words, hash_sequences

# A pair is ruled out if its estimate is this many standard errors below the threshold.
SAFETY_MARGIN = 5.5


@dataclass(frozen=True)
class MinHash:
    """Links documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Candidate pairs agree on all `rows` MinHash values in at least one of the `bands`. Signatures
    store the low `bits` of each value. With the defaults, the false negative rate is about four in
    a million for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or not 0 < self.threshold <= 1:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the threshold above 0 and at most 1"
            )
        if min(self.shingle_words, self.bands, self.rows) < 1:
            raise ValueError("shingle_words, bands and rows must be positive")

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingle count, band keys and packed signature of each text."""
        shingle_sets = self.hashed_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        min_hashes = np.zeros((len(texts), self.minima), np.uint64)
        min_hashes[sizes > 0] = self._minima(shingles, starts[sizes > 0]).T
        return sizes, self._band_keys(min_hashes), self._packed(min_hashes)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the b-bit match rate, adjusted for chance collisions."""
        diff_bits, shift = left ^ right, 1
        while shift < self.bits:
            diff_bits |= diff_bits >> shift
            shift *= 2
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return 1 - mismatches / self.minima / (1 - 2.0**-self.bits)

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether two signatures are similar enough to warrant an exact comparison."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima)
            / no_collision_prob
        )
        return self.estimate(left, right) >= self.threshold - SAFETY_MARGIN * std_error

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as 64-bit hashes that are stable across tasks."""
        words = Words(pc.ascii_lower(texts))
        starts, lengths, offsets = self._shingles(words)
        return _shingle_sets(hash_sequences(words.symbols(), starts, lengths), offsets)

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted, collision-free ids local to this call."""
        words = Words(pc.ascii_lower(texts))
        starts, lengths, offsets = self._shingles(words)
        word_ids, _ = factorize(
            words.joined(np.arange(len(words)), np.ones(len(words), int))
        )
        shingle_ids = np.zeros(len(starts), np.int64)
        for i in range(self.shingle_words):
            word_id = np.where(
                i < lengths, word_ids.take(starts + i, mode="clip"), len(words)
            )
            shingle_ids, _ = factorize(shingle_ids * (len(words) + 1) + word_id)
        return _shingle_sets(shingle_ids, offsets)

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two `exact_sets` meet the Jaccard threshold, using integer arithmetic."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        numerator, denominator = self._threshold_ratio
        return (
            0
            < intersection_size * denominator
            >= numerator * (len(merged) - intersection_size)
        )

    @cached_property
    def _threshold_ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's first word index and length, and the per-text shingle offsets."""
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, self.shingle_words)
        n_shingles = word_counts - lengths + (word_counts > 0)
        return (
            concat_ranges(words.bounds[:-1], n_shingles),
            lengths.repeat(n_shingles),
            lengths_to_offsets(n_shingles),
        )

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each text's minimum shingle hash under every permutation.

        The hashes are already random, so an odd multiplier is enough for a permutation.
        """
        seeds = np.arange(1, self.minima + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        min_hashes = np.empty((self.minima, len(starts)), np.uint32)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(
            min_hashes, mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=row
            )
        return min_hashes

    def _band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            keys = mix64(keys + min_hashes[:, row :: self.rows])
        return keys

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = np.pad(
            min_hashes & (2**self.bits - 1), [(0, 0), (0, -self.minima % len(shifts))]
        )
        return np.bitwise_or.reduce(
            low_bits.reshape(len(low_bits), -1, len(shifts)) << shifts, axis=2
        )


def _shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    shingles = shingles.copy()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return [
        shingles[start:end][is_first[start:end]]
        for start, end in zip(offsets, offsets[1:])
    ]
