"""Recompression of word sequences: each round replaces runs, then pairs, with new symbols.

A round partitions the symbols into left and right sets by one bit of their hashes, then merges each
left symbol with an immediately following right symbol. A new symbol is identified by a hash of its
parts, so all tasks agree on symbol IDs without a shared dictionary.

Whether a symbol is formed depends on a few surrounding words, its *context*. A passage containing
that context produces the same symbol wherever it occurs; parsing can differ only near the passage
boundaries.
See Jeż, "Recompression: A Simple and Powerful Technique for Word Equations" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from flowloom.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64
from flowloom.llm.repeats.fragments import LENGTH_BITS, MAX_WINDOW, sliding_reduce

# Number of low hash bits from which a round can choose its split bit.
SPLIT_BITS = 8

POSITION_BITS = 17
LAST_POSITION = 2**POSITION_BITS - 1


class Symbols(NamedTuple):
    """Each symbol's hash, start position and inclusive context bounds, with positions in words."""

    names: np.ndarray
    starts: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> Symbols:
        positions = np.arange(len(hashes), dtype=np.int32)
        return cls(hashes, positions, positions, positions)

    def join_runs(self) -> Symbols:
        """Merge runs of equal symbols. A run's context includes the two symbols that delimit it."""
        run_starts = np.flatnonzero(run_start_mask(self.names))
        lengths = np.diff(run_starts, append=len(self.names))
        hashes = mix64(self.names[run_starts] + lengths.view(np.uint64))
        return self._joined(hashes, run_starts, run_starts - 1, run_starts + lengths)

    def join_pairs(self, bit: int) -> Symbols:
        """Merge left-right pairs.

        A left symbol's context includes the next symbol, and a right symbol's the previous one.
        """
        is_left = (self.names.astype(np.uint8) & 1 << bit) == 0
        is_second = np.zeros(len(is_left) + 1, bool)
        is_second[1:-1] = is_left[:-1] & ~is_left[1:]
        group_starts = np.flatnonzero(~is_second[:-1])
        hashes = (
            self.names[group_starts] * GOLDEN_GAMMA
            + self.names[group_starts + is_second[1:][group_starts]]
        )
        left_indices = group_starts - ~is_left[group_starts]
        return self._joined(hashes, group_starts, left_indices, left_indices + 1)

    def _joined(
        self,
        hashes: np.ndarray,
        group_starts: np.ndarray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> Symbols:
        """Build merged symbols. Out-of-range contexts get sentinel bounds that fit no window."""
        context_starts = np.append(self.needs_from, np.int32(-MAX_WINDOW))[left_indices]
        context_ends = np.append(self.needs_to, np.int32(2**30))[right_indices]
        return Symbols(hashes, self.starts[group_starts], context_starts, context_ends)


def iter_levels(words: np.ndarray, splits: Sequence[int]) -> Iterator[Symbols]:
    """Yield the initial word symbols, then the symbols after each round."""
    symbols = Symbols.of_words(words)
    yield symbols
    for bit in splits:
        symbols = symbols.join_runs().join_pairs(bit)
        yield symbols


def count_pairs(
    words: np.ndarray, bounds: np.ndarray, splits: Sequence[int], reach: int
) -> list[int]:
    """Count the pairs that the next round would form for each candidate split bit.

    Pairs whose context exceeds `reach` words or crosses the `bounds` between texts are excluded.
    """
    *_, last_level = iter_levels(words, splits)
    hashes, _, context_starts, context_ends = last_level.join_runs()
    text_ends = np.repeat(bounds[1:], np.diff(bounds)).take(
        context_starts[:-1], mode="clip"
    )
    is_valid = context_ends[1:] < np.minimum(context_starts[:-1] + reach, text_ends)
    low_bits = hashes.astype(np.uint8)
    merge_bits = (~low_bits[:-1] & low_bits[1:])[is_valid]
    return [np.count_nonzero(merge_bits & 1 << bit) for bit in range(SPLIT_BITS)]


def highest_symbols(
    words: np.ndarray, splits: Sequence[int], reach: int, window: int
) -> np.ndarray:
    """Return each window's anchor: the highest-level symbol context contained in the window.

    Contexts span at most `reach` words. Ties are broken by longest symbol, then by hash, then by
    earliest position. Single words are also symbols, so every window has an anchor.
    """
    scores_by_span = np.zeros((reach, len(words)), np.int64)
    for level, (hashes, starts, context_starts, context_ends) in enumerate(
        iter_levels(words, splits)
    ):
        valid_indices = np.flatnonzero(context_ends - context_starts < reach)
        anchor_starts = context_starts[valid_indices].astype(np.int64)
        span = context_ends[valid_indices] - anchor_starts + 1
        scores = (
            level << LENGTH_BITS | np.diff(starts, append=len(words))[valid_indices]
        )
        scores = scores << 16 | (hashes[valid_indices] >> 48).view(np.int64)
        scores = (
            scores << POSITION_BITS | LAST_POSITION - anchor_starts
        ) << LENGTH_BITS | span
        np.maximum.at(
            scores_by_span.reshape(-1), (span - 1) * len(words) + anchor_starts, scores
        )
    best_scores = scores_by_span[0]
    for span_scores in scores_by_span[1:]:
        best_scores = np.maximum(
            np.maximum(best_scores[:-1], best_scores[1:]),
            span_scores[: len(best_scores) - 1],
        )
    best_scores = sliding_reduce(np.maximum, best_scores, window - reach + 1)
    return (best_scores ^ LAST_POSITION << LENGTH_BITS) & 2 ** (
        POSITION_BITS + LENGTH_BITS
    ) - 1
