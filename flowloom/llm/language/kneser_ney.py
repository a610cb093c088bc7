"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes.

A model is a list with one level per n-gram order. Each level has two lookup tables sorted by hash:
the discounted probability of each n-gram given its context, and the backoff weight of each context.
Models are plain arrays, so they can be broadcast and saved without conversion.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from flowloom.llm.language.ngrams import hash_ngrams, iter_ngram_batches

# Approximate number of Unicode letters and marks. Unigrams back off to a uniform distribution.
ALPHABET_SIZE = 2**17

Table = tuple[np.ndarray, np.ndarray]
Model = list[tuple[Table, Table]]


def fit(ngrams: np.ndarray, counts: np.ndarray) -> Model:
    """Fit a model to distinct n-grams, given as rows of code points, and their counts.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    """
    levels = []
    while ngrams.shape[1]:
        levels.insert(0, _level(ngrams, counts))
        suffixes = ngrams[:, 1:]
        _, first_indices, counts = np.unique(
            hash_ngrams(suffixes), True, return_counts=True
        )
        ngrams = suffixes[first_indices]
    return levels


def probabilities(models: Sequence[Model], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, per model."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order, levels in enumerate(zip(*models), 1):
        hashes, ngram_ids = np.unique(
            hash_ngrams(ngrams[:, -order:]), return_inverse=True
        )
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[:, -order:-1]), return_inverse=True
        )
        for model_probs, (discounted, backoffs) in zip(probs, levels):
            model_probs *= _lookup(backoffs, contexts, 1.0)[context_ids]
            model_probs += _lookup(discounted, hashes, 0.0)[ngram_ids]
    return probs


def cross_entropies(
    models: Sequence[Model], texts: pa.Array, order: int
) -> tuple[np.ndarray, ...]:
    """Return a (texts, models) matrix of bits per character, and each text's character count."""
    bits = np.zeros((len(texts), len(models)))
    chars = np.zeros(len(texts), np.int64)
    for distinct, ngram_ids, row_ids, offsets in iter_ngram_batches(texts, order):
        np.add.at(chars, row_ids, np.diff(offsets))
        for total, surprisal in zip(bits.T, -np.log2(probabilities(models, distinct))):
            np.add.at(
                total, row_ids, np.add.reduceat(surprisal.take(ngram_ids), offsets[:-1])
            )
    return bits / np.maximum(chars, 1)[:, None], chars


def _level(ngrams: np.ndarray, counts: np.ndarray) -> tuple[Table, Table]:
    n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
    discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
    contexts, context_ids = np.unique(hash_ngrams(ngrams[:, :-1]), return_inverse=True)
    totals = np.bincount(context_ids, counts)
    hashes = hash_ngrams(ngrams)
    sort_idx = np.argsort(hashes)
    discounted = (counts - discount) / totals[context_ids]
    backoffs = discount * np.bincount(context_ids) / totals
    return (hashes[sort_idx], discounted[sort_idx].astype("f4")), (
        contexts,
        backoffs.astype("f4"),
    )


def _lookup(table: Table, keys: np.ndarray, default: float) -> np.ndarray:
    hashes, values = table
    indices = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where(hashes[indices] == keys, values[indices], default)
