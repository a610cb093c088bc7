"""Character n-gram extraction. Text is lowercased and runs of non-letters become one space."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, factorize

START, SPACE = 1, 32

# Texts are processed in chunks of this many characters, each starting with an empty context.
PART_CHARS = 2**20


class NgramBatch(NamedTuple):
    """Dictionary-encoded n-grams for a batch of text chunks.

    Chunk `i` belongs to text `rows[i]` and has n-grams `distinct[uses[bounds[i]:bounds[i + 1]]]`.
    """

    distinct: np.ndarray
    uses: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray


def iter_ngram_batches(texts: pa.Array, order: int) -> Iterator[NgramBatch]:
    """Yield the n-grams of the texts in batches of bounded size, skipping chunks with no letters."""
    row_ids, chunks, buffered_chars = [], [], 0
    for row_id, raw in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        text = raw.decode(errors="replace")
        for start in range(0, len(text), PART_CHARS):
            chunk = text[start : start + PART_CHARS]
            if any(map(str.isalpha, chunk)):
                row_ids.append(row_id)
                chunks.append(f"{' ' * (order - 1)}{chunk} ")
                buffered_chars += len(chunk)
            if buffered_chars >= PART_CHARS:
                yield _build_ngram_batch(row_ids, chunks, order)
                row_ids, chunks, buffered_chars = [], [], 0
    if chunks:
        yield _build_ngram_batch(row_ids, chunks, order)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


def _build_ngram_batch(row_ids: list[int], chunks: list[str], order: int) -> NgramBatch:
    code_points = _normalize_code_points(
        np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
    )
    starts = lengths_to_offsets([len(chunk) for chunk in chunks])[:-1]
    padding = np.arange(order - 1)
    code_points[starts[:, None] + padding[:-1]] = START
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)

    ngrams = np.lib.stride_tricks.sliding_window_view(code_points[keep_mask], order)
    within_chunk = np.ones(len(ngrams), bool)
    within_chunk[lengths_to_offsets(lengths)[1:-1, None] - 1 - padding] = False
    ngram_ids, unique_indices = factorize(hash_ngrams(ngrams)[within_chunk])
    distinct = ngrams[np.flatnonzero(within_chunk)[unique_indices]]
    return NgramBatch(
        distinct,
        ngram_ids,
        np.array(row_ids),
        lengths_to_offsets(lengths - len(padding)),
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, np.uint32)
    lookup[distinct] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE
        for char in map(chr, distinct)
    ]
    return lookup.take(code_points)
