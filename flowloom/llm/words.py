"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa

from flowloom.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    mix64,
    sliding_uint64,
    concat_ranges,
    to_utf8_buffers,
)


class Words:
    """A batch of texts tokenized on ASCII whitespace, with words indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains the words from index `bounds[t]` up to,
    but not including, `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = to_utf8_buffers(texts)
        is_word_byte = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word, processing all of its bytes in 8-byte chunks."""
        byte_windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def read_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return byte_windows[offsets] << (
                8 * np.maximum(offsets + 8 - ends, 0)
            ).astype(np.uint64)

        hashes = mix64(read_chunks(self.starts, self.ends)) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        chunk_idx = concat_ranges(1, extra_chunk_counts)
        chunk_hashes = mix64(
            read_chunks(self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx])
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(chunk_hashes + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes)

    def joined(self, word_idx: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Join the words at `word_idx` with spaces into byte strings of `word_counts` words each."""
        starts = self.starts[word_idx]
        group_offsets = lengths_to_offsets(word_counts)
        needs_space = np.ones(len(word_idx), bool)
        needs_space[group_offsets[1:][word_counts > 0] - 1] = False
        lengths = self.ends[word_idx] - starts + needs_space
        data = self.data.take(concat_ranges(starts, lengths), mode="clip")
        word_offsets = lengths_to_offsets(lengths)
        data[word_offsets[1:][needs_space] - 1] = 32
        return binary_array(data, word_offsets[group_offsets])


def hash_sequences(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each short sequence of unsigned symbols, such as bytes or word hashes."""
    hashes = np.zeros(len(starts), np.uint64)
    min_length = lengths.min(initial=2**31)
    for offset in range(lengths.max(initial=0)):
        next_hashes = (hashes ^ (hashes >> 29)) * GOLDEN_GAMMA + symbols.take(
            starts + offset, mode="clip"
        )
        hashes = (
            next_hashes
            if offset < min_length
            else np.where(offset < lengths, next_hashes, hashes)
        )
    return mix64(hashes)
