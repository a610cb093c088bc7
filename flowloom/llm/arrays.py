"""NumPy and Arrow utilities for vectorized processing of text batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the text; at this size they fit in CPU cache.
SLICE_BYTES = 2**18

Batches = Iterator[pa.RecordBatch]

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, including the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_row_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most `slice_bytes` bytes of text, not counting their last row."""
    boundaries = [
        *np.flatnonzero(run_start_mask(to_utf8_buffers(texts)[1][:-1] // slice_bytes)),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def slice_text_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split each batch by applying `iter_row_slices` to its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch["text"], slice_bytes)
    )


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column `key`. Input must be sorted by `key`."""
    pending, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        boundaries = [*np.flatnonzero(run_start_mask(keys)), len(keys)]
        for start, end in zip(boundaries, boundaries[1:]):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:end])
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based dictionary codes for `values` and the index of one occurrence per code."""
    encoded = pc.dictionary_encode(values)
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def gather_windows(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a row of `length` consecutive values per start, each copied as a single block."""
    window_dtype = f"V{length * values.itemsize}"
    num_windows = len(values) - length + 1
    windows = np.ndarray(num_windows, window_dtype, values, strides=values.strides)[
        starts
    ]
    return windows.view(values.dtype).reshape(len(starts), length)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
