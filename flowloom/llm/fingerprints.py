"""Homomorphic multiset hashing of a text's paragraphs (its non-empty lines).

Each paragraph is hashed to a wide vector, and a fingerprint is their lane-wise sum modulo 2^16.
Fingerprints therefore depend on paragraph counts but not on order, and paragraphs or whole
documents can be added or removed incrementally without reading the rest.

The leading lanes are uniformly random and determine equality. Each paragraph sets exactly one of
the remaining lanes to 1 or -1. These sum to a count sketch used to estimate overlap between texts.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, conv, lit, lpad, substring, unhex

from flowloom.llm.arrays import binary_array
from flowloom.llm.tasks import batch_column

EQUALITY_LANES = 128
SKETCH_LANES = 128
LANES = EQUALITY_LANES + SKETCH_LANES
LANE = np.dtype(">u2")
EMPTY_FINGERPRINT = bytes(LANES * LANE.itemsize)

PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column) -> Column:
    """Compute each text's binary fingerprint: all zeros if it is null or has no paragraphs."""
    return batch_column(
        _compute_fingerprints, "binary", text.cast("string").cast("binary")
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column. It is computed per row, so duplicates and null ids are safe."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def update_fingerprint(current: Column, inserted: Column, deleted: Column) -> Column:
    """Add the paragraphs of `inserted` to a fingerprint and remove those of `deleted`.

    A null in any argument is treated as having no paragraphs.
    """
    return combine_fingerprints(current, fingerprint(inserted), fingerprint(deleted))


def combine_fingerprints(base: Column, added: Column, removed: Column) -> Column:
    """Compute the fingerprint `base + added - removed`, treating nulls as empty."""

    def combine(*fingerprints: pa.Array) -> pa.Array:
        base_lanes, added_lanes, removed_lanes = map(_unpack_lanes, fingerprints)
        return _packed(base_lanes + added_lanes - removed_lanes)

    return batch_column(
        combine, "binary", *(col.cast("binary") for col in (base, added, removed))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two texts share, using only their fingerprints.

    The result is between 0 and 1, and is 1 if and only if the fingerprints are equal.
    """
    return batch_column(_estimate_similarity, "double", left, right)


def sum_fingerprints(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the `fingerprint` column per group, giving the fingerprint of all its paragraphs.

    Use this to compare two copies of a corpus regardless of row order or file layout.
    """
    lane_bytes, hex_lanes = LANE.itemsize, []
    for lane in range(LANES):
        value = conv(
            F.hex(substring("fingerprint", 1 + lane * lane_bytes, lane_bytes)), 16, 10
        )
        total = coalesce(F.sum(value.cast("long")), lit(0)) % 256**lane_bytes
        hex_lanes.append(lpad(F.hex(total), 2 * lane_bytes, "0"))
    return df.groupBy(*group_cols).agg(unhex(concat(*hex_lanes)).alias("fingerprint"))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), LANES), np.uint16)
    for total, text in zip(sums, texts.to_pylist()):
        paragraphs = [line for line in (text or b"").split(b"\n") if line]
        for start in range(0, len(paragraphs), PARAGRAPH_BATCH_SIZE):
            _add_paragraphs(total, paragraphs[start : start + PARAGRAPH_BATCH_SIZE])
    return _packed(sums)


def _add_paragraphs(total: np.ndarray, paragraphs: list[bytes]) -> None:
    n_bytes = (EQUALITY_LANES + 1) * LANE.itemsize
    digests = b"".join(
        [hashlib.shake_128(paragraph).digest(n_bytes) for paragraph in paragraphs]
    )
    vectors = np.frombuffer(digests, LANE).reshape(len(paragraphs), -1)
    total[:EQUALITY_LANES] += vectors[:, :-1].sum(axis=0, dtype=np.uint16)
    sketch_hash = vectors[:, -1]
    np.add.at(
        total,
        EQUALITY_LANES + (sketch_hash >> 1) % SKETCH_LANES,
        2 * (sketch_hash & 1) - 1,
    )


def _estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    lanes = _unpack_lanes(left), _unpack_lanes(right)
    sketch_a, sketch_b = (
        side[:, EQUALITY_LANES:].astype(np.int16).astype(float) for side in lanes
    )
    intersection = (sketch_a * sketch_b).sum(axis=1)
    union = (sketch_a**2 + sketch_b**2).sum(axis=1) - intersection
    # Unequal texts differ in at least one paragraph, even if their sketches do not show it.
    estimate = np.maximum(intersection, 0) / np.maximum(
        union, np.maximum(intersection, 0) + 1
    )
    return pa.array(np.where((lanes[0] == lanes[1]).all(axis=1), 1.0, estimate))


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    buffer = b"".join(value or EMPTY_FINGERPRINT for value in fingerprints.to_pylist())
    return np.frombuffer(buffer, LANE).reshape(len(fingerprints), LANES)


def _packed(lanes: np.ndarray) -> pa.Array:
    data = lanes.astype(LANE).reshape(-1).view(np.uint8)
    return binary_array(data, np.arange(len(lanes) + 1) * len(EMPTY_FINGERPRINT))
