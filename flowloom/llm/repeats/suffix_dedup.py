"""Byte-level substring deduplication using external-memory suffix arrays.

A suffix array of the whole corpus would take many times its size on disk, and most of it would only
show that a string is unique. Instead, each window is anchored at its minimiser, and the fragments
around shared anchors are partitioned into shards by anchor. Identical windows always land in the
same shard, whose suffix array and longest common prefix (LCP) values identify later occurrences.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    substring,
    xxhash64,
)

from flowloom.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    binary_array,
    lengths_to_offsets,
    run_start_mask,
    sliding_uint64,
    concat_ranges,
    iter_row_slices,
    to_utf8_buffers,
)
from flowloom.llm.columns import select_texts_with_id
from flowloom.llm.repeats import fragments
from flowloom.llm.repeats.induced_sorting import sorted_suffixes
from flowloom.llm.repeats.spans import group_spans_by_document, remove_spans
from flowloom.llm.repeats.spool import Spool, Tape, sort_rows
from flowloom.llm.steps import as_one_step, store, store_and_count
from flowloom.llm.tasks import map_batches
from flowloom.session import get_shared_folder

# Shard text has a separator after each fragment and a final 0 sentinel; bytes shift above both.
SEPARATOR, FIRST_BYTE = 1, 2

SPAN_SCHEMA = "doc_id long, start long, length long"


@dataclass(frozen=True)
class ShardConfig:
    """Tuning options for sharded suffix sorting. None of them affects the result.

    Each task sorts about `shard_bytes`, buffers `memory_bytes` of tuples and spills the rest.
    An anchor with more than `max_rivals` distinct fragments is lengthened to reduce skew.
    """

    shard_bytes: int = 2 * 2**20
    memory_bytes: int = 64 * 2**20
    max_rivals: int = 2**14


class ByteSequence:
    """A batch of texts represented as one symbol per UTF-8 byte."""

    def __init__(self, texts: pa.Array):
        self._data, self.bounds = to_utf8_buffers(texts)

    def symbols(self) -> np.ndarray:
        return self._data

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return binary_array(self._data.take(indices), lengths_to_offsets(lengths))


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, sharding: ShardConfig = ShardConfig()
) -> DataFrame:
    """Remove byte sequences that also occur earlier in the corpus.

    Adds `size`, `removed` (maximal byte ranges), `n_removed` and `kept` (the remaining bytes).

    A byte is removed if it lies within `window` consecutive bytes that also occur in a document
    with a smaller ID, or at an earlier offset in the same document. Windows are matched against the
    original input, may overlap and never cross documents. A removal can split a multi-byte
    character, so `kept` is binary. Null text is treated as empty. Duplicate rows count as one
    document and get the same result. Rows with a null ID keep all their bytes.
    """
    return remove_spans(docs, repeated_spans(docs, window, sharding), ByteSequence)


@as_one_step
def repeated_spans(docs: DataFrame, window: int, sharding: ShardConfig) -> DataFrame:
    """Return the possibly overlapping `spans` that cover the repeated windows of each `doc_id`."""
    anchor_bytes = math.ceil(window / 3)
    anchor_fn = partial(minimisers, window=window, anchor_bytes=anchor_bytes)
    config = fragments.AnchorConfig(
        window, ByteSequence, anchor_fn, earlier=("doc_id", "start")
    )
    duplicates, originals, _ = fragments.candidate_fragments(
        select_texts_with_id(docs), config
    )
    spans, to_sort = [duplicates], []
    while True:
        is_hot = (col("rivals") > sharding.max_rivals) & lit(anchor_bytes < window)
        collisions, hot_count = store_and_count(
            fragments.find_anchor_collisions(originals), is_hot
        )
        to_sort.append(
            collisions.where(~is_hot).select(*duplicates.columns, "anchor", "content")
        )
        if not hot_count:
            break
        growth = math.ceil((window - anchor_bytes) / 2)
        subfragments = _lengthen_anchors(
            collisions.where(is_hot), window, anchor_bytes, growth
        )
        spans.append(subfragments.where("is_copy").select("doc_id", "start", "length"))
        originals = subfragments.where("NOT is_copy")
        anchor_bytes = anchor_bytes + growth
    spans.append(_search_shards(reduce(DataFrame.union, to_sort), window, sharding))
    return group_spans_by_document(reduce(DataFrame.union, spans))


def minimisers(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's leftmost substring of length `anchor_bytes` with minimal prefix hash."""
    prefixes = sliding_uint64(data)[: len(data) - anchor_bytes + 1] << 8 * max(
        0, 8 - anchor_bytes
    )
    hashes = ((prefixes ^ GOLDEN_GAMMA) * GOLDEN_GAMMA >> 48).astype(np.uint32)
    sort_keys = hashes << 16 | np.arange(len(hashes), dtype=np.uint32)
    starts = (
        fragments.sliding_reduce(np.minimum, sort_keys, window - anchor_bytes + 1)
        & 0xFFFF
    )
    return starts << fragments.LENGTH_BITS | anchor_bytes


def _lengthen_anchors(
    hot_df: DataFrame, window: int, anchor_bytes: int, growth: int
) -> DataFrame:
    """Extend hot anchors by `growth` bytes, splitting each fragment by direction of extension.

    An anchor extends left if its window has room, and right otherwise. The direction depends only
    on the anchor's offset in the window, so identical windows still share an anchor. Subfragments
    that duplicate an earlier one are flagged with `is_copy`.
    """
    n_windows = col("length") - (window - 1)
    pos = col("anchor_at")
    split = greatest(lit(0), least(n_windows, pos - growth + 1))
    ranges = stack(
        lit(2), lit(0).cast("long"), split, pos - growth, split, n_windows, pos
    )
    ranges_df = hot_df.select("*", ranges.alias("first", "stop", "grown_at")).where(
        "first < stop"
    )
    first = col("first")
    length = col("stop") - col("first") + (window - 1)
    anchor = substring(
        "content", (col("grown_at") + 1).cast("int"), anchor_bytes + growth
    )
    subfragments = ranges_df.select(
        "doc_id",
        (col("start") + first).alias("start"),
        length.alias("length"),
        (col("grown_at") - first).alias("anchor_at"),
        xxhash64(anchor).alias("anchor"),
        substring("content", (first + 1).cast("int"), length.cast("int")).alias(
            "content"
        ),
    )
    position = struct("doc_id", "start")
    earliest = store(
        subfragments.groupBy("content").agg(F.min(position).alias("earliest"))
    )
    flagged = subfragments.join(earliest, "content").withColumn(
        "is_copy", position > col("earliest")
    )
    return store(flagged.drop("earliest"))


def _search_shards(
    originals: DataFrame, window: int, sharding: ShardConfig
) -> DataFrame:
    folder = get_shared_folder(originals.sparkSession)
    n_shards = math.ceil(
        (originals.agg(F.sum("length")).first()[0] or 1) / sharding.shard_bytes
    )

    def search_partition(batches: Batches) -> Batches:
        with Spool(folder, sharding.memory_bytes) as spool:
            yield from _find_shard_repeats(batches, window, spool)

    sharded_df = originals.repartition(n_shards, "anchor").sortWithinPartitions(
        "doc_id", "start"
    )
    return map_batches(sharded_df, search_partition, SPAN_SCHEMA)


def _find_shard_repeats(batches: Batches, window: int, spool: Spool) -> Batches:
    """Yield the spans of repeated windows in one shard.

    Fragments arrive in corpus order, so a window's first occurrence in the shard is its earliest.
    """
    text, fragment_ids, index = _build_shard_tapes(batches, spool)
    suffixes = sorted_suffixes(text, FIRST_BYTE + 256, window)
    for rows in sort_rows(spool, _later_occurrences(suffixes, window), 0, len(text)):
        positions = rows[:, 0]
        doc_id, start, length, offset = index.take(fragment_ids.take(positions)).T
        in_bounds = np.flatnonzero(positions - offset + window <= length)
        runs = np.flatnonzero(
            run_start_mask(positions[in_bounds] - np.arange(len(in_bounds)))
        )
        n_windows = np.diff(runs, append=len(in_bounds))
        first_indices = in_bounds[runs]
        starts = (start + positions - offset)[first_indices]
        yield pa.record_batch(
            {
                "doc_id": doc_id[first_indices],
                "start": starts,
                "length": n_windows + window - 1,
            }
        )


def _build_shard_tapes(batches: Batches, spool: Spool) -> tuple[Tape, Tape, Tape]:
    """Build tapes for the shard's text, each symbol's fragment ID and the fragment index.

    The index records each fragment's position in both the corpus and the shard.
    """
    text = Tape(spool)
    fragment_ids = Tape(spool)
    index = Tape(spool)
    for chunk in (
        batch[rows] for batch in batches for rows in iter_row_slices(batch["content"])
    ):
        doc_id, start, length = (
            chunk[name].to_numpy() for name in ("doc_id", "start", "length")
        )
        offsets = lengths_to_offsets(length + 1)
        symbols = np.full(offsets[-1], SEPARATOR, np.int16)
        symbols[concat_ranges(offsets[:-1], length)] = to_utf8_buffers(
            chunk["content"]
        )[0] + np.int16(FIRST_BYTE)
        fragment_ids.append(
            np.arange(len(index), len(index) + len(chunk), dtype=np.int32).repeat(
                length + 1
            )
        )
        index.append(np.column_stack([doc_id, start, length, len(text) + offsets[:-1]]))
        text.append(symbols)
    text.append(np.zeros(1, np.int16))
    return text, fragment_ids, index


def _later_occurrences(
    suffixes: Iterator[tuple[np.ndarray, np.ndarray]], window: int
) -> Iterator[np.ndarray]:
    """Yield all but the earliest position in each run of suffixes sharing `window` symbols."""
    last_run_min = -1
    for positions, lcp in suffixes:
        positions = np.append(last_run_min, positions)
        runs = np.flatnonzero(np.append(0, lcp) < window)
        run_mins = np.minimum.reduceat(positions, runs)
        last_run_min = run_mins[-1]
        yield positions[
            positions != run_mins.repeat(np.diff(runs, append=len(positions))), None
        ]
