"""Find duplicate windows around rare anchors by comparing whole passages.

Adjacent fragments overlap by almost a window, so shuffling them individually moves each word
several times. Instead, all fragments of a rare anchor are partitioned by its `home` key, the hash
of one of the text segments it occurs in. The anchors in a duplicated passage occur in the same
segments and get the same key, so the passage is shuffled as one row. Identical windows are still
co-located because they have the same anchor.

The number of anchors per segment and of fragments per rare anchor are both bounded, so each `home`
group stays small regardless of corpus size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowloom.llm.arrays import (
    Batches,
    run_start_mask,
    factorize,
    concat_ranges,
    iter_row_slices,
)
from flowloom.llm.repeats.fragments import sliding_reduce
from flowloom.llm.tasks import map_batches
from flowloom.llm.words import Words


def find_passage_repeats(passages_df: DataFrame, window: int) -> DataFrame:
    """Return `doc_id`, `start` and `length` for runs of windows found in an earlier document."""

    def find_partition_repeats(batches: Batches) -> Batches:
        return (
            _find_batch_repeats(batch, window) for batch in _rebatch_by_home(batches)
        )

    partitioned_df = passages_df.repartition("home").sortWithinPartitions("home")
    return map_batches(
        partitioned_df, find_partition_repeats, "doc_id long, start long, length long"
    )


def _rebatch_by_home(batches: Batches) -> Batches:
    """Split batches sorted by `home` into smaller batches, keeping each `home` group intact."""
    pending = []
    for chunk in (
        batch[rows] for batch in batches for rows in iter_row_slices(batch["content"])
    ):
        rows = pa.concat_batches([*pending, chunk])
        last_group_start = np.flatnonzero(run_start_mask(rows["home"].to_numpy()))[-1]
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def _find_batch_repeats(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(passages["content"])
    window_counts = np.diff(words.bounds) - window + 1
    positions = concat_ranges(words.bounds[:-1], window_counts)
    window_ids = _window_ids(words, window)[positions]
    doc_ids = np.repeat(passages["doc_id"].to_numpy(), window_counts)
    min_doc_ids = np.full(len(words), doc_ids.max())
    np.minimum.at(min_doc_ids, window_ids, doc_ids)

    repeat_indices = np.flatnonzero(doc_ids > min_doc_ids[window_ids])
    doc_ids = doc_ids[repeat_indices]
    starts = concat_ranges(passages["start"].to_numpy(), window_counts)[repeat_indices]
    run_starts = np.flatnonzero(
        run_start_mask(doc_ids, starts - np.arange(len(starts)))
    )
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    return pa.record_batch(
        {"doc_id": doc_ids[run_starts], "start": starts[run_starts], "length": lengths}
    )


def _window_ids(words: Words, window: int) -> np.ndarray:
    """Return an ID for every `window` consecutive words. Only identical windows share an ID."""
    tokens = words.joined(np.arange(len(words)), np.ones(len(words), np.int64))
    return sliding_reduce(
        lambda a, b: factorize(a * len(words) + b)[0], factorize(tokens)[0], window
    )
