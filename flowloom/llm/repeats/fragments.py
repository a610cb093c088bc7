"""Use anchors to extract text fragments that may contain duplicate windows.

A fragment is the text covered by consecutive windows with the same anchor. Positions and lengths
are measured in units, which are bytes or words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    count,
    explode,
    first,
    lag,
    struct,
    when,
    xxhash64,
)

from flowloom.llm.arrays import (
    Batches,
    lengths_to_offsets,
    run_start_mask,
    list_array,
    mix64,
    factorize,
    concat_ranges,
    struct_array,
    slice_text_batches,
)
from flowloom.llm.steps import sieve, store
from flowloom.llm.tasks import batch_column, map_batches
from flowloom.llm.words import hash_sequences

# Bit width of the window-bounded lengths and offsets packed into one integer with a start position.
LENGTH_BITS = 10
MAX_WINDOW = 2**LENGTH_BITS - 1

WINDOWS_AT_ONCE = 2**15
FRAGMENTS_AT_ONCE = 2**14
PASSAGE_UNITS_AT_ONCE = 2**16

# Text segment size in units. Each segment can provide the `home` partition key for rare anchors.
HOME_UNITS = 2**10

# Keep high-cardinality columns adjacent so that shuffled rows compress better.
ANCHORS = "doc_id long, is_common boolean, route long, place long"
PLACES = "doc_id long, home int, place long"
PASSAGES = "array<struct<home int, start long, end long>>"
FRAGMENTS = (
    "doc_id long, start long, length long, anchor_at long, anchor long, content binary,"
    " also_at array<long>, home int"
)


class UnitSequence(Protocol):
    """A flattened batch of texts, where text `t` spans units `bounds[t]` to `bounds[t + 1]`."""

    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return an unsigned integer per unit, with equal units mapped to the same value."""

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Concatenate the units at `indices` into byte strings of `counts` units each."""


@dataclass(frozen=True)
class AnchorConfig:
    """Settings for tokenization and anchor selection.

    `earlier` lists the columns that determine which occurrence comes first.
    `choose` returns the anchor of each window of symbols, as `start << LENGTH_BITS | length`.
    An anchor is rare if it has at most `max_rare` fragments, and common otherwise.
    """

    window: int
    units: Callable[[pa.Array], UnitSequence]
    choose: Callable[[np.ndarray], np.ndarray]
    earlier: tuple[str, ...]
    max_rare: int = 1

    def __post_init__(self):
        if not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(f"the window must be from 1 to {MAX_WINDOW}")


def candidate_fragments(
    texts: DataFrame, anchoring: AnchorConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return fragments whose anchor occurs more than once, as duplicates, originals and passages.

    A duplicate exactly matches an earlier fragment, so all its windows are repeats; it has only
    `doc_id`, `start` and `length`. An original also has `content`, the `anchor` hash, the offset
    `anchor_at`, and `also_at`, the starts of identical fragments that tie on `anchoring.earlier`.
    Repeated text is therefore searched only once, regardless of how often it occurs.

    Fragments of rare anchors are not deduplicated here. They are merged into passages with
    `doc_id`, `start`, `content` and a `home` partition key shared by all fragments of an anchor.
    """
    locations_df = store(_find_shared_anchors(texts, anchoring))
    candidate_texts_df = sieve(texts, locations_df).join(locations_df, "doc_id")
    extracted_df = store(
        map_batches(candidate_texts_df, _make_fragment_extractor(anchoring), FRAGMENTS)
    )

    # Each batch is already deduplicated locally, so a group has one row per batch.
    content_window = Window.partitionBy(xxhash64("content"), "content").orderBy(
        "doc_id", "start"
    )
    order_key = struct(*anchoring.earlier)
    position = struct("doc_id", "start")
    is_original = order_key == first(order_key).over(
        content_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_candidate = col("content").isNotNull() & col("home").isNull()
    classified_df = extracted_df.where(is_candidate).withColumns(
        {
            "is_repeated_row": lag(position).over(content_window).eqNullSafe(position),
            "content": when(is_original, col("content")),
            "anchor": when(is_original, col("anchor")),
        }
    )
    classified_df = classified_df.where("NOT is_repeated_row").drop("is_repeated_row")
    fragments_df = store(
        classified_df.union(extracted_df.where(~is_candidate)),
        locations_df,
        extracted_df,
    )
    duplicates_df = fragments_df.where("content IS NULL").select(
        "doc_id", explode_starts(), "length"
    )
    passages_df = fragments_df.where("home IS NOT NULL").select(
        "doc_id", "start", "content", "home"
    )
    return duplicates_df, fragments_df.where(is_candidate).drop("home"), passages_df


def explode_starts() -> Column:
    """Explode a fragment's `start` and `also_at` positions into one row each."""
    return explode(array_prepend("also_at", col("start"))).alias("start")


def find_anchor_collisions(originals_df: DataFrame) -> DataFrame:
    """Return fragments that share an `anchor`, with the fragment count per anchor in `rivals`."""
    anchor_counts_df = originals_df.groupBy("anchor").agg(count("*").alias("rivals"))
    return originals_df.join(store(anchor_counts_df.where("rivals > 1")), "anchor")


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each window of `width` values (e.g. to its min) by combining overlapping halves."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_shared_anchors(texts: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Return each document's common-anchor fragment locations (`places`) and rare `passages`.

    No text is shuffled.
    """

    def extract_routed_anchors(batches: Batches) -> Batches:
        for batch in batches:
            extracted = [
                _extract_anchors(chunk, anchoring)
                for chunk in slice_text_batches([batch])
            ]
            yield _route_anchors(
                *map(np.concatenate, zip(*extracted)), anchoring.max_rare
            )

    def filter_shared_anchors(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            group_starts, group_sizes = _route_ranges(rows)
            is_common = np.logical_or.reduceat(
                np.asarray(rows["is_common"]), group_starts
            )
            is_common |= group_sizes > anchoring.max_rare
            rows = rows.set_column(
                1, rows.field(1), pa.array(is_common.repeat(group_sizes))
            )
            # Buffer the last route, which may continue in the next batch (one row if it is common).
            num_ready = len(rows) - 1 if is_common[-1] else group_starts[-1]
            yield _assign_home_keys(rows[:num_ready], anchoring.earlier)
            pending = [rows[num_ready:]]
        yield from (_assign_home_keys(rows, anchoring.earlier) for rows in pending)

    routed_df = (
        map_batches(texts, extract_routed_anchors, ANCHORS)
        .repartition("route")
        .sortWithinPartitions("route")
    )
    by_document = map_batches(routed_df, filter_shared_anchors, PLACES).groupBy(
        "doc_id"
    )
    is_rare = col("home").isNotNull()
    locations_df = by_document.agg(
        collect_set(when(~is_rare, col("place"))).alias("places"),
        collect_set(when(is_rare, struct("home", "place"))).alias("rare"),
    )
    passages = batch_column(
        partial(_merge_into_passages, window=anchoring.window), PASSAGES, col("rare")
    )
    return locations_df.select("doc_id", "places", passages.alias("passages"))


def _route_ranges(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and row count of each route. Rows must be sorted by `route`."""
    group_starts = np.flatnonzero(run_start_mask(rows["route"].to_numpy()))
    return group_starts, np.diff(group_starts, append=len(rows))


def _assign_home_keys(rows: pa.RecordBatch, earlier: tuple[str, ...]) -> pa.RecordBatch:
    """Set `home` to the minimum segment hash for each rare anchor, and to null for common ones.

    A rare anchor is dropped if all its fragments tie on the `earlier` columns.
    """
    ids, locations, is_common = (
        np.asarray(rows[name]) for name in ("doc_id", "place", "is_common")
    )
    group_starts, group_sizes = _route_ranges(rows)
    order_keys = {"doc_id": ids, "start": locations >> 3 * LENGTH_BITS}
    differs = np.logical_or.reduce(
        [
            order_keys[key] != order_keys[key][group_starts].repeat(group_sizes)
            for key in earlier
        ]
    )
    may_repeat = np.logical_or.reduceat(differs, group_starts).repeat(group_sizes)

    segment_hashes = mix64(
        mix64(ids.view(np.uint64)) + (order_keys["start"] // HOME_UNITS).view(np.uint64)
    )
    home_keys = (
        np.minimum.reduceat(segment_hashes, group_starts)
        .astype(np.int32)
        .repeat(group_sizes)
    )
    columns = {
        "doc_id": ids,
        "home": pa.array(home_keys, mask=is_common),
        "place": locations,
    }
    return pa.record_batch(columns).filter(is_common | may_repeat)


def _merge_into_passages(rare: pa.Array, window: int) -> pa.Array:
    """Merge overlapping fragments with the same `home` key within each document."""
    home_keys, locations = (field.to_numpy() for field in rare.flatten().flatten())
    rows = np.repeat(np.arange(len(rare)), rare.value_lengths())
    order = np.lexsort((locations, home_keys, rows))
    home_keys = home_keys[order]
    locations = locations[order]
    starts = locations >> 3 * LENGTH_BITS
    ends = starts + (locations >> 2 * LENGTH_BITS & MAX_WINDOW) + window - 1
    group_starts = np.flatnonzero(
        run_start_mask(rows, home_keys) | (starts > np.roll(ends, 1))
    )
    ends = np.maximum.reduceat(ends, group_starts)
    passages = struct_array(
        home=home_keys[group_starts], start=starts[group_starts], end=ends
    )
    return list_array(
        passages, np.searchsorted(rows[group_starts], np.arange(len(rare) + 1))
    )


def _extract_anchors(
    batch: pa.RecordBatch, anchoring: AnchorConfig
) -> tuple[np.ndarray, ...]:
    """Return each fragment's anchor hash, document ID and packed location."""
    units = anchoring.units(batch["text"])
    window = anchoring.window
    symbols = units.symbols()
    starts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for offset in range(0, len(symbols) - window + 1, WINDOWS_AT_ONCE):
        window_anchors = anchoring.choose(
            symbols[offset : offset + WINDOWS_AT_ONCE + window - 1]
        )
        run_starts = np.flatnonzero(run_start_mask(window_anchors))
        starts.append(offset + run_starts)
        anchors.append(
            window_anchors[run_starts].astype(np.int64) + (offset << LENGTH_BITS)
        )
    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    starts, anchors = starts[run_start_mask(anchors)], anchors[run_start_mask(anchors)]
    ends = np.append(starts[1:], len(symbols) - window + 1)[: len(starts)]

    # Windows can cross text boundaries, so keep only those within the anchor's text.
    row = np.searchsorted(units.bounds, anchors >> LENGTH_BITS, "right") - 1
    starts = np.maximum(starts, units.bounds[row])
    window_counts = np.minimum(ends, units.bounds[row + 1] - window + 1) - starts
    row, starts, anchors, window_counts = (
        values[window_counts > 0] for values in (row, starts, anchors, window_counts)
    )
    anchor_starts = anchors >> LENGTH_BITS
    anchor_lengths = anchors & MAX_WINDOW
    locations = starts - units.bounds[row]
    for field in (window_counts, anchor_starts - starts, anchor_lengths):
        locations = locations << LENGTH_BITS | field
    return (
        hash_sequences(symbols, anchor_starts, anchor_lengths),
        batch["doc_id"].to_numpy()[row],
        locations,
    )


def _route_anchors(
    hashes: np.ndarray, ids: np.ndarray, locations: np.ndarray, max_rare: int
) -> pa.RecordBatch:
    """Assign shuffle keys, flagging anchors with over `max_rare` fragments in the batch as common.

    To avoid skew, only one occurrence of a common anchor is routed by its hash and the rest are
    spread across partitions. Even the most frequent anchor therefore sends at most `max_rare` rows
    per batch to the same task.
    """
    codes, representatives = factorize(hashes)
    is_common = np.bincount(codes)[codes] > max_rare
    routes = np.where(
        is_common, mix64(mix64(ids.view(np.uint64)) + locations.view(np.uint64)), hashes
    )
    routes[representatives] = hashes[representatives]
    columns = [ids, is_common, routes.view(np.int64), locations]
    return pa.record_batch(columns, ["doc_id", "is_common", "route", "place"])


def _make_fragment_extractor(anchoring: AnchorConfig) -> Callable[[Batches], Batches]:
    def extract_fragments(batches: Batches) -> Batches:
        for batch in batches:
            units = anchoring.units(batch["text"])
            symbols = units.symbols()
            ids = batch["doc_id"].to_numpy()
            locations = batch["places"].flatten().to_numpy()
            rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
            order = np.lexsort((locations, ids[rows]))
            for offset in range(0, len(order), FRAGMENTS_AT_ONCE):
                chunk = order[offset : offset + FRAGMENTS_AT_ONCE]
                yield build_fragment_batch(
                    units, symbols, ids[rows[chunk]], rows[chunk], locations[chunk]
                )
            yield from iter_passage_batches(units, ids, batch["passages"])

    def iter_passage_batches(
        units: UnitSequence, ids: np.ndarray, passages: pa.Array
    ) -> Batches:
        home_keys, starts, ends = (
            field.to_numpy() for field in passages.flatten().flatten()
        )
        rows = np.repeat(np.arange(len(passages)), passages.value_lengths())
        # If different texts share an ID, a passage may extend past the end of the shorter text.
        lengths = np.minimum(ends, np.diff(units.bounds)[rows]) - starts
        valid_indices = np.flatnonzero(lengths >= anchoring.window)
        chunk_starts = np.flatnonzero(
            run_start_mask(np.cumsum(lengths[valid_indices]) // PASSAGE_UNITS_AT_ONCE)
        )
        for chunk in np.split(valid_indices, chunk_starts)[1:]:
            row = rows[chunk]
            start = starts[chunk]
            length = lengths[chunk]
            columns = {
                "doc_id": ids[row],
                "start": start,
                "length": length,
                "anchor_at": pa.nulls(len(chunk), pa.int64()),
                "anchor": pa.nulls(len(chunk), pa.int64()),
                "content": units.joined(
                    concat_ranges(units.bounds[row] + start, length), length
                ),
                "also_at": pa.nulls(len(chunk), pa.list_(pa.int64())),
                "home": home_keys[chunk],
            }
            yield pa.record_batch(columns)

    def build_fragment_batch(
        units: UnitSequence,
        symbols: np.ndarray,
        ids: np.ndarray,
        rows: np.ndarray,
        locations: np.ndarray,
    ) -> pa.RecordBatch:
        window_counts, anchor_offsets, anchor_lengths = (
            locations >> shift * LENGTH_BITS & MAX_WINDOW for shift in (2, 1, 0)
        )
        start = locations >> 3 * LENGTH_BITS
        length = window_counts + anchoring.window - 1
        columns = {
            "doc_id": ids,
            "start": start,
            "length": length,
            "anchor_at": anchor_offsets,
        }
        flat_start = units.bounds[rows] + start
        content = units.joined(concat_ranges(flat_start, length), length)
        _, first_indices, group_ids = np.unique(
            factorize(content)[0], True, return_inverse=True
        )
        order_keys = [columns[name] for name in anchoring.earlier]
        is_original = np.logical_and.reduce(
            [key == key[first_indices[group_ids]] for key in order_keys]
        )
        hashes = hash_sequences(
            symbols, flat_start + anchor_offsets, anchor_lengths
        ).view(np.int64)
        is_tied = is_original & (first_indices[group_ids] != np.arange(len(group_ids)))
        representatives = first_indices[group_ids][is_tied]
        tied_starts = start[is_tied][np.argsort(representatives)]
        columns |= {
            "anchor": pa.array(hashes, mask=~is_original),
            "content": pc.if_else(is_original, content, None),
            "also_at": list_array(
                tied_starts,
                lengths_to_offsets(
                    np.bincount(representatives, minlength=len(group_ids))
                ),
            ),
            "home": pa.nulls(len(group_ids), pa.int32()),
        }
        return pa.record_batch(columns).filter(~is_tied)

    return extract_fragments
