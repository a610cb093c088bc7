"""Remove spans of text from documents."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_agg, coalesce, col, shiftleft

from flowloom.llm.arrays import list_array, concat_ranges, struct_array, iter_row_slices
from flowloom.llm.columns import text_or_empty
from flowloom.llm.repeats.fragments import UnitSequence
from flowloom.llm.steps import annotate
from flowloom.llm.tasks import batch_column

SPAN_REMOVAL_SCHEMA = "struct<size long, removed array<struct<start long, end long>>, n_removed long, kept binary>"


def group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Collect packed `start` and `length` pairs into `spans` per `doc_id`. Spans may overlap."""
    packed_span = shiftleft(col("start").cast("long"), 32) + col("length")
    return spans_df.groupBy("doc_id").agg(array_agg(packed_span).alias("spans"))


def remove_spans(
    docs_df: DataFrame,
    spans_df: DataFrame,
    tokenize: Callable[[pa.Array], UnitSequence],
) -> DataFrame:
    """Add each text's `size`, merged `removed` spans, `n_removed` and remaining bytes (`kept`).

    `spans_df` comes from `group_spans_by_document` and must use the same units as `tokenize`.
    """

    def remove_in_chunks(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_batch_spans(tokenize(texts[rows]), packed_spans[rows])
                for rows in iter_row_slices(texts)
            ]
        )

    def build_result_column(matched: Column) -> Column:
        packed_spans = coalesce(matched["spans"], array().cast("array<long>"))
        return batch_column(
            remove_in_chunks, SPAN_REMOVAL_SCHEMA, text_or_empty(), packed_spans
        )

    return annotate(docs_df, spans_df, build_result_column)


def _remove_batch_spans(units: UnitSequence, packed_spans: pa.Array) -> pa.Array:
    sizes = np.diff(units.bounds)
    spans = packed_spans.flatten().to_numpy()
    # Add a gap after each text so that spans from adjacent texts are not merged.
    text_offsets = units.bounds + np.arange(len(units.bounds))
    rows = np.repeat(np.arange(len(sizes)), packed_spans.value_lengths())
    starts, ends = spans >> 32, np.minimum(
        (spans >> 32) + (spans & 2**32 - 1), sizes[rows]
    )
    starts, ends = (
        np.sort((endpoints + text_offsets[rows])[starts < ends])
        for endpoints in (starts, ends)
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[is_boundary[:-1]], ends[is_boundary[1:]]

    rows = np.searchsorted(text_offsets, starts, "right") - 1
    merged_spans = struct_array(
        start=starts - text_offsets[rows], end=ends - text_offsets[rows]
    )
    n_removed = np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
    retained_starts = np.append(0, ends - rows)
    retained_ends = np.append(starts - rows, units.bounds[-1])
    return struct_array(
        size=sizes,
        removed=list_array(merged_spans, np.searchsorted(starts, text_offsets)),
        n_removed=n_removed,
        kept=units.joined(
            concat_ranges(retained_starts, retained_ends - retained_starts),
            sizes - n_removed,
        ),
    )
