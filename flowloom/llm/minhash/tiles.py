"""All-pairs comparison of unresolved buckets in bounded-size tiles, without emitting every pair.

A bucket's members are hash-partitioned into blocks, and a tile is a pair of blocks. A component
large enough to get dedicated blocks is never compared with itself, so a huge cluster of near
duplicates adds no internal comparisons.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from flowloom.llm.arrays import (
    Batches,
    run_start_mask,
    iter_sorted_groups,
    to_utf8_buffers,
)
from flowloom.llm.minhash.signatures import MinHash
from flowloom.llm.steps import store
from flowloom.llm.tasks import map_batches

BLOCK_DOCUMENTS = 256

# Building shingle sets takes about 30x the text size in memory, so build two chunks at a time.
PORTION_BYTES = 2 * 2**20

SEATS = "tile long, side int, doc_id long, component long, signature binary"


def assign_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Assign each `doc_id` to its tiles, for every `bucket` with more than one `component`.

    `side` is -1 or 1 for the two blocks of a tile, and 0 when a block is compared with itself.
    """
    # Components of at least one block get a dedicated block group; all smaller ones share a group.
    component_sizes = members.groupBy("bucket", "component").count()
    large_component = when(col("count") >= block_documents, col("component"))
    groups = component_sizes.groupBy("bucket", large_component.alias("own")).agg(
        ceil(F.sum("count") / block_documents).alias("blocks"),
        count("*").alias("components"),
    )
    bucket_window = Window.partitionBy("bucket")
    groups = groups.withColumns(
        {
            "first": F.sum("blocks").over(bucket_window.orderBy("own")) - col("blocks"),
            "total": F.sum("blocks").over(bucket_window),
            "components": F.sum("components").over(bucket_window),
        }
    )
    skipped_blocks = (
        when(col("own").isNull(), 0).otherwise(col("blocks")).alias("skipped")
    )
    layout = struct("first", "blocks", "total", skipped_blocks).alias("layout")
    groups = store(groups.where("components > 1").select("bucket", "own", layout))
    shared_layouts = groups.where("own IS NULL").select(
        "bucket", col("layout").alias("shared")
    )
    exploded = (
        members.join(
            groups.withColumnRenamed("own", "component"),
            ["bucket", "component"],
            "left",
        )
        .join(shared_layouts, "bucket", "left")
        .withColumn("layout", coalesce("layout", "shared"))
        .where("layout IS NOT NULL")
        .select("bucket", "doc_id", "component", "layout.*")
        .withColumn("turn", explode(sequence(lit(0), expr("total - skipped - 1"))))
    )
    block = col("first") + pmod(xxhash64("doc_id"), col("blocks"))
    other_block = col("turn") + when(expr("turn >= first"), col("skipped")).otherwise(0)
    tile_id = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    )
    side = signum(block - other_block).cast("int")
    return exploded.select(
        tile_id.alias("tile"), side.alias("side"), "doc_id", "component"
    )


def filter_candidates(assignments: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the tile assignments whose `signature` has a likely match in another component."""

    def filter_tiles(batches: Batches) -> Batches:
        for tile in iter_sorted_groups(batches, "tile"):
            pairs = _candidate_pairs(tile, minhash)
            if len(pairs):
                yield tile.take(np.unique(pairs))

    projected = assignments.select("tile", "side", "doc_id", "component", "signature")
    return map_batches(_partition_by_tile(projected), filter_tiles, SEATS)


def find_spanning_links(assignments: DataFrame, minhash: MinHash) -> DataFrame:
    """Return links, verified on `text`, that form a spanning forest of each tile's components."""

    def emit_links(batches: Batches) -> Batches:
        for tile in iter_sorted_groups(batches, "tile"):
            if links := list(_tile_spanning_links(tile, minhash)):
                yield pa.record_batch(list(np.array(links).T), ["doc_id", "parent"])

    return map_batches(
        _partition_by_tile(assignments), emit_links, "doc_id long, parent long"
    )


def signature_words(signatures: pa.Array) -> np.ndarray:
    """Convert packed signatures to rows of 64-bit words."""
    return (
        to_utf8_buffers(signatures)[0]
        .copy()
        .view(np.uint64)
        .reshape(len(signatures), -1)
    )


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    return assignments.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _candidate_pairs(tile: pa.RecordBatch, minhash: MinHash) -> np.ndarray:
    side = tile["side"].to_numpy()
    component = tile["component"].to_numpy()
    signatures = signature_words(tile["signature"])
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    rows, columns = np.nonzero(
        minhash.plausible(signatures[left, None], signatures[None, right])
    )
    left, right = left[rows], right[columns]
    keep_mask = (component[left] != component[right]) & (
        (side[left] != 0) | (left < right)
    )
    return np.column_stack([left, right])[keep_mask]


def _tile_spanning_links(
    tile: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    doc_ids = tile["doc_id"].to_numpy()
    component = tile["component"].to_numpy().copy()
    for pairs in _group_pairs_by_chunk(_candidate_pairs(tile, minhash), tile["text"]):
        unresolved_pairs = pairs[component[pairs[:, 0]] != component[pairs[:, 1]]]
        if not len(unresolved_pairs):
            continue
        rows = np.unique(unresolved_pairs)
        shingle_sets = dict(
            zip(rows.tolist(), minhash.exact_sets(tile["text"].take(rows)))
        )
        for left, right in unresolved_pairs.tolist():
            if component[left] != component[right] and minhash.linked(
                shingle_sets[left], shingle_sets[right]
            ):
                component[component == component[right]] = component[left]
                yield max(doc_ids[left], doc_ids[right]), min(
                    doc_ids[left], doc_ids[right]
                )


def _group_pairs_by_chunk(pairs: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
    """Group pairs by the `PORTION_BYTES`-sized chunks in which their two texts start."""
    chunk_ids = to_utf8_buffers(texts)[1] // PORTION_BYTES
    pairs = pairs[np.lexsort(chunk_ids[pairs].T)]
    return np.split(pairs, np.flatnonzero(run_start_mask(*chunk_ids[pairs].T))[1:])
