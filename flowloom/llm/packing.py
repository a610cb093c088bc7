"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

Pieces are placed longest first into the open sequence with the tightest fit, regardless of its
capacity. If none has room, a new sequence is opened at the length with the lowest cost per token
that fits the piece. Finally, each sequence is shrunk to the cheapest length that holds its tokens.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    array_repeat,
    array_size,
    col,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
)

from flowloom.llm.columns import doc_id_as_long
from flowloom.llm.steps import store_and_count
from flowloom.llm.tasks import prepare_session
from flowloom.operators.ranking import add_row_number

PIECES_PER_SHARD = 20_000

PLACEMENT_SCHEMA = (
    "doc_id long, size long, start long, length long, serial long,"
    " sequence_id long, position long, capacity long, filled long"
)


def training_costs(
    lengths: Iterable[int], overhead: float = 128, attention_break_even: float = 32_768
) -> dict[int, float]:
    """Return the cost of each sequence length, in units of one token's feed-forward cost.

    Each sequence has a fixed `overhead`, and attention adds a quadratic term that equals the
    feed-forward cost at length `attention_break_even`.
    """
    return {
        length: overhead + length + length**2 / attention_break_even
        for length in lengths
    }


DEFAULT_COSTS = training_costs([512, 1024, 2048, 4096, 8192])


def pack_documents(
    docs: DataFrame,
    size: Column,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Return one row per document piece, with its token range and placement in a sequence.

    `size` is a row's token count, and `costs` maps each allowed length to its cost. A piece covers
    `length` tokens from `start` and is placed at `position` in a sequence that uses `filled` of its
    `capacity` tokens. Only documents over the maximum length are split. All rows are packed,
    including duplicates and rows with a null id. A row with a size of 0 or null yields one empty
    piece that is not assigned to a sequence.

    Pieces are sharded round-robin in length order, so all shards get the same length distribution
    and pack equally well.
    """
    _validate_options(costs, pieces_per_shard)
    doc_sizes = docs.select(
        doc_id_as_long(), greatest(size.cast("long"), lit(0)).alias("size")
    )
    pieces, count = store_and_count(
        _split_into_pieces(doc_sizes, max(costs)), col("length") > 0
    )
    placements = _pack_shards(
        pieces.where("length > 0"), costs, math.ceil(count / pieces_per_shard)
    )
    return placements.unionByName(pieces.where("length = 0"), True).drop("serial")


def pack_tokens(
    docs: DataFrame,
    tokens: Column,
    padding: int,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack each row's `tokens` array into padded sequences, using the `pack_documents` layout.

    Each `sequence_id` has a `tokens` array of length `capacity`: `filled` document tokens followed
    by `padding`. Its `pieces` array lists `position`, `doc_id`, `start` and `length` in order, for
    building attention masks. Duplicate rows and rows with a null id are packed too; null or empty
    arrays are skipped.
    """
    _validate_options(costs, pieces_per_shard)
    doc_tokens = docs.select(
        doc_id_as_long(), tokens.cast("array<int>").alias("tokens")
    )
    doc_sizes = doc_tokens.withColumn("size", array_size("tokens").cast("long")).where(
        "size > 0"
    )
    piece_tokens = F.slice(
        "tokens", col("start").cast("int") + 1, col("length").cast("int")
    )
    pieces, count = store_and_count(
        _split_into_pieces(doc_sizes, max(costs)).withColumn("tokens", piece_tokens)
    )
    placements = _pack_shards(
        pieces.drop("tokens"), costs, math.ceil(count / pieces_per_shard)
    )

    piece = struct("position", "doc_id", "start", "length", "tokens")
    sequences = (
        placements.join(pieces.select("serial", "tokens"), "serial")
        .groupBy("sequence_id", "capacity", "filled")
        .agg(sort_array(array_agg(piece)).alias("pieces"))
    )
    pad_tokens = array_repeat(
        lit(padding), (col("capacity") - col("filled")).cast("int")
    )
    return sequences.withColumns(
        {
            "tokens": concat(flatten("pieces.tokens"), pad_tokens),
            "pieces": transform("pieces", lambda piece: piece.dropFields("tokens")),
        }
    )


def _validate_options(costs: Mapping[int, float], pieces_per_shard: int) -> None:
    if not costs or min(costs) < 1 or pieces_per_shard < 1:
        raise ValueError("sequence lengths and pieces_per_shard must be positive")


def _pack_shards(
    pieces: DataFrame, costs: Mapping[int, float], n_shards: int
) -> DataFrame:
    """Assign pieces to shards round-robin, longest first, and pack each shard."""
    ranked = add_row_number(
        pieces, [col("length").desc(), "doc_id", "size", "start", "serial"]
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        sequence_ids, positions, capacities, filled = best_fit(
            table["length"].to_pylist(), costs
        )
        placement_columns = {
            "sequence_id": sequence_ids * n_shards + table["shard"].to_numpy(),
            "position": positions,
            "capacity": capacities[sequence_ids],
            "filled": filled[sequence_ids],
        }
        input_columns = {
            name: table[name]
            for name in ("doc_id", "size", "start", "length", "serial")
        }
        return pa.table(input_columns | placement_columns)

    prepare_session(pieces.sparkSession)
    by_shard = ranked.withColumn(
        "shard", (col("place") - 1) % max(n_shards, 1)
    ).groupBy("shard")
    return by_shard.applyInArrow(pack_shard, PLACEMENT_SCHEMA)


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Pack pieces in the given order using the best-fit heuristic.

    Returns each piece's sequence id and position, then each sequence's capacity and token count.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    sequence_ids, positions, filled = [], [], []
    gaps, sequences_by_gap = [], defaultdict(list)
    for length in lengths:
        gap_index = bisect_left(gaps, length)
        if gap_index < len(gaps):
            gap = gaps[gap_index]
            sequence_id = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                del gaps[gap_index]
        else:
            gap = next(capacity for capacity in by_unit_cost if capacity >= length)
            sequence_id = len(filled)
            filled.append(0)
        sequence_ids.append(sequence_id)
        positions.append(filled[sequence_id])
        filled[sequence_id] += length
        if not sequences_by_gap[gap - length]:
            insort(gaps, gap - length)
        sequences_by_gap[gap - length].append(sequence_id)
    capacities = [
        next(capacity for capacity in by_cost if capacity >= used) for used in filled
    ]
    return tuple(
        np.array(values, np.int64)
        for values in (sequence_ids, positions, capacities, filled)
    )


def _split_into_pieces(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(max_length))
    return doc_sizes.withColumn("start", explode(starts)).select(
        "*",
        least(col("size") - col("start"), lit(max_length)).alias("length"),
        # Breaks ties between otherwise identical pieces, so they can be split across tasks.
        monotonically_increasing_id().alias("serial"),
    )
