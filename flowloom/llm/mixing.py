"""Mixing sources to target weights by systematic sampling.

Within each source, expected copy counts are accumulated in a fixed order and shifted by a single
random offset. A document is sampled once per integer in its interval of the cumulative sum, so its
copy count is the expected value rounded up or down. Documents are ordered by size, so rounding
errors cancel and a source misses its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from flowloom.llm.columns import unique_column_name, text_or_empty, word_count
from flowloom.llm.steps import as_one_step, store
from flowloom.operators.lookup import LookupTable
from flowloom.operators.ranking import add_row_number

# Expected copy counts are exact decimals, so their sums do not depend on how rows are partitioned.
# The last two digits stay 0 because Spark drops one digit of scale when adding sums.
COPIES_TYPE = "decimal(18,12)"

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mixture of sources.

    `weigh` adds a `weight` column to a DataFrame of `source` and `source_size` (in words).

    A total of `budget` times the corpus size is allocated to the sources by weight. Each source is
    capped at `max_epochs` times its own size, and any excess is redistributed to the others.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. None matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that cycles weights over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_number(sources, [col("source").asc_nulls_last()])
        cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(value) for value in cycle])[cycle_index]
        )

    return add_weights


def compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's `weight` and `target`. The target is 0 unless the weight is positive.

    Sources reach their caps in ascending order of cap / weight. For each source, assume that
    exactly the preceding sources are capped and compute the words per unit of weight. This never
    overestimates the true rate and is exact for the first uncapped source, so the maximum gives
    the rate without iterating.
    """
    weight = col("weight")
    cap = col("source_size") * float(mixture.max_epochs)
    weighted = store(mixture.weigh(sources).select("source", "source_size", "weight"))
    total_size, total_weight = weighted.agg(
        F.sum("source_size"), F.sum(when(weight > 0, weight))
    ).first()
    cumulative = add_row_number(
        weighted.where(weight > 0),
        [cap / weight, "source"],
        running={"caps": cap, "spent": weight},
    )
    remaining_words = lit(float(mixture.budget) * (total_size or 0)) - (
        col("caps") - cap
    )
    remaining_weight = (
        greatest(lit(total_weight or 0.0) - col("spent"), lit(0.0)) + weight
    )
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = when(weight > 0, least(cap, weight * words_per_weight)).otherwise(0.0)
    return weighted.withColumn("target", target)


@as_one_step
def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build a deterministic sampling plan with one row per input row.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken`.

    Null is treated as a regular source. Each row is sampled separately, including duplicate rows
    and rows with a null id. A text without words is sampled at the same rate as the rest of its
    source but adds nothing to `taken`; a source without any words is not sampled.
    """
    return _allocate_copies(docs, mixture).drop("identity")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows of `docs`, each replicated according to its copy count in `plan_mix`.

    Rows with the same id, source and text count as duplicates, and any one may represent the rest.
    """
    join_key = unique_column_name(docs, "identity")
    deduplicated = docs.withColumn(join_key, _row_hash()).dropDuplicates([join_key])
    return deduplicated.join(
        _sample_row_hashes(docs, mixture).toDF(join_key), join_key
    ).drop(join_key)


@as_one_step
def _sample_row_hashes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's hash once per sampled copy."""
    return _allocate_copies(docs, mixture).select(
        explode(array_repeat("identity", "copies"))
    )


def _row_hash() -> Column:
    key_json = to_json(struct("doc_id", col("source").cast("string")))
    return unhex(md5(concat(key_json, xxhash64("text").cast("string"))))


def _allocate_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    doc_sizes = store(
        docs.select(
            "doc_id",
            col("source").cast("string").alias("source"),
            word_count(text_or_empty()).alias("size"),
            _row_hash().alias("identity"),
            # Only breaks ties between interchangeable rows, so they can be split across tasks.
            monotonically_increasing_id().alias("repeat"),
        )
    )
    sources = store(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source")
    targets = (
        compute_source_targets(sources, mixture)
        .withColumn("key", source_key)
        .drop("source")
    )
    with_targets = LookupTable.of_stored(targets).join_to(
        doc_sizes.withColumn("key", source_key), "key"
    )

    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    expected_copies = F.round(epochs, 10).cast(COPIES_TYPE)
    sort_keys = [col("size").desc(), "identity", "repeat"]
    cumulative = add_row_number(
        with_targets.drop("key"), sort_keys, ["source"], {"reach": expected_copies}
    )
    random_offset = pmod(xxhash64("source", lit(mixture.seed)), lit(2**32)) / 2**32
    interval_end = col("reach").cast("decimal(30,12)") + random_offset.cast(COPIES_TYPE)
    copies = (floor(interval_end) - floor(interval_end - expected_copies)).cast("int")
    return cumulative.select(
        *("doc_id", "source", "size", "source_size", "target", "identity"),
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )
