"""Threshold sampling of flows (Duffield, Lund and Thorup, "Learn More, Sample Less", 2005)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowloom.session import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000


def threshold_sample(
    flows: DataFrame, threshold: int = 10**6, seed: int = 0
) -> DataFrame:
    """Sample each row with probability `ibyt / threshold`, so that sums of `weight` are unbiased.

    Rows are selected by hashing their content, the seed and their index among duplicates. The
    sample is therefore deterministic across row orders, partitionings and retries, and duplicates
    are sampled independently. All columns of `flows` are compared and shuffled, so select only the
    required ones first.
    """
    flow_bytes = col("ibyt")
    copy_count = col("copies")
    first_index = col("first_copy")

    def is_sampled(copy_index: Column) -> Column:
        row_hash = xxhash64(lit(seed), *flows.columns, copy_index.cast("long"))
        return pmod(row_hash, lit(threshold)) < flow_bytes

    # A row may have very many duplicates, so distribute them across tasks in chunks to avoid skew.
    chunks = (
        flows.where(flow_bytes > 0)
        .groupBy(*flows.columns)
        .agg(count("*").alias("copies"))
        .where((copy_count > 1) | is_sampled(lit(1)))
        .withColumn(
            "first_copy", explode(sequence(lit(1), copy_count, lit(COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(flows.sparkSession))
    )
    last_index = least(copy_count, first_index + COPIES_PER_CHUNK - 1)
    return (
        chunks.withColumn("copy", explode(sequence(first_index, last_index)))
        .where(is_sampled(col("copy")))
        .select(*flows.columns, greatest(flow_bytes, lit(threshold)).alias("weight"))
    )
