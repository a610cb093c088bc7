"""Top-N, row numbering and running totals that avoid shuffling a whole group to one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from flowloom.functions.volumes import coalesce_zero
from flowloom.operators.lookup import LookupTable
from flowloom.session import materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]

# Maximum rows per group that a single task should sort in a top-N query.
MAX_ROWS_PER_GROUP = 1_000_000


def top_n_per_group(
    df: DataFrame, limit: int | None, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows per group (all if None), with a 1-based row number in `place`.

    Up to `windowGroupLimitThreshold`, Spark applies the limit to each input partition before the
    shuffle, which bounds the rows a task receives even for a very large group. If the partition
    count could still make that total too large, a salted top-N pass runs first. Limits above the
    threshold use range-partitioned row numbering instead.
    """
    conf = df.sparkSession.conf
    if limit is None or limit > int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = add_row_number(df, order_by, by)
        if limit is not None:
            ranked_df = ranked_df.where(col("place") <= limit)
        return ranked_df.withColumn("place", col("place").cast("int"))
    if not by:
        return add_row_number_single_partition(
            df.orderBy(*order_by).limit(limit), order_by
        )
    num_salt_buckets = math.ceil(
        limit * get_shuffle_partitions(df.sparkSession) / MAX_ROWS_PER_GROUP
    )
    if num_salt_buckets > 1:
        salt = pmod(xxhash64(*df.columns), lit(num_salt_buckets))
        df = _rank_and_limit(df, limit, order_by, [*by, salt]).drop("place")
    return _rank_and_limit(df, limit, order_by, by)


def _rank_and_limit(
    df: DataFrame, limit: int, order_by: SortOrder, by: Sequence[Column | str]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def add_row_number_single_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a 1-based row number as `place`, using a single partition.

    Use only when the row count is bounded by an argument, such as a top-N limit.
    """
    sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("place", monotonically_increasing_id().cast("int") + 1)


def add_row_number(
    df: DataFrame,
    order_by: SortOrder,
    by: Sequence[str] = (),
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as `place`, and a running sum for each entry in `running`.

    Rows are range-partitioned and sorted, so a large group spans many similarly sized tasks. Each
    partition numbers and sums its own rows, then adds the offsets from preceding partitions.
    `order_by` must break all ties.
    """
    running = running or {}
    partition_keys = ["_group", "_range"]
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns({"_group": struct(*by), "_range": spark_partition_id()})
        .withColumn("_row", monotonically_increasing_id())
    )
    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        F.min("_row").alias("_first_row"),
        count("*").alias("place"),
        *(F.sum(value).alias(name) for name, value in running.items()),
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_{name}_before" for name in ("place", *running)}
    offsets = partition_totals.select(
        *partition_keys,
        "_first_row",
        *(
            coalesce_zero(F.sum(name).over(preceding_window)).alias(alias)
            for name, alias in offset_cols.items()
        ),
    )
    running_window = Window.partitionBy(*partition_keys).orderBy("_row")
    local_totals = {
        "place": col("_row") - col("_first_row") + 1,
        **{
            name: coalesce_zero(F.sum(value).over(running_window))
            for name, value in running.items()
        },
    }
    running_totals = [
        (col(offset_cols[name]) + value).alias(name)
        for name, value in local_totals.items()
    ]
    return (
        LookupTable.of(offsets)
        .join_to(partitioned_df, partition_keys)
        .select(*df.columns, *running_totals)
    )
