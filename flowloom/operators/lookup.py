"""Join large, skewed fact tables to lookup tables that are usually small but grow with the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from flowloom.functions.volumes import coalesce_zero, total
from flowloom.session import materialize

BROADCAST_LIMIT_SETTING = "spark.flowloom.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
NUM_SALT_BUCKETS = 32


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table whose estimated size determines the join strategy.

    By default, Spark discovers that a derived table is small only after it has started shuffling
    the large side too. Estimating the size up front avoids that shuffle.
    """

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize `df` to shared storage and estimate its size."""
        return cls.of_stored(materialize(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> LookupTable:
        """Wrap a DataFrame that is already cheap to re-read and estimate its size."""
        broadcast_limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        size_bytes = df.agg(total(_estimate_row_bytes(df))).first()[0]
        return cls(df, size_bytes <= int(broadcast_limit))

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Apply a filter, projection or rename, reusing the existing size estimate."""
        return LookupTable(transform(self.rows), self.is_small)

    def subset(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Like `view`, but re-estimate a large table's size in case the result can be broadcast."""
        return (
            self.view(transform)
            if self.is_small
            else LookupTable.of_stored(transform(self.rows))
        )

    def like(self, df: DataFrame) -> LookupTable:
        """Wrap `df` as a lookup table, reusing this table's size estimate.

        `df` must have only a few numeric columns and no more rows than this table.
        """
        return LookupTable(df if self.is_small else materialize(df), self.is_small)

    def join_to(
        self, fact_df: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return `fact_df.join(self.rows, on, how)` for an inner, left, semi or anti join.

        Small tables are broadcast. Large tables use a sort-merge join, where adaptive query
        execution (AQE) splits skewed partitions. For streaming queries and sessions without AQE
        skew handling, the join keys are salted instead.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return fact_df.join(broadcast(self.rows), join_keys, how)
        if _is_skew_join_enabled(fact_df):
            return fact_df.join(self.rows.hint("merge"), join_keys, how)
        salted_df = fact_df.withColumn(
            "salt", pmod(F.hash(*fact_df.columns), lit(NUM_SALT_BUCKETS))
        )
        replicated_df = self.rows.withColumn(
            "salt", explode(lit(list(range(NUM_SALT_BUCKETS))))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, "salt"], how
        ).drop("salt")


def _is_skew_join_enabled(fact_df: DataFrame) -> bool:
    required_settings = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    conf = fact_df.sparkSession.conf
    return not fact_df.isStreaming and all(
        conf.get(name).lower() == "true" for name in required_settings
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table: header, 8 bytes per column and variable-length data."""
    size_bytes = lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, StructType, ArrayType)):
            size_bytes += coalesce_zero(
                octet_length(col(field.name).cast("string")) + 8
            )
        if isinstance(field.dataType, ArrayType):
            size_bytes += coalesce_zero(array_size(field.name)) * 8
    return size_bytes
