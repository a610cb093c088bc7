"""Materialized rollup of the flow history by directed AS pair."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from flowloom.functions.volumes import total, total_if
from flowloom.schemas import AS_PAIR, LONG, PAIR_SUMMARY, build_schema
from flowloom.sources.tables import SummedTable

COUNTERS = [name for name in PAIR_SUMMARY.names if name not in AS_PAIR]
NON_NULL_COUNT_COLUMNS = [f"{counter}_rows" for counter in COUNTERS]
PAIR_AGGREGATES = build_schema(
    (" ".join([*PAIR_SUMMARY.names, *NON_NULL_COUNT_COLUMNS, "all_rows"]), LONG)
)


class PairSummary:
    """Incrementally maintained sums per AS pair, each stored with its non-null row count.

    The counts allow exact retractions: a counter becomes null when its last non-null value is
    removed, and a pair is dropped when its last row is removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tallies = SummedTable(spark, path, PAIR_AGGREGATES, AS_PAIR)

    @property
    def history_version(self) -> int | None:
        """The history version that this rollup reflects, or None if there is no such version."""
        match = re.fullmatch(r"history-(\d+)\.\d+", self.tallies.latest_tag)
        return int(match[1]) if match else None

    def read(self) -> DataFrame:
        sums = (
            expr(f"if({count_col} > 0, {name}, NULL) {name}")
            for name, count_col in zip(COUNTERS, NON_NULL_COUNT_COLUMNS)
        )
        return self.tallies.read().select(*AS_PAIR, *sums)

    def replace(self, history_df: DataFrame, version: int) -> None:
        """Rebuild from the full history, sorted by key so source AS lookups skip most files."""
        self.tallies.replace(
            _aggregate_signed_rows(_with_sign(history_df, 1)).orderBy(*AS_PAIR),
            self._tag_for(version),
        )

    def update(self, added_df: DataFrame, removed_df: DataFrame, version: int) -> None:
        """Incrementally update to a later history version by applying added and removed rows."""
        delta_df = _aggregate_signed_rows(
            _with_sign(added_df, 1).union(_with_sign(removed_df, -1))
        )
        self.tallies.add(delta_df, self._tag_for(version))

    def add(self, df: DataFrame, batch_name: str) -> None:
        """Add rows from outside the history. Idempotent for a given `batch_name`."""
        self.tallies.add(_aggregate_signed_rows(_with_sign(df, 1)), batch_name)

    def _tag_for(self, history_version: int) -> str:
        return f"history-{history_version}.{self.tallies.version}"


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.select(*PAIR_SUMMARY.names, lit(sign).alias("sign"))


def _aggregate_signed_rows(signed_df: DataFrame) -> DataFrame:
    return signed_df.groupBy(*AS_PAIR).agg(
        *(total(col(name) * col("sign")).alias(name) for name in COUNTERS),
        *(
            total_if(isnotnull(name), "sign").alias(count_col)
            for name, count_col in zip(COUNTERS, NON_NULL_COUNT_COLUMNS)
        ),
        total("sign").alias("all_rows"),
    )
