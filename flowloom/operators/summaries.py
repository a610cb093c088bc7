"""Daily summaries: flows aggregated by router-day, exporter and AS pair, ranked by bytes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from flowloom.functions.times import SECOND, floor_time
from flowloom.functions.volumes import total
from flowloom.operators.captures import (
    FOLDER_DAY,
    summarize_folder_days,
    filter_by_interface,
)
from flowloom.operators.lookup import LookupTable
from flowloom.operators.ranking import top_n_per_group
from flowloom.schemas import AS_PAIR, COUNTERS, ROUTER_DAY
from flowloom.settings import DAILY_ROW_LIMIT

SUMMARY_KEY = (*ROUTER_DAY, "ra", *AS_PAIR)
SUMMARY_COLUMNS = (*SUMMARY_KEY, "ts", "te", *COUNTERS)


@dataclass(frozen=True, eq=False)
class SummaryOptions:
    """Options for building summaries from captures.

    Attributes:
        limit: Maximum rows per router-day; None keeps all.
        predicate: Filter on raw records, as a Column or SQL expression.
        interfaces: Allowlist of incoming interfaces, as (router, if_index) rows.
        require_first_slot: Whether to skip a router-day that lacks its first capture.
    """

    limit: int | None = DAILY_ROW_LIMIT
    predicate: Column | str | None = None
    interfaces: DataFrame | None = None
    require_first_slot: bool = True

    def is_ready(self) -> Column:
        """Return whether a `router_days` or `summarize_folder_days` row is ready to summarise."""
        return col("has_first_slot") if self.require_first_slot else lit(True)

    def select_records(self, flows: DataFrame) -> DataFrame:
        if self.predicate is not None:
            flows = flows.where(self.predicate)
        if self.interfaces is not None:
            flows = filter_by_interface(flows, self.interfaces)
        return flows


def filter_ready_flows(
    flows: DataFrame, options: SummaryOptions = SummaryOptions()
) -> DataFrame:
    """Keep records from used folders on complete days. Record filters affect neither check."""
    ready_days = (
        summarize_folder_days(flows)
        .where(col("is_used") & options.is_ready())
        .select(*FOLDER_DAY)
    )
    return LookupTable.of(ready_days).join_to(flows, FOLDER_DAY, "left_semi")


def aggregate_flows(flows: DataFrame) -> DataFrame:
    """Aggregate flows by router-day, exporter and AS pair. Also supports streaming DataFrames."""
    return flows.groupBy(*SUMMARY_KEY).agg(
        F.min("ts").alias("ts"),
        F.max("te").alias("te"),
        *(total(counter).alias(counter) for counter in COUNTERS),
        count("*").alias("records"),
    )


def top_rows_by_bytes(
    aggregated: DataFrame, limit: int | None = DAILY_ROW_LIMIT
) -> DataFrame:
    """Return each router-day's top `limit` rows by bytes, with their rank in `place`."""
    tiebreakers = [asc_nulls_last(name) for name in (*AS_PAIR, "ra")]
    return top_n_per_group(
        aggregated, limit, [desc("ibyt"), *tiebreakers], by=ROUTER_DAY
    )


def summarize(
    flows: DataFrame, options: SummaryOptions = SummaryOptions()
) -> DataFrame:
    """Summarise every router-day, truncating timestamps to seconds to match the file format."""
    top_rows = top_rows_by_bytes(
        aggregate_flows(options.select_records(flows)), options.limit
    )
    truncated_times = {name: floor_time(col(name), SECOND) for name in ("ts", "te")}
    return top_rows.withColumns(truncated_times).select(*SUMMARY_COLUMNS, "place")
