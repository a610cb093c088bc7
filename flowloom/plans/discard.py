"""Job that rolls back router-days summarised with incorrect settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from flowloom.days import DayRange
from flowloom.functions.file_names import day_of, extract_router, summary_file_name
from flowloom.functions.volumes import total
from flowloom.operators.literals import create_literal_df
from flowloom.plans.history import router_day_totals, update_pair_summary
from flowloom.schemas import HISTORY, ROUTER_DAY
from flowloom.session import write_through
from flowloom.sources.warehouse import Warehouse


def discard_days(
    warehouse: Warehouse, days: DayRange, routers: Sequence[str] | None = None
) -> DataFrame:
    """Delete `days` for `routers` (None for all) from the cache, the history and the ledger.

    The next run treats them as new. Every step is idempotent, so a rerun completes an interrupted
    job. Returns one row per file name previously in any of the three: whether it was `discarded`,
    the history rows and bytes removed, and what remains stored.
    """
    should_delete = _matches_router_days(days, routers)
    before = write_through(_stored_file_stats(warehouse))
    delete_router_days(warehouse, days, routers)
    after = _stored_file_stats(warehouse).toDF(
        "file_name", "files", "history_rows", "kept_ibyt", "ledger_rows"
    )
    return (
        before.select("file_name", "rows", "ibyt")
        .join(after, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            should_delete.alias("discarded"),
            (col("rows") - col("history_rows")).alias("removed_rows"),
            (col("ibyt") - col("kept_ibyt")).alias("removed_ibyt"),
            (col("files") > 0).alias("has_file"),
            "history_rows",
            "ledger_rows",
        )
    )


def delete_router_days(
    warehouse: Warehouse, days: DayRange, routers: Sequence[str] | None
) -> None:
    """Delete router-days like `discard_days`, without the report. Reads only `days` of history."""
    should_delete = _matches_router_days(days, routers)
    warehouse.summaries.discard(should_delete)
    stored_keys = (
        warehouse.history.read().where(days.covers()).select(*ROUTER_DAY).distinct()
    )
    keys_to_delete = stored_keys.withColumn("file_name", summary_file_name()).where(
        should_delete
    )
    warehouse.history.replace_groups(
        keys_to_delete, create_literal_df(warehouse.spark, [], HISTORY)
    )
    warehouse.ledger.replace(warehouse.ledger.read().where(~should_delete))
    update_pair_summary(warehouse)


def _matches_router_days(days: DayRange, routers: Sequence[str] | None) -> Column:
    """Build a predicate matching `file_name` to `days` and `routers`; false for malformed names."""
    file_name = col("file_name")
    in_range = coalesce(days.covers(day_of(file_name)), lit(False))
    return (
        in_range
        if routers is None
        else in_range & extract_router(file_name).isin(list(routers))
    )


def _stored_file_stats(warehouse: Warehouse) -> DataFrame:
    """Total the cached `files`, history `rows` and `ibyt`, and ledger `entries` per `file_name`."""
    history_totals = router_day_totals(warehouse.history.read(), "rows", "ibyt")
    return (
        warehouse.summaries.names()
        .withColumn("files", lit(1))
        .unionByName(
            history_totals.select(
                summary_file_name().alias("file_name"), "rows", "ibyt"
            ),
            True,
        )
        .unionByName(
            warehouse.ledger.read().select("file_name", lit(1).alias("entries")), True
        )
        .groupBy("file_name")
        .agg(
            *(total(name).alias(name) for name in ("files", "rows", "ibyt", "entries"))
        )
    )
