"""Jobs that load summaries into the history and maintain its ledger and pair summary.

Loads are idempotent: they overwrite the history rows of their router-days, then record the file
names in the ledger. If a load fails in between, the next run finds the names unrecorded and
overwrites the same rows again, so no data is lost or double-counted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, lit, when

from flowloom.functions.file_names import summary_file_name
from flowloom.functions.volumes import coalesce_zero, total
from flowloom.operators.deliveries import (
    accepted,
    get_earliest_deliveries,
    get_valid_rows,
    validate_deliveries,
    get_rejected_rows,
)
from flowloom.operators.lookup import LookupTable
from flowloom.operators.pairs import merge_pairs, summarize_pairs
from flowloom.operators.sieve import find_duplicates
from flowloom.operators.summaries import SUMMARY_KEY
from flowloom.schemas import ROUTER_DAY
from flowloom.session import write_through
from flowloom.sources.warehouse import Warehouse


def build_ledger_entries(
    router_days: DataFrame, rows: DataFrame, load_date: date
) -> DataFrame:
    """Build ledger entries for the loaded router-days, including those with no rows."""
    row_counts = rows.groupBy(*ROUTER_DAY).count()
    return router_days.join(row_counts, list(ROUTER_DAY), "left").select(
        "file_name",
        lit(load_date.isoformat()).alias("load_date"),
        coalesce_zero("count").alias("rows_loaded"),
    )


def filter_unloaded_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the rows of `files` whose `file_name` is not in the ledger."""
    loaded_files = warehouse.ledger.read().select("file_name").distinct()
    return files.join(loaded_files, "file_name", "left_anti")


def load_router_days(
    warehouse: Warehouse, router_days: DataFrame, rows: DataFrame, load_date: date
) -> DataFrame:
    """Overwrite the history of `router_days` with `rows`; append and return new ledger entries."""
    stored_rows = warehouse.history.replace_groups(router_days, rows)
    entries = build_ledger_entries(
        filter_unloaded_files(warehouse, router_days), stored_rows, load_date
    )
    return warehouse.ledger.append(entries)


def validate_and_quarantine(
    warehouse: Warehouse, lines: DataFrame, deliveries: LookupTable
) -> DataFrame:
    """Quarantine invalid lines and misnamed files, and return the valid rows of `deliveries`."""
    validated_lines = write_through(validate_deliveries(lines, deliveries))
    warehouse.quarantine.replace_groups(
        deliveries.rows, get_rejected_rows(validated_lines, deliveries.rows)
    )
    return get_valid_rows(validated_lines)


def parse_deliveries(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the valid rows of each file's earliest delivery without loading them.

    Previously loaded files are included.
    """
    return validate_and_quarantine(
        warehouse, lines, LookupTable.of(get_earliest_deliveries(lines))
    )


def load_deliveries(
    warehouse: Warehouse, lines: DataFrame, load_date: date
) -> DataFrame:
    """Load files not yet in the ledger and update the pair summary; return the new ledger entries."""
    deliveries = LookupTable.of(
        filter_unloaded_files(warehouse, get_earliest_deliveries(lines))
    )
    valid_rows = validate_and_quarantine(warehouse, lines, deliveries)
    entries = load_router_days(
        warehouse, accepted(deliveries.rows), valid_rows, load_date
    )
    update_pair_summary(warehouse)
    return entries


def ledger_overview(ledger: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return one row per file name, with its first load date and whether it is in `new_entries`."""
    return (
        ledger.groupBy("file_name")
        .agg(F.min("load_date").alias("load_date"))
        .join(new_entries.drop("load_date"), "file_name", "left")
        .select(
            "file_name",
            isnotnull("rows_loaded").alias("is_new"),
            "load_date",
            "rows_loaded",
        )
    )


def refresh_pair_summary(warehouse: Warehouse) -> DataFrame:
    """Recompute the stored pair summary from the full history and return it."""
    version = warehouse.history.version
    warehouse.pair_summary.replace(warehouse.history.read(version), version)
    return warehouse.pair_summary.read()


def update_pair_summary(warehouse: Warehouse) -> None:
    """Incrementally update the pair summary to the current history, reading only changed days.

    The summary tracks the history version it reflects, so this also catches up after an interrupted
    job. A full refresh is needed only on the first run and after the history has been replaced.
    """
    history = warehouse.history
    synced_version = warehouse.pair_summary.history_version
    version = history.version
    if synced_version == version:
        return
    changed_keys = (
        None if synced_version is None else history.groups_changed_since(synced_version)
    )
    if changed_keys is None:
        refresh_pair_summary(warehouse)
        return
    changed_days = LookupTable.of(changed_keys)
    added, removed = (
        _filter_by_router_days(history.read(v), changed_days)
        for v in (version, synced_version)
    )
    warehouse.pair_summary.update(added, removed, version)


def _filter_by_router_days(history: DataFrame, router_days: LookupTable) -> DataFrame:
    """Filter `history` to `router_days`, using literal dates so the scan can prune other days."""
    days = router_days.rows.agg(collect_set("capture_day")).first()[0]
    return router_days.join_to(
        history.where(col("capture_day").isin(days)), ROUTER_DAY, "semi"
    )


def merge_into_pair_summary(
    warehouse: Warehouse, batch: DataFrame, batch_name: str
) -> DataFrame:
    """Merge new history rows into the stored pair summary without reading the existing history.

    Returns the full summary with the `action` for each pair. Each batch name is applied only once.
    """
    stored_summary = warehouse.pair_summary.read()
    if warehouse.pair_summary.tallies.has_applied(batch_name):
        return merge_pairs(stored_summary, batch.where(lit(False)))
    batch_summary = write_through(summarize_pairs(batch))
    warehouse.pair_summary.add(batch_summary, batch_name)
    return merge_pairs(stored_summary, batch_summary)


def router_day_totals(
    history: DataFrame, count_alias: str, bytes_alias: str
) -> DataFrame:
    """Return the row count and unscaled byte total per router-day, under the given aliases."""
    return history.groupBy(*ROUTER_DAY).agg(
        count("*").alias(count_alias), total("ibyt").alias(bytes_alias)
    )


def compare_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row and byte totals per router-day across two histories, using 0 where absent."""
    old_totals = router_day_totals(before, "old_rows", "old_ibyt")
    new_totals = router_day_totals(after, "new_rows", "new_ibyt")
    return old_totals.join(new_totals, list(ROUTER_DAY), "full").fillna(0)


def _ledger_counts(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.ledger.read()
        .groupBy("file_name")
        .agg(count("*").alias("ledger_rows"))
    )


def stored_state(warehouse: Warehouse) -> DataFrame:
    """Return the row count, bytes and ledger entry count for each router-day in the history."""
    return (
        router_day_totals(warehouse.history.read(), "history_rows", "ibyt")
        .withColumn("file_name", summary_file_name())
        .join(_ledger_counts(warehouse), "file_name", "left")
        .select(
            *ROUTER_DAY,
            "history_rows",
            "ibyt",
            coalesce_zero("ledger_rows").alias("ledger_rows")
        )
    )


def deduplicate_history(warehouse: Warehouse) -> DataFrame:
    """Remove duplicate history rows; return a per-file reconciliation of prior history and ledger.

    Only router-days that contain duplicates are rewritten.
    """
    before = warehouse.history.read()
    duplicate_count = col("surplus")
    duplicate_totals = LookupTable.of(
        find_duplicates(before, telling=SUMMARY_KEY)
        .groupBy(*ROUTER_DAY)
        .agg(
            F.sum(duplicate_count).alias("surplus"),
            total(duplicate_count * col("ibyt")).alias("removed_ibyt"),
        )
    )
    warehouse.history.replace_groups(
        duplicate_totals.rows,
        _filter_by_router_days(before, duplicate_totals).distinct(),
    )
    update_pair_summary(warehouse)
    status = (
        when(col("history_rows") == 0, "empty")
        .when(duplicate_count > 0, "doubled")
        .when(col("ledger_rows") == 0, "unmarked")
        .otherwise("ok")
    )
    return (
        duplicate_totals.join_to(
            router_day_totals(before, "history_rows", "ibyt"), ROUTER_DAY, "left"
        )
        .withColumn("file_name", summary_file_name())
        .join(_ledger_counts(warehouse), "file_name", "full")
        .fillna(0)
        .select(
            "file_name",
            "ledger_rows",
            "history_rows",
            (col("history_rows") - duplicate_count).alias("distinct_rows"),
            "removed_ibyt",
            status.alias("status"),
        )
    )
