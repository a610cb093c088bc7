"""Jobs that build and correct the stored AS registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowloom.operators.registry import build_registry, registry_changes
from flowloom.session import materialize
from flowloom.sources.registry_files import (
    read_optional_registry_lines,
    read_registry_lines,
)
from flowloom.sources.warehouse import Warehouse


def store_registry(
    warehouse: Warehouse,
    public_lines: DataFrame,
    private_lines: DataFrame | None = None,
    keywords: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the registry table and its CSV export, and return the stored entries.

    If given, `keywords` replaces the warehouse's research keywords for this and all later jobs.
    """
    if keywords is not None:
        warehouse.set_keywords(keywords)
    return _replace_registry(
        warehouse, build_registry(public_lines, private_lines, warehouse.keywords())
    )


def store_registry_from_files(
    warehouse: Warehouse,
    public_path: str,
    private_path: str | None = None,
    keywords: Sequence[str] | None = None,
) -> DataFrame:
    """Read the registry CSV files and call `store_registry`. The private file may be missing."""
    public_lines = read_registry_lines(warehouse.spark, public_path)
    private_lines = read_optional_registry_lines(warehouse.spark, private_path)
    return store_registry(warehouse, public_lines, private_lines, keywords)


def upsert_corrections(warehouse: Warehouse, private_lines: DataFrame) -> DataFrame:
    """Upsert private entries into the stored registry and return the changes per AS number."""
    existing = warehouse.registry.read()
    corrections = materialize(
        build_registry(private_lines, keywords=warehouse.keywords())
    )
    unchanged = existing.join(corrections, "as_number", "left_anti")
    _replace_registry(warehouse, unchanged.unionByName(corrections))
    return registry_changes(existing, corrections)


def require_unique_as_numbers(entries: DataFrame) -> None:
    """Raise on a duplicate AS number, which would multiply that network's traffic in every join."""
    duplicate = entries.groupBy("as_number").count().where(col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"AS {duplicate.as_number} is in the registry more than once")


def _replace_registry(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Validate, export, then overwrite the table, so it only exists if both steps succeeded."""
    entries = materialize(entries)
    require_unique_as_numbers(entries)
    warehouse.registry_csv.replace(entries)
    return warehouse.registry.replace(entries)
