"""Test that table writes are atomic, idempotent and never delete files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from flowloom.schemas import LONG, TEXT, build_schema
from flowloom.sources.tables import AppendTable, GroupedTable, KeyedTable, Table
from tests.compare import collect_sorted_rows
from tests.rows import table

SCHEMA = build_schema(("name", TEXT), ("value", LONG))


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, values, SCHEMA)


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), SCHEMA)
    assert not table.exists()
    assert (table.read().schema, table.read().count()) == (SCHEMA, 0)


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    snapshot_df = table.replace(rows(("a", 1)))
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = GroupedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(rows(("a", 1)))
    failing_keys_df = spark.range(1).select(
        raise_error("lost").cast("string").alias("name")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_groups(failing_keys_df, rows(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_concurrent_write_conflict_fails_second_commit(
    spark, tmp_path, rows, monkeypatch
):
    slow_writer, fast_writer = (
        AppendTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args) -> None:
        fast_writer.append(rows(("quick", 1)))
        original_write(*args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="another job"
    ):
        patch.setattr(slow_writer, "_write", write_after_concurrent_commit)
        slow_writer.append(rows(("slow", 1)))
    slow_writer.append(rows(("slow", 2)))
    assert collect_sorted_rows(fast_writer.read()) == [("quick", 1), ("slow", 2)]


def test_skips_version_claimed_by_aborted_writer(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.folder.touch("claims/1")
    table.append(rows(("a", 1)))
    assert (table.version, collect_sorted_rows(table.read())) == (2, [("a", 1)])


def test_tagged_append_is_idempotent_after_compaction(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)), "batch-1")
    table.compact()
    assert collect_sorted_rows(table.append(rows(("a", 2)), "batch-1")) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="tag"):
        table.append(rows(), "../batch")


def test_upserts_match_null_keys(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(rows(("a", 1), (None, 1)))
    table.upsert(rows((None, 2), ("b", 2)))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 1), ("b", 2)]


def test_upserts_trigger_auto_compaction(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr("flowloom.sources.tables.MAX_PENDING_CHANGES", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    for value, name in enumerate("abab"):
        table.upsert(rows((name, value)))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3)]
    assert len(table.superseded()) == 3


def test_replace_groups_overwrites_initial_and_previously_written_rows(
    spark, tmp_path, rows
):
    initial_df = rows(("a", 1), ("a", 1), ("b", 1), ("c", 1), ("c", 1))
    table = GroupedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["name"],
        partition_by=["value"],
        initial=initial_df,
    )
    table.replace_groups(rows(("a",), ("b",)), rows(("a", 2), ("b", 2)))
    table.replace_groups(rows(("b",)), rows())
    table.replace_groups(rows(("a",)), rows(("a", 3), ("a", 4)))
    expected = [("a", 3), ("a", 4), ("c", 1), ("c", 1)]
    assert collect_sorted_rows(table.read()) == expected
    assert table.superseded() == []

    table.compact()
    assert (
        collect_sorted_rows(GroupedTable(spark, str(tmp_path), SCHEMA, ["name"]).read())
        == expected
    )
    assert len(table.superseded()) == 6
    assert all(Path(folder).is_dir() for folder in table.superseded())
