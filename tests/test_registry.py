"""Tests for registry CSV loading, correction upserts and audits. All names are fictional."""

import csv
from pathlib import Path

import pytest

from flowloom.operators.registry import build_registry
from flowloom.plans.registry import (
    upsert_corrections,
    require_unique_as_numbers,
    store_registry,
    store_registry_from_files,
)
from flowloom.reports.registry_audit import check_pins
from flowloom.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.rows import create_history_df, create_registry_df, registry_of

PUBLIC_REGISTRY_CSV = """remarks,country_code,as_name,research_flag,as_number
,DE,Old Name,N,1
"a, b",NA,"EX-AS ACME ""Deep"" Telescope, Ltd \\",N,1
,AU,MU-AP - Marrowick University,N,4200000000
,,,Y,  3
,US,Public Name,N,4
"""
PRIVATE_REGISTRY_CSV = (
    "as_number,as_name,country_code,research_flag\r\n4,BIGLAB-AS Bigdata Org,,N\r\n"
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def write_text_file(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, newline="")
    return str(path)


def read_exported_rows(warehouse: Warehouse) -> list[tuple]:
    rows = []
    for path in Path(warehouse.registry_csv.current_folder).glob("*.csv"):
        with path.open(newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["as_number", "as_name", "country_code", "research_flag"]
        rows += map(tuple, records)
    return sorted(rows)


def test_later_and_private_records_override_all_fields(warehouse, tmp_path):
    public_path = write_text_file(tmp_path / "a.csv", PUBLIC_REGISTRY_CSV)
    private_path = write_text_file(tmp_path / "b.csv", PRIVATE_REGISTRY_CSV)
    assert collect_sorted_rows(
        store_registry_from_files(warehouse, public_path, private_path)
    ) == [
        (1, 'ACME "Deep" Telescope, Ltd \\', "NA", "Y", 'na."Deep" Telescope, Ltd \\'),
        (3, "nan", None, "N", "__.nan"),
        (4, "Bigdata Org", None, "Y", "__.Bigdata Org"),
        (4200000000, "Marrowick University", "AU", "Y", "au.Marrowick University"),
    ]
    assert read_exported_rows(warehouse)[0] == (
        "1",
        'ACME "Deep" Telescope, Ltd \\',
        "NA",
        "Y",
    )


def test_missing_private_file_is_ignored(warehouse, tmp_path):
    public_path = write_text_file(tmp_path / "a.csv", PUBLIC_REGISTRY_CSV)
    entries_df = store_registry_from_files(
        warehouse, public_path, str(tmp_path / "absent.csv")
    )
    assert (4, "Public Name") in collect_sorted_rows(entries_df, "as_number", "as_name")


def test_files_in_directory_are_ordered_by_name_not_size(warehouse, tmp_path):
    header = "as_number,as_name,country_code,research_flag\n"
    for name, lines in {
        "1": "1,First,,\n",
        "2": "1,Middle,,\n" * 50 + "1,Last,,\n",
    }.items():
        write_text_file(tmp_path / "parts" / f"{name}.csv", header + lines)
    entries_df = store_registry_from_files(warehouse, str(tmp_path / "parts"))
    assert collect_sorted_rows(entries_df, "as_name") == [("Last",)]


def test_missing_as_number_raises_and_leaves_registry_unchanged(warehouse, tmp_path):
    original_rows = collect_sorted_rows(
        store_registry_from_files(
            warehouse, write_text_file(tmp_path / "a.csv", PUBLIC_REGISTRY_CSV)
        )
    )
    with pytest.raises(Exception, match="has no AS number"):
        store_registry_from_files(
            warehouse,
            write_text_file(tmp_path / "b.csv", PUBLIC_REGISTRY_CSV + ",US,X,N,\n"),
        )
    assert collect_sorted_rows(warehouse.registry.read()) == original_rows


def test_overwrite_with_smaller_registry_leaves_no_stale_rows(
    spark, warehouse, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "4"})
    store_registry(
        warehouse, create_registry_df(spark, *((n, "Old", "US") for n in range(10)))
    )
    assert len(read_exported_rows(warehouse)) == 10
    store_registry(warehouse, create_registry_df(spark, (77, "New", "NZ")))
    assert read_exported_rows(warehouse) == [("77", "New", "NZ", "N")]
    assert collect_sorted_rows(warehouse.registry_csv.read()) == [
        (77, "New", "NZ", "N")
    ]
    assert warehouse.registry.read().count() == 1


def test_upserted_corrections_match_full_rebuild(spark, warehouse):
    public_df = create_registry_df(
        spark, (1, "A", None), (2, "B", "US"), (3, "C", "US")
    )
    private_df = create_registry_df(
        spark, (1, "EX-AS A", ""), (2, "B", "us"), (9, "Lab", "NZ")
    )
    store_registry(warehouse, public_df)
    actions = collect_sorted_rows(
        upsert_corrections(warehouse, private_df), "as_number", "action"
    )
    assert actions == [(1, "unchanged"), (2, "updated"), (9, "inserted")]
    assert collect_sorted_rows(warehouse.registry.read()) == collect_sorted_rows(
        build_registry(public_df, private_df)
    )


def test_rejects_duplicate_as_numbers(spark):
    with pytest.raises(ValueError, match="AS 5 "):
        require_unique_as_numbers(
            create_registry_df(spark, (5, "A", "US"), (5, "B", "US"))
        )


def test_edit_distance_counts_unicode_code_points(spark):
    registry = registry_of(
        spark, (1, "Zoë 🛰🛰🛰", "NZ"), (2, "abce", "AU"), (3, "abcd", "AU")
    )
    result_df = check_pins(
        ["nz.Zoë ---", "nz.Zoe ---", "au.abc"], registry, create_history_df(spark)
    )
    assert collect_sorted_rows(result_df, "label", "nearest_label", "edits") == [
        ("au.abc", "au.abcd", 1),
        ("nz.Zoe ---", None, None),
        ("nz.Zoë ---", "nz.Zoë 🛰🛰🛰", 3),
    ]
