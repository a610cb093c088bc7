"""Tests for batch and streaming ingestion of summary files."""

import os
from datetime import date
from pathlib import Path

import pytest

from flowloom.operators.pairs import summarize_pairs
from flowloom.plans.history import (
    load_deliveries,
    merge_into_pair_summary,
    refresh_pair_summary,
    deduplicate_history,
    update_pair_summary,
)
from flowloom.schemas import LEDGER
from flowloom.sources.summary_files import read_deliveries, watch_deliveries
from flowloom.sources.warehouse import Warehouse
from flowloom.streaming.loading import SummaryLoader
from tests.compare import collect_sorted_rows
from tests.rows import (
    DAY,
    HEADER,
    day,
    make_flow,
    create_history_df,
    make_summary_line,
    make_summary_filename,
    table,
)
from tests.stops import Stop, fail_on_call

LOAD_DATE = date(2024, 3, 4)
YEAR_SECONDS = 365 * 86400


def write_input_file(path: Path, *lines: str, arrival: int = 50 * YEAR_SECONDS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (HEADER, *lines)), newline="")
    os.utime(path, (arrival, arrival))
    return str(path)


def load(warehouse: Warehouse, *paths: str) -> list[tuple]:
    return collect_sorted_rows(
        load_deliveries(warehouse, read_deliveries(warehouse.spark, paths), LOAD_DATE)
    )


def make_load_log_entry(router: str, rows_loaded: int) -> tuple:
    return make_summary_filename(router), "2024-03-04", rows_loaded


def test_loads_valid_records_and_quarantines_invalid_input(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    # These malformed lines are synthetic.
    malformed_lines = {
        "bad_as_number": make_summary_line(das="1.10"),
        "bad_counter": make_summary_line(ibyt="1.2 M"),
        "bad_time": make_summary_line(te="2023-02-29 00:00:00"),
        "wrong_field_count": make_summary_line()[:50],
    }
    valid_line = (
        make_summary_line(
            ibyt="   7", in_if=5, sp="http", mpls10="0-0-0", al="  0.5", exid=3
        )
        + "\r"
    )
    write_input_file(
        tmp_path / "in" / make_summary_filename("r.1"),
        valid_line,
        "",
        HEADER,
        *malformed_lines.values(),
    )
    write_input_file(tmp_path / "in" / "notes.csv", valid_line)

    assert load(warehouse, str(tmp_path / "in")) == [make_load_log_entry("r.1", 1)]
    columns = ("router", "capture_day", "ibyt", "in_if", "sp", "mpls10", "al", "exid")
    assert collect_sorted_rows(warehouse.history.read(), *columns) == [
        ("r.1", DAY, 7, 5, None, "0-0-0", 0.5, 3)
    ]
    assert load(warehouse, str(tmp_path / "in")) == []
    assert collect_sorted_rows(warehouse.quarantine.read()) == [
        *(
            (make_summary_filename("r.1"), reason, line)
            for reason, line in malformed_lines.items()
        ),
        ("notes.csv", "bad_name", None),
    ]


def test_only_earliest_delivery_of_file_not_in_ledger_overwrites_history(
    spark, tmp_path
):
    history_df = create_history_df(
        spark, *(make_flow(router=name, ibyt=1) for name in ("done", "torn", "idle"))
    )
    ledger_df = table(spark, [(make_summary_filename("done"), "2024-02-06")], LEDGER)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), history_df, ledger_df)
    entries = load(
        warehouse,
        write_input_file(
            tmp_path / "a" / make_summary_filename("done"), make_summary_line(ibyt=10)
        ),
        write_input_file(
            tmp_path / "a" / make_summary_filename("torn"),
            make_summary_line(ibyt=1000),
            arrival=2,
        ),
        write_input_file(
            tmp_path / "b" / make_summary_filename("torn"),
            make_summary_line(ibyt=100),
            arrival=1,
        ),
        write_input_file(
            tmp_path / "c" / make_summary_filename("torn"),
            make_summary_line(ibyt=100),
            arrival=1,
        ),
        write_input_file(tmp_path / "a" / make_summary_filename("idle")),
    )
    assert entries == [make_load_log_entry("idle", 0), make_load_log_entry("torn", 1)]
    assert collect_sorted_rows(warehouse.pair_summary.read(), "ibyt", "obyt") == [
        (101, None)
    ]


def test_deduplicates_input_paths(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    path = write_input_file(
        tmp_path / "in" / make_summary_filename("r1"), make_summary_line()
    )
    assert load(warehouse, path, path, str(tmp_path / "in")) == [
        make_load_log_entry("r1", 1)
    ]


def test_retry_after_failed_ledger_append_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    path = write_input_file(
        tmp_path / make_summary_filename("r1"), make_summary_line(ibyt=7)
    )
    with fail_on_call(warehouse.ledger, "append"), pytest.raises(Stop):
        load(warehouse, path)
    assert warehouse.history.read().count() == 1
    assert load(warehouse, path) == [make_load_log_entry("r1", 1)]
    assert collect_sorted_rows(warehouse.pair_summary.read(), "ibyt") == [(7,)]


def test_stream_loads_each_filename_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def process_available_files() -> list[tuple]:
        stream_df = watch_deliveries(spark, str(input_dir))
        return collect_sorted_rows(SummaryLoader(warehouse).catch_up(stream_df), "ibyt")

    write_input_file(input_dir / make_summary_filename("r1"), make_summary_line(ibyt=1))
    write_input_file(
        input_dir / (make_summary_filename("r3") + ".tmp"), make_summary_line(ibyt=1000)
    )
    with fail_on_call(warehouse.pair_summary, "replace"), pytest.raises(
        Exception, match="Stop"
    ):
        process_available_files()
    write_input_file(
        input_dir / "again" / make_summary_filename("r1"), make_summary_line(ibyt=10)
    )
    write_input_file(
        input_dir / make_summary_filename("r2"),
        make_summary_line(ibyt=100),
        arrival=YEAR_SECONDS,
    )
    assert process_available_files() == [(101,)]
    assert warehouse.ledger.read().count() == 2


def test_batch_merge_into_pair_summary_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        create_history_df(spark, make_flow(sas=None), make_flow(sas=5)),
    )
    refresh_pair_summary(warehouse)
    batch_df = create_history_df(spark, make_flow(sas=None), make_flow(sas=6))
    first_merge_df = merge_into_pair_summary(warehouse, batch_df, "week-6")
    second_merge_df = merge_into_pair_summary(warehouse, batch_df, "week-6")
    assert collect_sorted_rows(first_merge_df, "sas", "action") == [
        (None, "updated"),
        (5, "kept"),
        (6, "inserted"),
    ]
    expected_totals = [(None, 200), (5, 100), (6, 100)]
    assert (
        collect_sorted_rows(second_merge_df.where("action = 'kept'"), "sas", "ibyt")
        == expected_totals
    )
    assert (
        collect_sorted_rows(warehouse.pair_summary.read(), "sas", "ibyt")
        == expected_totals
    )


def test_incremental_pair_summary_matches_full_aggregation(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        create_history_df(spark, make_flow(obyt=3), make_flow(sas=None)),
    )
    refresh_pair_summary(warehouse)

    def replace_day(offset: int, *rows: dict) -> None:
        dated_rows = [
            row | {"capture_day": day(offset)} for row in (make_flow(), *rows)
        ]
        warehouse.history.replace_groups(
            create_history_df(spark, dated_rows[0]),
            create_history_df(spark, *dated_rows[1:]),
        )

    def update_and_verify_summary() -> None:
        with fail_on_call(warehouse.pair_summary, "replace"):
            update_pair_summary(warehouse)
        expected_df = summarize_pairs(warehouse.history.read())
        assert collect_sorted_rows(
            warehouse.pair_summary.read()
        ) == collect_sorted_rows(expected_df)

    replace_day(
        1, make_flow(), make_flow(sas=5, ibyt=None, ipkt=None), make_flow(sas=6, obyt=0)
    )
    update_and_verify_summary()
    # Delete one pair's only non-null obyt and another pair entirely, then fail the summary update.
    replace_day(0, make_flow(ibyt=1))
    with fail_on_call(warehouse.pair_summary, "update"), pytest.raises(Stop):
        update_pair_summary(warehouse)
    replace_day(2, make_flow(sas=6, ibyt=-100))
    update_and_verify_summary()
    warehouse.pair_summary.tallies.compact()
    replace_day(1)
    update_and_verify_summary()
    version = warehouse.pair_summary.tallies.version
    update_pair_summary(warehouse)
    assert warehouse.pair_summary.tallies.version == version


def test_incremental_load_does_not_read_older_history(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load(
        warehouse,
        write_input_file(
            tmp_path / make_summary_filename("r1"), make_summary_line(ibyt=1)
        ),
    )
    (existing_file,) = (tmp_path / "warehouse/history/rows").rglob("*.parquet")
    existing_file.write_text("spoilt on purpose, so that reading it fails")
    load(
        warehouse,
        write_input_file(
            tmp_path / make_summary_filename("r1", day(1)), make_summary_line(ibyt=10)
        ),
    )
    assert collect_sorted_rows(warehouse.pair_summary.read(), "ibyt") == [(11,)]


def test_deduplication_rewrites_only_router_days_with_duplicates(spark, tmp_path):
    rows = [
        make_flow(),
        make_flow(),
        make_flow(nh=""),
        make_flow(router="sound"),
        make_flow(router="sound", td=1.0),
    ]
    warehouse = Warehouse(spark, str(tmp_path), create_history_df(spark, *rows))
    assert collect_sorted_rows(deduplicate_history(warehouse)) == [
        (make_summary_filename("r1"), 0, 3, 2, 100, "doubled"),
        (make_summary_filename("sound"), 0, 2, 2, 0, "unmarked"),
    ]
    assert collect_sorted_rows(warehouse.history.groups_changed_since(0)) == [
        ("r1", DAY)
    ]
    assert collect_sorted_rows(warehouse.history.read()) == collect_sorted_rows(
        create_history_df(spark, *rows[1:])
    )
