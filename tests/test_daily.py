"""Tests for the capture-to-matrix jobs: run order, idempotency and failure recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from flowloom.days import DayRange
from flowloom.operators.matrix import MatrixOptions
from flowloom.operators.summaries import SummaryOptions
from flowloom.plans.daily import CaptureJobs
from flowloom.plans.discard import discard_days
from flowloom.plans.history import stored_state
from flowloom.plans.registry import store_registry
from flowloom.schemas import LEDGER
from flowloom.sources.captures import store_captures
from flowloom.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.rows import (
    DAY,
    day,
    make_flow,
    create_flows_df,
    create_history_df,
    create_registry_df,
    make_summary_filename,
    table,
    write_parquet,
)
from tests.stops import Stop, fail_on_call

CAPTURES = [
    make_flow(router="a", sas=1, das=2, ibyt=10),
    make_flow(router="a", sas=2, das=1, ibyt=1),
    make_flow(router="b", sas=1, das=2, ibyt=10),
    make_flow(router="a", capture_day=day(1), sas=2, das=2, ibyt=5),
    make_flow(router="b", capture_day=day(1), slot="0005", ibyt=1000),
]
ROUTERS = ["a", "b"]
EXPECTED_MATRIX = [[0, 2000, 0], [100, 500, 0], [0, 0, 0]]
EXPECTED_STATE = [("a", DAY, 2, 11, 1), ("a", day(1), 1, 5, 1), ("b", DAY, 1, 10, 1)]


@pytest.fixture
def jobs(spark, tmp_path) -> CaptureJobs:
    return CaptureJobs(
        Warehouse(spark, str(tmp_path / "warehouse")),
        write_parquet(tmp_path / "flows.parquet", CAPTURES),
        create_registry_df(spark, (1, "Alpha", "AU"), (2, "Beta", "NZ")),
        matrix_options=MatrixOptions(min_bytes=0),
    )


def read_matrix_and_state(jobs: CaptureJobs) -> tuple[list, list]:
    matrix = json.loads(Path(jobs.warehouse.site, "matrix.json").read_text())
    return matrix, collect_sorted_rows(stored_state(jobs.warehouse))


@pytest.mark.parametrize("routers", [[], "a"])
def test_run_day_requires_non_empty_router_list(jobs, routers):
    with pytest.raises(ValueError, match="router"):
        jobs.run_day(DAY, routers)
    assert not Path(jobs.warehouse.root).exists()


def test_daily_runs_are_order_independent_and_later_backfill_is_noop(spark, jobs):
    jobs.run_day(day(1), ROUTERS)
    jobs.run_day(DAY, ["b", "a", "b"])
    assert read_matrix_and_state(jobs) == (EXPECTED_MATRIX, EXPECTED_STATE)

    empty_registry_jobs = replace(jobs, public=create_registry_df(spark))
    report_df = empty_registry_jobs.backfill_month(2024, 2, ROUTERS).report
    status_counts = dict(report_df.groupBy("status").count().collect())
    assert status_counts == {"already_loaded": 3, "no_first_slot": 1, "missing": 54}
    assert read_matrix_and_state(jobs) == (EXPECTED_MATRIX, EXPECTED_STATE)


@pytest.mark.parametrize(
    ("table", "step"),
    [("history", "replace_groups"), ("ledger", "append"), ("pair_summary", "replace")],
)
def test_failed_backfill_resumes_from_stored_state(spark, jobs, table, step):
    with fail_on_call(getattr(jobs.warehouse, table), step), pytest.raises(Stop):
        jobs.backfill_month(2024, 2, ROUTERS)
    restarted_jobs = replace(jobs, warehouse=Warehouse(spark, jobs.warehouse.root))
    restarted_jobs.backfill_month(2024, 2, ROUTERS)
    assert read_matrix_and_state(restarted_jobs) == (EXPECTED_MATRIX, EXPECTED_STATE)


def test_reprocessing_days_corrects_data_without_duplicate_ledger_entries(jobs):
    replace(jobs, summary_options=SummaryOptions(limit=1)).load_days(
        DayRange(DAY, day(1)), ["a"]
    )
    assert collect_sorted_rows(jobs.redo_days(DayRange.day(DAY))) == [
        ("a", DAY, "replaced", 1, 10, 2, 11),
        ("a", day(1), "kept", 1, 5, 1, 5),
        ("b", DAY, "added", 0, 0, 1, 10),
    ]
    jobs.redo_days(DayRange.day(DAY))
    jobs.publish()
    assert read_matrix_and_state(jobs) == (EXPECTED_MATRIX, EXPECTED_STATE)


def test_rebuild_is_independent_of_previous_runs(spark, jobs, tmp_path):
    jobs = replace(
        jobs,
        warehouse=Warehouse(
            spark, jobs.warehouse.root, create_history_df(spark, make_flow())
        ),
    )
    misconfigured_jobs = replace(
        jobs,
        public=create_registry_df(spark, (1, "Wrong", "US")),
        summary_options=SummaryOptions(limit=1, require_first_slot=False),
    )
    misconfigured_jobs.backfill_month(2024, 2, ROUTERS)
    jobs.rebuild()
    assert read_matrix_and_state(jobs) == (EXPECTED_MATRIX, EXPECTED_STATE)
    jobs.run_day(day(1), ROUTERS)
    assert read_matrix_and_state(jobs) == (EXPECTED_MATRIX, EXPECTED_STATE)

    late_flow = make_flow(router="b", capture_day=day(1), ibyt=7)
    replace(
        jobs, base=write_parquet(tmp_path / "later", [*CAPTURES, late_flow])
    ).run_day(day(1), ROUTERS)
    assert read_matrix_and_state(jobs)[1] == [
        *EXPECTED_STATE,
        ("b", day(1), 1, 1007, 1),
    ]


def test_rebuild_without_captures_clears_existing_history(spark, jobs, tmp_path):
    warehouse = Warehouse(
        spark, jobs.warehouse.root, create_history_df(spark, make_flow())
    )
    empty_captures_path = write_parquet(tmp_path / "nothing.parquet", [])
    jobs = replace(jobs, warehouse=warehouse, base=empty_captures_path)
    jobs.rebuild()
    assert read_matrix_and_state(jobs) == ([[0]], [])


def test_archive_source_matches_table_source_and_rebuild_preserves_custom_keywords(
    spark, jobs, tmp_path
):
    jobs = replace(jobs, base=str(tmp_path / "archive"))
    store_captures(create_flows_df(spark, *CAPTURES), jobs.base)
    store_registry(jobs.warehouse, jobs.public, keywords=["ALPH", "研究所"])
    jobs.backfill_month(2024, 2, ROUTERS)
    assert read_matrix_and_state(jobs) == (EXPECTED_MATRIX, EXPECTED_STATE)
    replace(jobs, warehouse=Warehouse(spark, jobs.warehouse.root)).rebuild()
    assert collect_sorted_rows(
        jobs.warehouse.registry.read(), "as_number", "research_flag"
    ) == [
        (1, "Y"),
        (2, "N"),
    ]


@pytest.mark.parametrize("skip_recorded, files", [(False, ["a", "b"]), (True, ["b"])])
def test_file_in_ledger_is_written_unless_skipped_but_never_loaded(
    spark, jobs, skip_recorded, files
):
    ledger_df = table(spark, [(make_summary_filename("a"), "2024-02-06")], LEDGER)
    warehouse = Warehouse(spark, jobs.warehouse.root, ledger=ledger_df)
    replace(jobs, warehouse=warehouse).load_days(
        DayRange.day(DAY), ROUTERS, skip_recorded
    )
    assert collect_sorted_rows(warehouse.summaries.names()) == [
        (make_summary_filename(router),) for router in files
    ]
    assert collect_sorted_rows(stored_state(warehouse)) == EXPECTED_STATE[2:]


def test_next_run_reloads_discarded_days_after_failed_discard_is_retried(jobs):
    replace(jobs, summary_options=SummaryOptions(limit=1)).load_days(
        DayRange(DAY, day(1)), ROUTERS
    )
    with fail_on_call(jobs.warehouse.ledger, "replace"), pytest.raises(Stop):
        discard_days(jobs.warehouse, DayRange.day(DAY), ["a"])
    assert collect_sorted_rows(
        discard_days(jobs.warehouse, DayRange.day(DAY), ["a"])
    ) == [
        (make_summary_filename("a"), True, 0, 0, False, 0, 0),
        (make_summary_filename("a", day(1)), False, 0, 0, True, 1, 1),
        (make_summary_filename("b"), False, 0, 0, True, 1, 1),
    ]
    assert collect_sorted_rows(jobs.warehouse.pair_summary.read(), "sas", "ibyt") == [
        (1, 10),
        (2, 5),
    ]
    jobs.run_day(DAY, ROUTERS)
    assert read_matrix_and_state(jobs) == (EXPECTED_MATRIX, EXPECTED_STATE)
