"""Tests for reading captures, validating them, and aggregating them into summary files."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from flowloom.days import DayRange
from flowloom.operators.summaries import SummaryOptions
from flowloom.plans.summarize import Summarizer
from flowloom.plans.validate import quarantine_invalid_flows
from flowloom.schemas import FLOWS
from flowloom.sources.captures import open_captures, read_captures, store_captures
from flowloom.sources.summary_files import SummaryCache
from tests.compare import collect_sorted_rows
from tests.rows import (
    DAY,
    HEADER,
    seconds_after_noon,
    day,
    make_flow,
    create_flows_df,
    make_summary_filename,
    write_parquet,
)

RECORDS = [
    make_flow(
        router="4.20",
        sas=3,
        ibyt=5,
        ts=seconds_after_noon(0.9),
        te=seconds_after_noon(2.9),
    ),
    make_flow(
        router="4.20",
        sas=3,
        ibyt=5,
        ts=seconds_after_noon(1),
        te=seconds_after_noon(1),
        slot="2355",
    ),
    make_flow(router="4.20", sas=None, ibyt=10),
    make_flow(router="4.20", sas=9, ibyt=11, pr="UDP"),
    make_flow(router="4.20", folder="ipv6", ibyt=1000),
    make_flow(router="4.20", capture_day=day(1), slot="0005"),
    make_flow(router="moved", ibyt=1000),
    make_flow(
        router="moved", folder="ipv4", capture_day=day(1), ts=seconds_after_noon(-86400)
    ),
]


@pytest.fixture(params=["archive", "plain table"])
def base(request, spark, tmp_path) -> str:
    if request.param == "plain table":
        return write_parquet(tmp_path / "flows.parquet", RECORDS)
    store_captures(create_flows_df(spark, *RECORDS), str(tmp_path / "archive"))
    return str(tmp_path / "archive")


@pytest.fixture
def summarize(spark, tmp_path):
    captures = open_captures(spark, write_parquet(tmp_path / "flows.parquet", RECORDS))
    cache = SummaryCache(spark, str(tmp_path / "out"))

    def run_summarizer(routers=None, days=None, **kwargs):
        return Summarizer(captures, cache, **kwargs).run(routers, days)

    return run_summarizer


def read_csv_rows(path: Path, *columns: str) -> list[tuple]:
    header, *lines = path.read_text().splitlines()
    assert header == HEADER and all(line.count(",") == 47 for line in lines)
    return [
        tuple(row[name] for name in columns) for row in csv.DictReader([header, *lines])
    ]


def test_ipv4_folder_on_any_day_overrides_router_root_folder(spark, base):
    assert (
        read_captures(spark, base, ["moved", "absent"], DayRange.day(DAY)).count() == 0
    )
    selected_df = read_captures(spark, base, ["4.20"], DayRange.day(DAY))
    assert collect_sorted_rows(selected_df) == collect_sorted_rows(
        create_flows_df(spark, *RECORDS[:4])
    )


def test_archive_read_prunes_partitions(spark, tmp_path):
    store_captures(create_flows_df(spark, *RECORDS), str(tmp_path))
    (input_file,) = read_captures(
        spark, str(tmp_path), ["4.20"], DayRange.day(DAY)
    ).inputFiles()
    assert "/router=4.20/folder=./capture_day=2024-02-05/" in input_file


def test_complete_capture_replaces_partial_capture_and_leaves_others_unchanged(
    spark, tmp_path
):
    full_capture = [make_flow(ibyt=size) for size in (1, 2, 2)]
    other_flow = make_flow(slot="0005")
    store_captures(create_flows_df(spark, full_capture[0], other_flow), str(tmp_path))
    entries_df = store_captures(
        create_flows_df(spark, *full_capture, other_flow), str(tmp_path)
    )
    assert collect_sorted_rows(entries_df, "slot", "records") == [("0000", 3)]
    assert collect_sorted_rows(
        read_captures(spark, str(tmp_path))
    ) == collect_sorted_rows(create_flows_df(spark, *full_capture, other_flow))


def test_corrupt_summary_fails_job_only_when_selected(summarize, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / make_summary_filename("moved", day(1))).write_text(
        f"{HEADER}\ntorn,line\n"
    )
    run = summarize(routers=["4.20"], options=SummaryOptions(require_first_slot=False))
    assert len(run.rows().collect()) == 4
    with pytest.raises(Exception, match="damaged line in aggregated_netflow.moved"):
        summarize().rows().collect()


def test_summary_file_has_header_and_rows_in_rank_order(summarize, tmp_path):
    summarize()
    filenames = {path.name for path in (tmp_path / "out").glob("[!.]*")}
    assert filenames == {
        make_summary_filename("4.20"),
        make_summary_filename("moved", day(1)),
    }
    assert read_csv_rows(
        tmp_path / "out" / make_summary_filename("4.20"), "sas", "ibyt", "obyt", "te"
    ) == [
        ("9", "11", "0", "2024-02-05 12:00:00"),
        ("3", "10", "0", "2024-02-05 12:00:02"),
        ("", "10", "0", "2024-02-05 12:00:00"),
    ]


def test_skipped_router_days_are_reported(summarize, caplog):
    run = summarize(routers=["4.20", "absent"], days=DayRange(DAY, day(1)))
    assert collect_sorted_rows(run.report, "router", "capture_day", "status") == [
        ("4.20", DAY, "written"),
        ("4.20", day(1), "no_first_slot"),
        ("absent", DAY, "missing"),
        ("absent", day(1), "missing"),
    ]
    assert "4.20: skipped as no_first_slot on 1 day(s) from 2024-02-06" in caplog.text


def test_existing_files_are_not_overwritten_unless_forced(summarize, tmp_path):
    path = tmp_path / "out" / make_summary_filename("4.20")
    summarize(options=SummaryOptions(limit=1))
    written_at = path.stat().st_mtime_ns
    assert ("4.20", "already_written") in collect_sorted_rows(
        summarize().report, "router", "status"
    )
    assert (path.stat().st_mtime_ns, read_csv_rows(path, "sas")) == (
        written_at,
        [("9",)],
    )
    summarize(options=SummaryOptions(limit=None), force=True)
    assert len(read_csv_rows(path)) == 3


def test_failed_run_commits_no_files(summarize, tmp_path):
    failing_predicate = when(col("sas") == 9, raise_error("lost")).otherwise(True)
    with pytest.raises(Exception, match="lost"):
        summarize(options=SummaryOptions(predicate=failing_predicate))
    assert list((tmp_path / "out").glob("*.csv")) == []


def test_writes_header_only_file_when_filter_matches_no_rows(summarize, tmp_path):
    summarize(options=SummaryOptions(predicate="pr = 'UDP'", require_first_slot=False))
    assert read_csv_rows(tmp_path / "out" / make_summary_filename("4.20"), "sas") == [
        ("9",)
    ]
    assert read_csv_rows(tmp_path / "out" / make_summary_filename("4.20", day(1))) == []


def test_invalid_records_are_quarantined_unchanged(spark, tmp_path):
    valid_flow = make_flow(ts=seconds_after_noon(-7 * 86400))
    invalid_flows = [
        make_flow(te=seconds_after_noon(-1), sas=0),
        make_flow(ts=seconds_after_noon(86400)),
        make_flow(ipkt=0),
        make_flow(das=None),
    ]
    counts_df = quarantine_invalid_flows(
        create_flows_df(spark, valid_flow, *invalid_flows), str(tmp_path / "checked")
    )
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/checked/table={name}")
        for name in ("clean", "quarantine")
    )
    assert collect_sorted_rows(clean_df, *FLOWS.names) == collect_sorted_rows(
        create_flows_df(spark, valid_flow)
    )
    assert collect_sorted_rows(quarantine_df, *FLOWS.names) == collect_sorted_rows(
        create_flows_df(spark, *invalid_flows)
    )
    verdicts = ["bad_clock", "bad_counter", "end_before_start", "no_as", "ok"]
    assert collect_sorted_rows(counts_df, "verdict", "records") == [
        (verdict, 1) for verdict in verdicts
    ]
