"""Tests for every report, using a small synthetic dataset and hand-computed results."""

from datetime import date, datetime

import pytest

from flowloom.catalog import QUERIES
from flowloom.days import DayRange
from flowloom.operators.matrix import MatrixOptions
from flowloom.reports import accounting, registry_audit
from flowloom.reports.routers import interface_rates
from flowloom.schemas import LEDGER
from flowloom.settings import CATCH_ALL, GB, TB
from tests.awkward import write_dataset
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import (
    DAY,
    HEADER,
    seconds_after_noon,
    day,
    make_flow,
    create_flows_df,
    create_history_df,
    registry_of,
    make_summary_line,
    make_summary_filename,
    table,
)

# This sampled byte count scales to exactly 100 GB, the noise threshold.
EDGE_BYTES = 10**9
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
UNI, LAB, SHOP = "au.Uni", "nz.Lab", "us.Shop"

AS_OWNERS = [
    (1, "U-AS Uni", "AU"),
    (2, "Lab", "NZ"),
    (3, "Shop", "US"),
    (4, "Shop", "DE"),
]
HISTORY = [
    make_flow(capture_day=DECEMBER, sas=1, das=2, ibyt=2 * EDGE_BYTES, ipkt=98),
    make_flow(capture_day=JANUARY, sas=1, das=2, ibyt=EDGE_BYTES, ipkt=1),
    make_flow(capture_day=JANUARY, sas=2, das=1, ibyt=EDGE_BYTES - 1, ipkt=0),
    make_flow(capture_day=JANUARY, sas=1, das=3, ibyt=EDGE_BYTES, ipkt=9900),
    make_flow(capture_day=JANUARY, sas=2, das=9, ibyt=5),
]
FLOWS = [
    # A duplicated record, also observed by a second router exactly two seconds later.
    *[
        make_flow(
            ibyt=EDGE_BYTES // 2,
            ts=seconds_after_noon(0),
            te=seconds_after_noon(600),
            tr=seconds_after_noon(601.5),
            in_if=1,
        )
    ]
    * 2,
    make_flow(router="r2", slot="0005", ibyt=6, ts=seconds_after_noon(2), in_if=1),
    make_flow(
        capture_day=day(7),
        sas=1,
        das=9,
        da="192.0.2.9",
        ibyt=2 * EDGE_BYTES,
        ts=seconds_after_noon(900),
        in_if=1,
    ),
]
ARRIVAL_TIME = datetime(2024, 3, 1)
TABLES = {
    "as_public": [(line_no, *owner) for line_no, owner in enumerate(AS_OWNERS)],
    "pinned_institutions": [(1, LAB), (2, "au.Umi")],
    "flow_history": HISTORY,
    "flows": FLOWS,
    "loaded_files": [
        (make_summary_filename("r1"), "2024-02-06"),
        (make_summary_filename("r1", DECEMBER), "2023-12-02"),
    ],
    "summary_lines": [
        (make_summary_filename("r1"), ARRIVAL_TIME, line_no, text)
        for line_no, text in enumerate([HEADER, make_summary_line(), "", "torn"])
    ],
}
CONNECTION = (50000, 443, "TCP")
NAMED_PAIRS = [
    (1, 2, "AU", "Uni", "NZ", "Lab", 3 * EDGE_BYTES),
    (1, 3, "AU", "Uni", "US", "Shop", EDGE_BYTES),
    (2, 1, "NZ", "Lab", "AU", "Uni", EDGE_BYTES - 1),
]
BELOW_THRESHOLD_BYTES = 100 * GB - 100

# Maps each report name to its expected rows, or to a (filter condition, expected rows) tuple.
EXPECTED_RESULTS = {
    "top_source_orgs": [
        (1, "Uni", "AU", 1, 4 * EDGE_BYTES),
        (2, "Lab", "NZ", 1, EDGE_BYTES + 4),
    ],
    "select_institutions": [
        (0, LAB, "pinned"),
        (1, "au.Umi", "pinned"),
        (2, UNI, "ranked"),
        (3, CATCH_ALL, "other"),
    ],
    "home_first_nodes": [
        (0, LAB, "aa:nz", 2),
        (1, "au.Umi", "aa:au", 0),
        (2, UNI, "aa:au", 1),
        (3, CATCH_ALL, "bb:zz", 3),
    ],
    "matrix_without_operator": (
        "bytes > 0",
        [(2, 0, UNI, LAB, 300 * GB), (2, 3, UNI, CATCH_ALL, 100 * GB)],
    ),
    "custom_range_matrix": (
        "bytes > 0",
        [(1, 2, UNI, LAB, 300 * GB), (1, 3, UNI, CATCH_ALL, 100 * GB)],
    ),
    "monthly_matrices": [
        (DECEMBER, 2, 0, UNI, LAB, 200 * GB),
        (JANUARY, 2, 0, UNI, LAB, 100 * GB),
        (JANUARY, 2, 3, UNI, CATCH_ALL, 100 * GB),
    ],
    "chord_links": [
        (
            UNI,
            CATCH_ALL,
            100 * GB,
            0,
            1,
            "Uni → All Other: 0.1TB\nAll Other → Uni: 0.0TB",
        ),
        (UNI, LAB, 300 * GB, 0, 2, "Uni → Lab: 0.3TB\nLab → Uni: 0.0TB"),
    ],
    "node_outbound_totals": (
        "bytes > 0",
        [(2, UNI, "au", "Uni", 400 * GB, "au.Uni: 0.4TB of source traffic")],
    ),
    "focus_institution": [(UNI, 0, 300 * GB, "0.0GB", "300.0GB")],
    "rank_partners": [
        (UNI, LAB, 300 * GB, 1, 0.75),
        (UNI, CATCH_ALL, 100 * GB, 2, 0.25),
    ],
    "one_way_links": [
        (UNI, LAB, 300 * GB, BELOW_THRESHOLD_BYTES),
        (UNI, CATCH_ALL, 100 * GB, 0),
    ],
    "pair_traffic_report": [(*pair, rank) for rank, pair in enumerate(NAMED_PAIRS, 1)],
    "research_pair_report": NAMED_PAIRS[::2],
    "home_country_pair_report": NAMED_PAIRS[1:2],
    "pair_total_lookup": [(2, 9, 5), (9, 2, 0)],
    "region_traffic": [
        ("australia", "nz_canada", 300 * GB, 1),
        ("australia", "usa", 100 * GB, 1),
        ("nz_canada", "australia", BELOW_THRESHOLD_BYTES, 1),
    ],
    "country_traffic_rollup": (
        "depth = 0 OR month_start = '2024-01-01' AND src_country = 'au'",
        [
            (
                0,
                None,
                None,
                None,
                400 * GB + BELOW_THRESHOLD_BYTES,
                300 * GB + BELOW_THRESHOLD_BYTES,
                2,
            ),
            (2, JANUARY, "au", None, 200 * GB, 100 * GB, 1),
            (3, JANUARY, "au", "nz", 100 * GB, 100 * GB, 1),
            (3, JANUARY, "au", "us", 100 * GB, 0, 1),
        ],
    ),
    "sampling_error_bounds": [
        (UNI, LAB, 99, 300 * GB, 0.196, 241.2 * GB, 358.8 * GB),
        (UNI, SHOP, 9900, 100 * GB, 0.0196, 98.04 * GB, 101.96 * GB),
        (LAB, UNI, 0, BELOW_THRESHOLD_BYTES, None, None, None),
    ],
    "threshold_sweep": [
        (GB, 3, 400 * GB + BELOW_THRESHOLD_BYTES, 3),
        (10 * GB, 3, 400 * GB + BELOW_THRESHOLD_BYTES, 3),
        (100 * GB, 2, 400 * GB, 3),
        (TB, 0, 0, 0),
        (10 * TB, 0, 0, 0),
    ],
    "all_other_breakdown": [(SHOP, 0, 100 * GB, 1, 100 * GB)],
    "institution_balance": [
        (UNI, 400 * GB, BELOW_THRESHOLD_BYTES, 0, 2, [LAB, SHOP]),
        (LAB, BELOW_THRESHOLD_BYTES, 300 * GB, 0, 1, [UNI]),
        (SHOP, 0, 100 * GB, 0, 1, [UNI]),
    ],
    "research_share_daily": [
        (DAY, "both", 3, 100 * GB + 600, 1.0),
        (day(7), "unknown", 1, 200 * GB, 1.0),
    ],
    "weekly_institution_trend": [
        (UNI, DAY, 100 * GB + 600, None, 100 * GB + 600),
        (UNI, day(7), 200 * GB, 100 * GB - 600, 300 * GB + 600),
    ],
    "traffic_spikes": [(UNI, day(7), 200 * GB, 100 * GB + 600)],
    "partner_churn": [
        *((label, DECEMBER, 1, 0, 0) for label in (UNI, LAB)),
        *((label, JANUARY, 0, 1, 0) for label in (UNI, LAB)),
    ],
    "research_service_mix": [(UNI, 1, "TCP", 443, 100 * GB + 600, 1.0)],
    "pending_router_days": [
        ("r1", day(7), make_summary_filename("r1", day(7)), 1, True),
        ("r2", DAY, make_summary_filename("r2"), 1, False),
    ],
    "summary_delivery_report": [
        (make_summary_filename("r1"), ARRIVAL_TIME, "already_loaded", 1, 2, 1)
    ],
    "capture_coverage": (
        "capture_day IN ('2024-02-05', '2024-02-29')",
        [
            ("r1", DAY, 2, 1, True, True),
            ("r2", DAY, 1, 1, True, False),
            *((router, day(24), 0, 0, False, False) for router in ("r1", "r2")),
        ],
    ),
    "late_flow_report": [
        ("r1", 0, 2, 100 * GB, 2 / 3, 1.5),
        ("r1", 7, 1, 200 * GB, 1 / 3, None),
        ("r2", 0, 1, 600, 1.0, None),
    ],
    "interface_peak_rates": [
        ("r1", 1, 2, 8e9 / 8352, 0.0, 16e9 / 3),
        ("r2", 1, 1, 16 / 8352, 0.0, 16.0),
    ],
    "five_minute_traffic": [
        ("r1", seconds_after_noon(0), 50.0 * GB),
        ("r1", seconds_after_noon(300), 50.0 * GB),
        ("r1", seconds_after_noon(900), 200.0 * GB),
        ("r2", seconds_after_noon(0), 600.0),
    ],
    "bulk_transfers": [
        (
            "r1",
            "192.0.2.1",
            "192.0.2.2",
            *CONNECTION,
            seconds_after_noon(0),
            seconds_after_noon(600),
            2,
            1,
            2,
            100 * GB,
        ),
        (
            "r1",
            "192.0.2.1",
            "192.0.2.9",
            *CONNECTION,
            seconds_after_noon(900),
            seconds_after_noon(900),
            1,
            1,
            9,
            200 * GB,
        ),
    ],
    "matrix_byte_accounting": (
        "records > 0",
        [
            ("named", 2, 100 * GB),
            ("no_first_slot", 1, 600),
            ("unregistered", 1, 200 * GB),
        ],
    ),
    "daily_cut_loss": [
        ("r1", DAY, 1, EDGE_BYTES, 0, None, 0.0),
        ("r1", day(7), 1, 2 * EDGE_BYTES, 0, None, 0.0),
    ],
    "history_drift": [("r1", DAY, "not_stored", 0, 0, 1, EDGE_BYTES, 1)],
    "trace_matrix_cells": [
        (
            UNI,
            LAB,
            "r1",
            DECEMBER,
            make_summary_filename("r1", DECEMBER),
            "2023-12-02",
            1,
            200 * GB,
            False,
        ),
        (
            UNI,
            LAB,
            "r1",
            JANUARY,
            make_summary_filename("r1", JANUARY),
            None,
            1,
            100 * GB,
            False,
        ),
        (
            UNI,
            CATCH_ALL,
            "r1",
            JANUARY,
            make_summary_filename("r1", JANUARY),
            None,
            1,
            100 * GB,
            True,
        ),
    ],
    "cross_router_dedup": [
        (1, 2, 3, EDGE_BYTES + 6, 1, EDGE_BYTES // 2),
        (1, 9, 1, 2 * EDGE_BYTES, 1, 2 * EDGE_BYTES),
    ],
    "unregistered_as_traffic": [(9, 0, 200 * GB, 1, day(7), day(7))],
    "unknown_as_owners": [],
    "label_collisions": [("split", "Shop", ["de.Shop", SHOP], 2)],
    "keyword_impact": (
        "matched > 0",
        [("lab", 1, 0, 1, 100 * GB + 400), ("uni", 1, 0, 1, 400 * GB)],
    ),
    "pinned_institution_check": [
        (LAB, 1, 100 * GB + 400, None, None),
        ("au.Umi", 0, 0, UNI, 1),
    ],
}
QUERY_ARGUMENTS = {
    "focus_institution": {"label": LAB},
    "home_country_pair_report": {"home": ["US"]},
    "pair_total_lookup": {"requests": [(2, 9), (9, 2)]},
}
REPORT_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith("reports.queries")
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_returns_expected_rows(spark, worked_dir, name):
    expectation = EXPECTED_RESULTS[name]
    condition, expected_rows = (
        expectation if isinstance(expectation, tuple) else ("true", expectation)
    )
    result_df = QUERIES[name](spark, worked_dir, **QUERY_ARGUMENTS.get(name, {}))
    assert_same_rows(collect_sorted_rows(result_df.where(condition)), expected_rows)


def test_institution_balance_handles_duplicates_nulls_ties_and_internal_traffic(
    spark, tmp_path
):
    owners = [*AS_OWNERS, (5, "Uni", "AU"), (6, None, None), (7, "Alone", "JP")]
    traffic = [
        (1, 2, 1),
        (5, 2, 2),
        (5, 2, 2),
        (2, 1, 4),
        (3, 5, 9),
        (6, 1, None),
        (4, 9, 8),
    ]
    traffic += [
        (1, 5, 10),
        (5, 1, 20),
        (1, 1, 40),
        (7, 7, 3),
        (None, 1, 8),
        (4, None, 8),
    ]
    tables = {
        "as_public": [(line_no, *owner) for line_no, owner in enumerate(owners)],
        "flow_history": [
            make_flow(sas=sas, das=das, ibyt=ibyt) for sas, das, ibyt in traffic
        ],
    }
    assert collect_sorted_rows(
        QUERIES["institution_balance"](spark, write_dataset(tmp_path, tables))
    ) == [
        ("__.nan", 0, 0, 0, 1, [UNI]),
        (UNI, 500, 1300, 7000, 3, [LAB, SHOP, "__.nan"]),
        ("jp.Alone", 0, 0, 300, 0, []),
        (LAB, 400, 500, 0, 1, [UNI]),
        (SHOP, 900, 0, 0, 1, [UNI]),
    ]


@pytest.mark.parametrize("is_registry_large", [False, True])
def test_cell_lineage_handles_duplicates_nulls_and_filters(
    spark, request, is_registry_large
):
    if is_registry_large:
        request.getfixturevalue("without_broadcasts")
    registry = registry_of(spark, *AS_OWNERS, (5, "All Other", "ZZ"), (6, None, None))
    traffic = [
        (1, 2, EDGE_BYTES),
        (1, 2, EDGE_BYTES),
        (1, 3, EDGE_BYTES),
        (1, 5, 1),
        (1, 6, None),
        (2, 1, 1),
    ]
    traffic += [(1, 9, EDGE_BYTES), (1, None, EDGE_BYTES), (None, 2, EDGE_BYTES)]
    rows = [make_flow(sas=sas, das=das, ibyt=ibyt) for sas, das, ibyt in traffic]
    rows.append(make_flow(router=None, ibyt=None))
    ledger_df = table(
        spark, [(make_summary_filename("r1"), load_date) for load_date in "bab"], LEDGER
    )

    def collect_lineage(rows: list[dict], **filters) -> list[tuple]:
        options = MatrixOptions([LAB, LAB], ranked_senders=1, **filters)
        lineage_df = accounting.cell_lineage(
            create_history_df(spark, *rows), ledger_df, registry, options
        )
        return collect_sorted_rows(lineage_df.drop("capture_day", "file_name"))

    expected_lab_rows = [
        (UNI, LAB, None, None, 1, 0, False),
        (UNI, LAB, "r1", "a", 2, 200 * GB, True),
    ]
    assert collect_lineage(rows) == [
        *expected_lab_rows,
        (UNI, CATCH_ALL, "r1", "a", 3, 100 * GB + 100, True),
    ]
    assert (
        collect_lineage(rows, research_only=True, countries=["AU"]) == expected_lab_rows
    )
    assert collect_lineage([]) == []


def test_history_drift_reports_status_for_each_cause(spark):
    routers = ["ok", "unrecorded", "doubled", "differs", "not_stored", "never_loaded"]
    flows = [make_flow(router=name) for name in routers] + [
        make_flow(router="no_first_slot", slot="0005")
    ]
    flows.append(make_flow(router="differs", sas=7, ibyt=1))
    history_routers = [
        "ok",
        "unrecorded",
        "doubled",
        "doubled",
        "differs",
        "no_first_slot",
        "uncaptured",
    ]
    history_df = create_history_df(
        spark, *(make_flow(router=name) for name in history_routers)
    )
    ledger_df = table(
        spark,
        [(make_summary_filename(name),) for name in ("ok", "ok", "not_stored")],
        LEDGER,
    )
    assert collect_sorted_rows(
        accounting.detect_history_drift(
            history_df, ledger_df, create_flows_df(spark, *flows)
        )
    ) == [
        ("differs", DAY, "differs", 1, 100, 2, 101, 1),
        ("doubled", DAY, "doubled", 2, 200, 1, 100, 1),
        ("no_first_slot", DAY, "no_first_slot", 1, 100, 0, 0, 1),
        ("not_stored", DAY, "not_stored", 0, 0, 1, 100, 1),
        ("ok", DAY, "ok", 1, 100, 1, 100, 0),
        ("unrecorded", DAY, "unrecorded", 1, 100, 1, 100, 0),
    ]


def test_byte_accounting_covers_all_drop_stages_and_daily_limit_losses(spark):
    flows_df = create_flows_df(
        spark,
        make_flow(folder="ipv6", ibyt=1),
        make_flow(router="late", slot="0005", ibyt=2),
        make_flow(sas=3, das=3, ibyt=3),
        make_flow(das=None, ibyt=4),
        make_flow(sas=2, das=1, ibyt=EDGE_BYTES - 1),
        make_flow(sas=1, das=3, ibyt=EDGE_BYTES),
        make_flow(sas=1, das=2, ibyt=EDGE_BYTES + 1),
    )
    stage_totals_df = accounting.traffic_by_drop_stage(
        flows_df, registry_of(spark, *AS_OWNERS), MatrixOptions(), limit=4
    )
    expected_bytes = [
        100,
        200,
        300,
        400,
        BELOW_THRESHOLD_BYTES,
        100 * GB,
        100 * GB + 100,
    ]
    assert collect_sorted_rows(stage_totals_df) == sorted(
        (stage, 1, num_bytes)
        for stage, num_bytes in zip(accounting.FATES, expected_bytes)
    )
    total_bytes = 3 * EDGE_BYTES + 7
    assert collect_sorted_rows(accounting.daily_limit_losses(flows_df, limit=4)) == [
        ("r1", DAY, 5, total_bytes, 3, 4, 3 / total_bytes)
    ]


def test_prefix_owner_inference_requires_minimum_support_and_confidence(spark):
    as_numbers_by_host = {
        "10.0.1.1": [7] * 9 + [8],
        "10.0.2.1": [7] * 8 + [8],
        "10.0.3.1": [7] * 2,
    }
    records = [
        make_flow(sa=host, sas=as_number)
        for host, as_numbers in as_numbers_by_host.items()
        for as_number in (*as_numbers, 0)
    ]
    records.append(make_flow(da="::ffff:10.0.1.200", das=None, ibyt=3))
    assert collect_sorted_rows(
        registry_audit.infer_prefix_owners(create_flows_df(spark, *records))
    ) == [
        ("10.0.1.0/24", 7, 10, 2, 10_000, 300),
        ("10.0.2.0/24", None, 9, 1, 10_000, 0),
        ("10.0.3.0/24", None, 2, 1, 10_000, 0),
    ]


def test_p95_rate_excludes_top_five_percent_of_all_slots(spark):
    flows_df = create_flows_df(
        spark, *(make_flow(slot=f"{n:04}", ibyt=3 * n) for n in range(1, 21))
    )
    # The top 14 of the day's 288 slots are excluded, so p95 is the sixth-lowest non-empty slot.
    assert collect_sorted_rows(
        interface_rates(flows_df, DayRange.day(DAY)), "p95_bps", "peak_bps"
    ) == [(48, 160)]
