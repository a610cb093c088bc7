"""Tests for the matrix and its published files, using synthetic data and hand-computed results."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from flowloom.operators.matrix import MatrixOptions, select_nodes
from flowloom.plans.history import refresh_pair_summary
from flowloom.plans.publish import publish_matrix, publish_from_warehouse
from flowloom.plans.registry import store_registry
from flowloom.reports.diagram import two_way_links
from flowloom.settings import GB
from flowloom.sources.site import read_site
from flowloom.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.rows import make_flow, create_history_df, create_registry_df, registry_of

OPTIONS = MatrixOptions(
    ["au.Marrowick University", "nz.Otterwick College"], ranked_senders=3
)
EXPECTED_LABELS = [*OPTIONS.pinned, "ch.Bigdata Org", "us.Telescope", "zz.All Other"]

# Row 0 sums two AS numbers to exactly the threshold; the reverse direction is 100 bytes below it.
# Row 2 ranks first but sent only to an unregistered AS. Row 4 meets the threshold only in total.
EXPECTED_MATRIX = [
    [0, 0, 0, 100 * GB, 0],
    [0, 0, 0, 0, 0],
    [0, 0, 0, 0, 0],
    [0, 0, 200 * GB, 0, 0],
    [0, 0, 0, 0, 120 * GB],
]


@pytest.fixture(scope="module")
def registry(spark):
    return registry_of(
        spark,
        (1, "MU-AS Marrowick University", "AU"),
        (2, "MU-AP - Marrowick University", "AU"),
        (3, "EX-AS ACME Telescope", "US"),
        (4, "BIGLAB-AS Bigdata Org", "CH"),
        (5, "Tiny Communications", "GB"),
        (6, "Desert Net", None),
    )


@pytest.fixture(scope="module")
def history(spark):
    bytes_by_pair = {
        (1, 3): 600_000_000,
        (2, 3): 400_000_000,
        (3, 1): 999_999_999,
        (3, 4): 2_000_000_000,
        (4, 0): 5_000_000_000,
        (5, 6): 700_000_000,
        (6, 5): 500_000_000,
    }
    return create_history_df(
        spark,
        *(
            make_flow(sas=sas, das=das, ibyt=ibyt)
            for (sas, das), ibyt in bytes_by_pair.items()
        ),
    )


def read_published_matrix(site_dir: Path) -> tuple[list[str], list[list[int]]]:
    with (site_dir / "institutions.csv").open(newline="", encoding="utf-8") as file:
        labels = [row["name"] for row in csv.DictReader(file)]
    return labels, json.loads((site_dir / "matrix.json").read_text())


def test_publishes_expected_labels_and_matrix(history, registry, tmp_path):
    publish_matrix(history, registry, OPTIONS, str(tmp_path))
    assert read_published_matrix(tmp_path) == (EXPECTED_LABELS, EXPECTED_MATRIX)


def test_by_receiver_transposes_matrix(history, registry, tmp_path):
    publish_matrix(history, registry, OPTIONS, str(tmp_path), by_receiver=True)
    assert read_published_matrix(tmp_path) == (
        EXPECTED_LABELS,
        [list(column) for column in zip(*EXPECTED_MATRIX)],
    )


def test_filters_change_cells_but_not_nodes(history, registry, tmp_path):
    filters = {"research_only": True, "excluded_senders": [2], "countries": ["AU"]}
    options = replace(OPTIONS, min_bytes=0, **filters)
    cells_df = publish_matrix(history, registry, options, str(tmp_path))
    assert read_published_matrix(tmp_path)[0] == EXPECTED_LABELS
    assert collect_sorted_rows(
        cells_df.where("bytes > 0"), "src_idx", "dst_idx", "bytes"
    ) == [
        (0, 3, 60 * GB),
        (3, 0, 100 * GB - 100),
    ]


def test_republish_overwrites_both_files_and_preserves_special_characters(
    spark, history, registry, tmp_path
):
    publish_matrix(history, registry, OPTIONS, str(tmp_path))
    special_labels = ['au.A, "B" \\', "nz. Māori 🛰 ", "de.two\r\nlines"]
    cells_df = publish_matrix(
        create_history_df(spark), registry, MatrixOptions(special_labels), str(tmp_path)
    )
    assert read_published_matrix(tmp_path) == (
        [*special_labels, "zz.All Other"],
        [[0] * 4] * 4,
    )
    assert collect_sorted_rows(read_site(spark, str(tmp_path))) == collect_sorted_rows(
        cells_df
    )
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        "matrix.json",
        "institutions.csv",
    }


def test_rejects_matrix_and_label_length_mismatch(spark, tmp_path):
    (tmp_path / "matrix.json").write_text("[[1]]")
    (tmp_path / "institutions.csv").write_text("name\nau.A\nzz.All Other")
    with pytest.raises(Exception, match="differ in length"):
        read_site(spark, str(tmp_path)).collect()


def test_chord_source_is_higher_volume_sender(spark, tmp_path):
    (tmp_path / "matrix.json").write_text(json.dumps([[2000 * GB, 0], [250 * GB, 0]]))
    (tmp_path / "institutions.csv").write_text("name\nau.A.B\nzz.All Other")
    assert collect_sorted_rows(
        two_way_links(read_site(spark, str(tmp_path))), "place", "title"
    ) == [
        (1, "All Other → A.B: 0.3TB\nA.B → All Other: 0.0TB"),
        (2, "A.B → A.B: 2.0TB\nA.B → A.B: 2.0TB"),
    ]


def test_ranks_names_across_countries_and_deduplicates_node_labels(spark):
    registry = registry_of(
        spark,
        (1, "Shared Transit", "US"),
        (2, "Shared Transit", "GB"),
        (3, "EX-AS NORTH Telescope", None),
        (4, "EX-AS SOUTH Telescope", None),
        (5, "Left Out", "US"),
    )
    history_df = create_history_df(
        spark, *(make_flow(sas=n, ibyt=100 - n) for n in range(1, 6))
    )
    assert collect_sorted_rows(
        select_nodes(history_df, registry, MatrixOptions(ranked_senders=3))
    ) == [
        (0, "__.Telescope", "ranked"),
        (1, "gb.Shared Transit", "ranked"),
        (2, "zz.All Other", "other"),
    ]


def test_publish_filters_out_networks_without_traffic(spark, tmp_path, monkeypatch):
    history_df = create_history_df(
        spark, make_flow(ibyt=7), make_flow(sas=3, das=None), make_flow(sas=9999)
    )
    warehouse = Warehouse(spark, str(tmp_path), history_df)
    joined_as_numbers = []
    store_registry(
        warehouse,
        create_registry_df(spark, *((n, f"Net {n}", "AU") for n in range(500))),
    )
    refresh_pair_summary(warehouse)

    def publish_matrix_spy(traffic_df, registry, *args):
        joined_as_numbers.extend(collect_sorted_rows(registry.entries, "as_number"))
        return publish_matrix(traffic_df, registry, *args)

    monkeypatch.setattr("flowloom.plans.publish.publish_matrix", publish_matrix_spy)
    cells_df = publish_from_warehouse(warehouse, MatrixOptions(min_bytes=0))
    assert collect_sorted_rows(
        cells_df.where("dst = 'zz.All Other'"), "src", "bytes"
    ) == [
        ("au.Net 1", 700),
        ("au.Net 3", 0),
        ("zz.All Other", 0),
    ]
    assert joined_as_numbers == [(1,), (2,), (3,)]
