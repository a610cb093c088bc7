"""Tests for the ML jobs: held-out accuracy, data leakage and insufficient training data."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from flowloom.days import DayRange
from flowloom.learning import partners, queries
from flowloom.learning.anomalies import find_anomalous_hours
from flowloom.learning.forecast import forecast_traffic
from flowloom.learning.research_names import score_names
from flowloom.learning.rhythms import cluster_profiles, build_daily_profiles
from flowloom.learning.scans import find_scanning_hosts
from flowloom.operators.registry import resolve_registry_lines
from flowloom.operators.sql import named_traffic_cte, registry
from flowloom.schemas import TEXT, build_schema
from flowloom.session import get_shared_folder
from flowloom.sources.dataset import Dataset
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import (
    seconds_after_noon,
    day,
    make_flow,
    create_flows_df,
    create_registry_df,
    table,
)

TRAINING_DAYS = DayRange(date(2024, 1, 29), date(2024, 2, 25))
HORIZON_DAYS = DayRange(date(2024, 2, 26), date(2024, 3, 3))


def test_name_classifier_beats_keyword_baseline_without_label_leakage(
    spark, typical_dir
):
    dataset = Dataset(spark, typical_dir)
    resolved_df = resolve_registry_lines(dataset.public, dataset.private)
    scored_df = queries.learn_research_flag(spark, typical_dir)
    rows = scored_df.join(resolved_df, "as_number").collect()
    test_rows = [row for row in rows if row.split == "test"]
    num_correct = sum(row.predicted == row.note.upper() for row in test_rows)
    assert (
        num_correct
        > sum(row.keyword_flag == row.note.upper() for row in test_rows)
        >= 100
    )
    assert len({(row.raw_name, row.score) for row in rows}) == len(
        {row.raw_name for row in rows}
    )

    corrupted_note = when(col("as_number") % 5 == 0, "Y").otherwise(col("note"))
    rescored_df = score_names(resolved_df.withColumn("note", corrupted_note))
    assert_same_rows(
        collect_sorted_rows(rescored_df, "as_number", "score"),
        collect_sorted_rows(scored_df, "as_number", "score"),
    )


def test_name_classifier_falls_back_to_keywords_with_one_training_class(spark):
    lines = [(1, "Lab", "AU", "y"), (2, None, "AU", "?"), (5, "Bank", "AU", "n")]
    assert collect_sorted_rows(
        score_names(resolve_registry_lines(create_registry_df(spark, *lines)))
    ) == [
        (1, "Y", "train", 1.0, "Y"),
        (2, "N", "unlabelled", 0.0, "N"),
        (5, "N", "test", 0.0, "N"),
    ]


def test_networks_are_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    hourly_sql = (
        "SELECT sas, hour(te), count(*) FROM flows WHERE sas IS NOT NULL GROUP BY ALL"
    )
    for sas, hour, record_count in run_sql(data_dir, hourly_sql):
        hourly_counts[sas][hour] = record_count
    rows = collect_sorted_rows(queries.cluster_traffic_profiles(spark, data_dir))
    eligible_networks = sorted(
        (sas, counts.sum(), counts.argmax())
        for sas, counts in hourly_counts.items()
        if counts.sum() >= 20
    )
    assert [row[:3] for row in rows] == eligible_networks

    profiles = np.array(
        [
            hourly_counts[sas] / record_count
            for sas, record_count, _ in eligible_networks
        ]
    )
    cluster_ids = np.array([row[3] for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array([profiles[cluster_ids == n].mean(axis=0) for n in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row[4] for row in rows] == pytest.approx(
        distances[range(len(rows)), cluster_ids]
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.95


@pytest.mark.parametrize("rhythms", [0, 1, 3, 4])
def test_few_distinct_profiles_get_one_cluster_each(spark, rhythms):
    flows_df = create_flows_df(
        spark,
        *(
            make_flow(sas=n, ts=seconds_after_noon(3600 * (n // 2)))
            for n in range(2 * rhythms)
        ),
    )
    rows = cluster_profiles(build_daily_profiles(flows_df, min_records=1)).collect()
    assert len({(row.peak_hour, row.cluster_id) for row in rows}) == rhythms
    assert {row.cluster_id for row in rows} == set(range(rhythms))


def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, typical_dir):
    hourly_mean_sql = """SELECT router, 100 * sum(ibyt) / 672 FROM flows
        WHERE tr >= '2024-01-29' AND tr < '2024-02-26' GROUP BY router"""
    mean_by_router = dict(run_sql(typical_dir, hourly_mean_sql))
    rows = queries.forecast_router_traffic(spark, typical_dir).collect()
    actual, forecast, baseline = np.array(
        [
            (row.actual_bytes, row.forecast_bytes, mean_by_router[row.router])
            for row in rows
        ]
    ).T
    assert len(rows) == 168 * len(mean_by_router) and forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= 1.02 * np.linalg.norm(baseline - actual)
    assert forecast.sum() == pytest.approx(baseline.sum(), rel=0.05)


def test_forecast_learns_seasonality_without_data_leakage(spark):
    hours = [datetime(2024, 1, 29) + timedelta(hours=n) for n in range(840)]
    business_hours = [
        hour for hour in hours if 9 <= hour.hour < 17 and hour.weekday() < 5
    ]
    flows_df = create_flows_df(
        spark, *(make_flow(tr=hour) for hour in hours * 5 + business_hours * 15)
    )
    forecast_df = forecast_traffic(flows_df, TRAINING_DAYS, HORIZON_DAYS)
    actual, predicted = np.array(
        collect_sorted_rows(forecast_df, "actual_bytes", "forecast_bytes")
    ).T
    assert np.linalg.norm(predicted - actual) < 0.5 * np.linalg.norm(
        actual.mean() - actual
    )

    future_flows = [
        make_flow(router=name, tr=hours[700], ibyt=10**9) for name in ("r1", "new")
    ]
    columns = ("router", "hour_start", "forecast_bytes")
    retrained_forecast_df = forecast_traffic(
        flows_df.union(create_flows_df(spark, *future_flows)),
        TRAINING_DAYS,
        HORIZON_DAYS,
    )
    assert_same_rows(
        collect_sorted_rows(retrained_forecast_df, *columns),
        collect_sorted_rows(forecast_df, *columns),
    )


def read_partners(data_dir: str, date_predicate: str) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in run_sql(
        data_dir,
        f"""WITH {registry()}, {named_traffic_cte("flow_history")}
        SELECT src, dst FROM named WHERE is_research AND ibyt > 0 AND src <> dst AND {date_predicate}""",
    ):
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def rank_by_popularity(adjacency: dict[str, set[str]]) -> list[str]:
    return sorted(adjacency, key=lambda label: (-len(adjacency[label]), label))


def test_suggestions_match_brute_force_scoring(spark, data_dir):
    train_graph = read_partners(data_dir, "capture_day < '2024-01-01'")
    test_graph = read_partners(data_dir, "capture_day >= '2024-01-01'")
    ranked_labels = rank_by_popularity(train_graph)
    expected, score_unit = [], partners.SCORE_UNIT
    for label in ranked_labels:
        neighbors = train_graph[label]
        scores = {
            candidate: score_unit // rank
            + sum(
                sorted(
                    score_unit // len(train_graph[z])
                    for z in neighbors & train_graph[candidate]
                )[:-1]
            )
            for rank, candidate in enumerate(ranked_labels, start=1)
            if candidate != label and candidate not in neighbors
        }
        top_candidates = sorted(scores, key=scores.get, reverse=True)[:5]
        expected += [
            (label, rank, candidate, candidate in test_graph[label])
            for rank, candidate in enumerate(top_candidates, 1)
        ]
    assert collect_sorted_rows(queries.suggest_partners(spark, data_dir)) == sorted(
        expected
    )


def test_suggests_low_degree_node_with_common_neighbors(spark):
    hub_edges = [
        (f"hub{hub}", f"leaf{leaf}") for hub in range(30) for leaf in range(40)
    ]
    community_edges = [
        (node, neighbor) for node in ("me", "stranger") for neighbor in ("ann", "bob")
    ]
    edges_df = table(
        spark, hub_edges + community_edges, build_schema(("src dst", TEXT))
    )
    suggestions_df = partners.predict_links(edges_df).where("src = 'me'")
    assert (2, "stranger") in collect_sorted_rows(suggestions_df, "place", "dst")


def test_candidate_pairs_are_pruned_before_materialization(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*.parquet"))
    hub_edges = [
        (f"hub{hub:02d}", f"leaf{leaf:03d}") for hub in range(12) for leaf in range(300)
    ]
    suggestions_df = partners.predict_links(
        table(spark, hub_edges, build_schema(("src dst", TEXT)))
    )
    assert collect_sorted_rows(
        suggestions_df.where("src = 'leaf299'"), "place", "dst"
    ) == [(n + 1, f"leaf{n:03d}") for n in range(5)]
    new_files = set(shared_dir.rglob("part-*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < len(hub_edges)


def test_top_k_links_match_brute_force_with_hubs_and_communities(spark):
    rng = Random(7)
    score_unit = partners.SCORE_UNIT
    adjacency = defaultdict(set)
    node_pairs = [(int(300 ** rng.random()), rng.randrange(300)) for _ in range(600)]
    node_pairs += [
        (n, n // 6 * 6 + rng.randrange(6)) for n in range(200, 360) for _ in range(2)
    ]
    edges = {
        (f"v{min(pair)}", f"v{max(pair)}") for pair in node_pairs if pair[0] != pair[1]
    }
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    ranks = {label: rank for rank, label in enumerate(rank_by_popularity(adjacency), 1)}
    expected = []
    for label, neighbors in adjacency.items():
        scores = {
            candidate: score_unit // rank
            + sum(
                sorted(
                    score_unit // len(adjacency[z])
                    for z in neighbors & adjacency[candidate]
                )[:-1]
            )
            for candidate, rank in ranks.items()
            if candidate != label and candidate not in neighbors
        }
        top_candidates = sorted(scores, key=scores.get, reverse=True)[:3]
        expected += [
            (label, rank, candidate) for rank, candidate in enumerate(top_candidates, 1)
        ]
    edges_df = table(spark, edges, build_schema(("src dst", TEXT)))
    assert collect_sorted_rows(partners.predict_links(edges_df, 3)) == sorted(expected)


def test_pairs_with_incidental_common_neighbors_are_pruned_before_scoring(
    spark, monkeypatch
):
    rng = Random(3)
    candidate_dfs = []
    original_scorer = partners._scored
    node_pairs = [(int(1000 ** rng.random()), rng.randrange(1000)) for _ in range(8000)]
    edges = {
        (f"v{min(pair)}", f"v{max(pair)}") for pair in node_pairs if pair[0] != pair[1]
    }
    monkeypatch.setattr(
        partners,
        "_scored",
        lambda *args: candidate_dfs.append(args[0]) or original_scorer(*args),
    )
    num_suggestions = partners.predict_links(
        table(spark, edges, build_schema(("src dst", TEXT)))
    ).count()
    assert num_suggestions == 5 * len({node for edge in edges for node in edge})
    assert sum(df.count() for df in candidate_dfs) < 2 * num_suggestions


def test_training_raises_when_not_converged(spark, typical_dir):
    dataset = Dataset(spark, typical_dir)
    with pytest.raises(RuntimeError, match="did not converge"):
        score_names(
            resolve_registry_lines(dataset.public, dataset.private), max_iterations=3
        )
    with pytest.raises(RuntimeError, match="did not converge"):
        cluster_profiles(
            build_daily_profiles(dataset.flows), max_starts=2, max_iterations=1
        )


def test_suggestion_hit_rate_is_comparable_to_popularity_baseline(spark, large_dir):
    train_graph = read_partners(large_dir, "capture_day < '2024-01-01'")
    test_graph = read_partners(large_dir, "capture_day >= '2024-01-01'")
    ranked_labels = rank_by_popularity(train_graph)
    baseline_hits = sum(
        len(
            test_graph[label].intersection(
                [
                    x
                    for x in ranked_labels
                    if x != label and x not in train_graph[label]
                ][:5]
            )
        )
        for label in ranked_labels
    )
    assert (
        queries.suggest_partners(spark, large_dir).where("hit").count()
        >= 0.95 * baseline_hits
    )


def test_flags_floods_and_scans_but_not_recurring_peaks_or_large_transfers(spark):
    rng = Random(0)
    baseline_flows = [
        make_flow(capture_day=day(n), slot=f"{hour:02}00", sa=f"host{rng.randrange(9)}")
        for n in range(14)
        for hour in range(24)
        for _ in range(rng.randrange(6) + 80 * (hour == 3))
    ]
    transfer_flows = [make_flow(slot="0900", ibyt=10**12)]
    # Both attacks are synthetic.
    flood_flows = [make_flow(slot="1005", sas=0, sa=f"bot{n}") for n in range(150)]
    scan_flows = [
        make_flow(slot="1500", sas=7, das=None, da=f"target{n}") for n in range(150)
    ]
    baseline_hosts = {
        row["sa"]
        for row in baseline_flows
        if (row["capture_day"], row["slot"]) == (day(0), "1000")
    }
    anomalies_df = find_anomalous_hours(
        create_flows_df(
            spark, *baseline_flows, *transfer_flows, *flood_flows, *scan_flows
        )
    )
    assert collect_sorted_rows(
        anomalies_df, "as_number", "hour_start", "kind", "peers"
    ) == [
        (2, datetime(2024, 2, 5, 10), "flood", 150 + len(baseline_hosts)),
        (7, datetime(2024, 2, 5, 15), "scan", 150),
    ]


def test_distinguishes_scans_from_daily_monitoring_and_normal_traffic(spark):
    # The scans are synthetic.
    address_scan_flows = [
        make_flow(sa="sweeper", da=f"host{n}", dp=22) for n in range(20)
    ]
    port_scan_flows = [
        make_flow(sa="knocker", da="victim", dp=n, sas=0) for n in range(25)
    ] * 2
    monitoring_flows = [
        make_flow(sa="monitor", da=f"host{n}", capture_day=day(n // 20))
        for n in range(59)
    ]
    normal_flows = [
        make_flow(sa="mirror", da=f"host{n}", ipkt=900, capture_day=day(n % 4))
        for n in range(200)
    ]
    assert collect_sorted_rows(
        find_scanning_hosts(
            create_flows_df(
                spark,
                *address_scan_flows,
                *port_scan_flows,
                *monitoring_flows,
                *normal_flows,
            )
        )
    ) == [
        ("knocker", day(0), "ports", "victim", None, 25, 50, 1, False),
        ("monitor", day(0), "addresses", "443/TCP", 1, 20, 20, 3, True),
        ("monitor", day(1), "addresses", "443/TCP", 1, 20, 20, 3, True),
        ("sweeper", day(0), "addresses", "22/TCP", 1, 20, 20, 1, False),
    ]
