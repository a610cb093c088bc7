"""Check graph algorithms against brute-force results on hubs, long chains and real link data."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from flowloom.graph import queries
from flowloom.graph.centrality import pagerank
from flowloom.graph.cohesion import cores, triangles
from flowloom.graph.communities import find_communities
from flowloom.graph.reach import components, shortest_distances
from flowloom.graph.sql import COLLABORATION_LINKS
from flowloom.operators.sql import named_traffic_cte, registry
from flowloom.schemas import DOUBLE, LONG, TEXT, build_schema
from tests.compare import collect_sorted_rows, run_sql
from tests.rows import table


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch) -> None:
    """Lower the chunk size so that hub adjacency lists are split even in small graphs."""
    monkeypatch.setattr("flowloom.graph.arcs.ARCS_PER_PIECE", 7)


def create_edges_df(spark, edges, vertex_type=LONG):
    """Create an edge DataFrame from (src, dst) or (src, dst, weight) tuples."""
    schema = build_schema(("src dst", vertex_type), ("weight", DOUBLE))
    return table(spark, edges, schema).fillna({"weight": 1.0})


def build_adjacency(edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst, *_ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def compute_core_numbers(edges) -> dict:
    """Compute k-core numbers by repeatedly removing a minimum-degree vertex."""
    neighbours = build_adjacency(edges)
    core = 0
    core_numbers = {}
    while neighbours:
        vertex = min(neighbours, key=lambda v: len(neighbours[v]))
        core = core_numbers[vertex] = max(core, len(neighbours[vertex]))
        for neighbour in neighbours.pop(vertex):
            neighbours[neighbour].remove(vertex)
    return core_numbers


def solve_pagerank(edges) -> dict:
    vertex_index = {vertex: n for n, vertex in enumerate(build_adjacency(edges))}
    num_vertices = len(vertex_index)
    weights = np.zeros((num_vertices, num_vertices))
    for src, dst, weight in edges:
        weights[vertex_index[dst], vertex_index[src]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_vertices) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            vertex_index,
            np.linalg.solve(coefficients, np.full(num_vertices, 0.15 / num_vertices)),
        )
    )


def compute_modularity(edges, membership: dict) -> float:
    volumes, internal_weight = Counter(), 0
    for src, dst, weight in edges:
        volumes[membership[src]] += weight
        volumes[membership[dst]] += weight
        internal_weight += 2 * weight * (membership[src] == membership[dst])
    return internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark, data_dir):
    edges = run_sql(
        data_dir,
        f"""WITH {registry()}, {named_traffic_cte("flow_history")}
        SELECT src, dst, sum(ibyt) FROM named WHERE ibyt > 0 AND src <> dst GROUP BY ALL""",
    )
    scores = dict(queries.institution_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(solve_pagerank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(create_edges_df(spark, [(1, 2)]), damping=1.0)


def test_core_numbers_match_peeling_algorithm(spark, data_dir):
    cores_df = queries.collaboration_cores(spark, data_dir)
    links = run_sql(data_dir, COLLABORATION_LINKS)
    neighbours = build_adjacency(links)
    assert collect_sorted_rows(cores_df) == sorted(
        (v, len(neighbours[v]), core) for v, core in compute_core_numbers(links).items()
    )


def test_cores_and_triangles_on_hub_with_clique_and_chain(spark):
    hub_edges = [(0, leaf) for leaf in range(1, 2000)]
    edges = [*hub_edges, *combinations(range(1, 6), 2), *pairwise(range(1999, 2009))]
    edges_df = create_edges_df(spark, edges)
    assert dict(
        collect_sorted_rows(cores(edges_df), "vertex", "core")
    ) == compute_core_numbers(edges)
    triangle_counts_df = triangles(edges_df).where("triangles > 0")
    assert collect_sorted_rows(triangle_counts_df, "vertex", "triangles") == [
        (vertex, 10) for vertex in range(6)
    ]


def test_each_long_chain_forms_one_connected_component(spark):
    edges = [*pairwise(range(300)), *pairwise(Random(0).sample(range(1000, 1500), 500))]
    assert collect_sorted_rows(components(create_edges_df(spark, edges))) == [
        *((vertex, 0, 300) for vertex in range(300)),
        *((vertex, 1000, 500) for vertex in range(1000, 1500)),
    ]


def test_shortest_distances_have_no_hop_limit_and_break_ties_by_source_order(spark):
    edges = [*pairwise(f"v{n:02}" for n in range(37)), ("x", "y")]
    assert collect_sorted_rows(
        shortest_distances(
            create_edges_df(spark, edges, TEXT), ["absent", "v36", "v00"]
        )
    ) == [
        *((f"v{n:02}", n, "v00") for n in range(18)),
        *((f"v{n:02}", 36 - n, "v36") for n in range(18, 37)),
        ("x", None, None),
        ("y", None, None),
    ]


def test_detects_planted_communities(spark):
    rng = Random(0)
    edges = [
        (src, dst, rng.expovariate(1))
        for src, dst in combinations(range(150), 2)
        if rng.random() < (0.5 if src % 5 == dst % 5 else 0.01)
    ]
    detected = dict(
        collect_sorted_rows(
            find_communities(create_edges_df(spark, edges)), "vertex", "community"
        )
    )
    planted = {vertex: vertex % 5 for vertex in detected}
    assert compute_modularity(edges, detected) >= 0.97 * compute_modularity(
        edges, planted
    )


def test_collaboration_communities_have_high_modularity(spark, typical_dir):
    links = run_sql(typical_dir, COLLABORATION_LINKS)
    edges = [
        (src, dst, forward_weight + reverse_weight)
        for src, dst, forward_weight, reverse_weight, *_ in links
    ]
    rows = queries.collaboration_communities(spark, typical_dir).collect()
    membership = {row.label: row.community for row in rows}
    community_sizes = Counter(membership.values())
    assert len(rows) == len(membership) == len(build_adjacency(edges))
    assert all(membership[row.community] == row.community for row in rows)
    assert all(row.members == community_sizes[row.community] for row in rows)
    assert compute_modularity(edges, membership) > 0.45
