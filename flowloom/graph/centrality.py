"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flowloom.graph.arcs import PartitionedArcs, by_receiver
from flowloom.graph.links import join_vertex_values, degrees
from flowloom.operators.lookup import LookupTable
from flowloom.session import materialize_with_metric

STEPS_PER_CHECKPOINT = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each vertex's PageRank `score` on directed edges, within a relative `tolerance`.

    Every vertex starts with a mass of 1 and, in each iteration, propagates `damping` times its
    residual (the mass it just received). Normalized to sum to 1, the accumulated masses equal the
    PageRank in which dangling vertices link to all vertices. If no residual exceeds e, no mass can
    grow by more than a further fraction e, which gives the convergence criterion.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    transitions = _build_transitions(edges, damping)
    state = transitions.vertices.withColumns(
        dict.fromkeys(("mass", "arrived"), lit(1.0))
    )
    max_residual = 1.0
    with transitions.stepping():
        while (max_residual or 0.0) > tolerance / (1 + tolerance):
            next_state = _propagate_ranks(state, transitions, STEPS_PER_CHECKPOINT)
            state, max_residual = materialize_with_metric(
                next_state, F.max("arrived"), replacing=state
            )
    total_mass = state.agg(F.sum("mass")).scalar()
    return state.select("vertex", (col("mass") / total_mass).alias("score"))


def _build_transitions(edges: DataFrame, damping: float) -> PartitionedArcs:
    """Compute each edge's damped `fraction`; add zero-weight self-loops to retain all vertices."""
    out_weights = edges.groupBy(col("src").alias("vertex")).agg(
        F.sum("weight").alias("weight")
    )
    fraction = damping * col("weight") / col("src_weight")
    return PartitionedArcs(
        join_vertex_values(edges, LookupTable.of(out_weights), "src")
        .select("src", "dst", fraction.alias("fraction"))
        .union(degrees(edges).select("vertex", "vertex", lit(0.0)))
    )


def _propagate_ranks(
    state: DataFrame, transitions: PartitionedArcs, num_steps: int
) -> DataFrame:
    mass = (1 + F.sum(col("fraction") * col("mass"))).alias("mass")
    residual = F.sum(col("fraction") * col("arrived")).alias("arrived")
    for _ in range(num_steps):
        state = by_receiver(transitions.carrying(state)).agg(mass, residual)
    return state
