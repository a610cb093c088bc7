"""Triangle counts, clustering coefficients and k-core decomposition for undirected graphs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
)

from flowloom.functions.volumes import coalesce_zero, safe_divide
from flowloom.graph.arcs import (
    PartitionedArcs,
    by_receiver,
    explode_salts,
    neighbour_salt,
)
from flowloom.graph.links import join_both_endpoints, symmetrize_edges, degrees
from flowloom.operators.lookup import LookupTable
from flowloom.session import materialize_with_metric


def triangles(edges: DataFrame) -> DataFrame:
    """Compute each vertex's degree (`partners`), `triangles` and local `clustering` coefficient.

    Edges are oriented towards their higher-degree endpoint. This bounds out-degree by sqrt(2 * |E|)
    and leaves hubs with very few outgoing edges. Each triangle is found exactly once, as a common
    out-neighbour of an edge's two endpoints.
    """
    vertex_degrees = LookupTable.of(degrees(edges))
    oriented_edges = (
        join_both_endpoints(edges, vertex_degrees)
        .withColumn("points_up", expr("(src_partners, src) < (dst_partners, dst)"))
        .selectExpr("if(points_up, src, dst) AS src", "if(points_up, dst, src) AS dst")
    )
    adjacency = LookupTable.of(
        oriented_edges.groupBy(col("src").alias("vertex")).agg(
            collect_list("dst").alias("targets")
        )
    )
    triangle_counts = (
        join_both_endpoints(oriented_edges, adjacency)
        .withColumn("third", explode(array_intersect("src_targets", "dst_targets")))
        .select(explode(array("src", "dst", "third")).alias("vertex"))
        .groupBy("vertex")
        .count()
    )
    max_triangles = col("partners") * (col("partners") - 1) / 2
    return vertex_degrees.rows.join(triangle_counts, "vertex", "left").select(
        "vertex",
        "partners",
        coalesce_zero("count").alias("triangles"),
        coalesce_zero(safe_divide("count", max_triangles)).alias("clustering"),
    )


def cores(edges: DataFrame) -> DataFrame:
    """Compute each vertex's degree (`partners`) and `core`, the largest k whose k-core contains it.

    Estimates start at the vertex degree. Each iteration sets them to the largest k such that k
    neighbours have an estimate of at least k. They decrease monotonically and converge to the core
    numbers (Montresor et al., "Distributed k-Core Decomposition", 2013).
    """
    arcs = PartitionedArcs(symmetrize_edges(edges.select("src", "dst")))
    state = arcs.vertices.withColumns({"core": col("degree"), "has_fallen": lit(True)})
    has_changed = True
    with arcs.stepping():
        while has_changed:
            next_state = state.join(
                _update_core_estimates(state, arcs), "vertex", "left"
            ).withColumns(
                {
                    "core": least("core", "estimate"),
                    "has_fallen": expr("estimate < core"),
                }
            )
            state, has_changed = materialize_with_metric(
                next_state.drop("estimate"), F.max("has_fallen"), state
            )
    return state.selectExpr("vertex", "degree AS partners", "int(core) AS core")


def _update_core_estimates(state: DataFrame, arcs: PartitionedArcs) -> DataFrame:
    """Recompute `estimate` only for vertices where a neighbour's just dropped below their own.

    Neighbours are pre-aggregated by estimate, so a hub's window contains only distinct values.
    """
    updates = by_receiver(arcs.carrying(state.where("has_fallen"))).agg(
        F.min("core").alias("lowest")
    )
    active_vertices = (
        state.join(updates, ["vertex", "pieces"])
        .where("lowest < core")
        .select("vertex", "pieces")
    )
    active_arcs = arcs.carrying(active_vertices).withColumn(
        "piece", neighbour_salt("vertex", "dst_pieces")
    )
    neighbour_cores = explode_salts(state).selectExpr("vertex AS dst", "piece", "core")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("vertex").orderBy(desc("core"))
    )
    return (
        active_arcs.join(neighbour_cores, ["dst", "piece"])
        .groupBy("vertex", "core")
        .count()
        .withColumn("supported", least("core", cumulative_count))
        .groupBy("vertex")
        .agg(F.max("supported").alias("estimate"))
    )
