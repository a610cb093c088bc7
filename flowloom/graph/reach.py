"""Connected components and shortest-path distances on undirected graphs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    get,
    greatest,
    least,
    lit,
)
from pyspark.sql.types import ArrayType

from flowloom.graph.arcs import PartitionedArcs, by_receiver
from flowloom.graph.links import join_vertex_values, symmetrize_edges, degrees
from flowloom.operators.lookup import LookupTable
from flowloom.operators.pairs import explode_both_directions
from flowloom.session import materialize_with_metric, write_through


def components(edges: DataFrame) -> DataFrame:
    """Return each indexed vertex's connected `component` and the component's size, `members`.

    Edges are rewired until every component is a star around its smallest vertex ID, which becomes
    the component ID. The number of iterations is logarithmic in the length of a chain (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = edges.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    vertices = LookupTable.of_stored(degrees(edges))
    while not _is_star_forest(edges):
        for rewire in (_skip_to_grandparents, _link_neighbours_to_parent):
            edges = rewire(edges, vertices.like(_find_parents(edges)))
        edges = write_through(edges)
    membership = edges.toDF("vertex", "component").union(
        edges.select("dst", "dst").distinct()
    )
    sizes = vertices.like(
        membership.groupBy("component").agg(count("*").alias("members"))
    )
    return sizes.join_to(membership, "component").select(
        "vertex", "component", "members"
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each vertex's smallest neighbour. Edges must point from the higher to the lower ID."""
    return edges.groupBy(col("src").alias("vertex")).agg(F.min("dst").alias("parent"))


def _skip_to_grandparents(edges: DataFrame, parents: LookupTable) -> DataFrame:
    return join_vertex_values(edges, parents, "dst", "left").selectExpr(
        "src", "nvl(dst_parent, dst) AS dst"
    )


def _link_neighbours_to_parent(edges: DataFrame, parents: LookupTable) -> DataFrame:
    child_expr = "if(dst = src_parent, src, dst) AS src"
    return (
        join_vertex_values(edges, parents, "src")
        .selectExpr(child_expr, "src_parent AS dst")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a lower-ID neighbour has exactly one edge."""
    return (
        edges.select(
            explode_both_directions(
                vertex=("src", "dst"), is_child=(lit(True), lit(False))
            )
        )
        .groupBy("vertex")
        .agg((bool_or("is_child") & (count("*") > 1)).alias("is_unsettled"))
        .where("is_unsettled")
        .isEmpty()
    )


def shortest_distances(edges: DataFrame, sources: Sequence) -> DataFrame:
    """Return each vertex's `hops` from its `nearest` source, or nulls if it is unreachable.

    Ties go to the source listed first. This is a multi-source breadth-first search that expands
    only the frontier. A neighbour of the frontier is unvisited unless it is in the last two levels.
    """
    arcs = PartitionedArcs(symmetrize_edges(edges.select("src", "dst")))
    source_array = lit(list(sources)).cast(ArrayType(edges.schema["src"].dataType))
    position = array_position(source_array, col("vertex")).cast("int").alias("source")
    levels = [arcs.vertices.select("vertex", "pieces", position).where("source > 0")]
    with arcs.stepping():
        while True:
            neighbours = by_receiver(arcs.carrying(levels[-1])).agg(
                F.min("source").alias("source")
            )
            unvisited = neighbours.join(
                reduce(DataFrame.union, levels[-2:]), ["vertex", "pieces"], "anti"
            )
            frontier, frontier_size = materialize_with_metric(unvisited, count("*"))
            if not frontier_size:
                break
            levels.append(frontier)
    levels_with_hops = (
        level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
    )
    distances = arcs.vertices.select("vertex").join(
        reduce(DataFrame.union, levels_with_hops), "vertex", "left"
    )
    return distances.select(
        "vertex", "hops", get(source_array, col("source") - 1).alias("nearest")
    )
