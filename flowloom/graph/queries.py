"""Entry points that run the graph analyses on a dataset directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowloom.graph.centrality import pagerank
from flowloom.graph.cohesion import cores, triangles
from flowloom.graph.communities import find_communities
from flowloom.graph.links import (
    VertexIndex,
    links_to_edges,
    run_on_indexed_graph,
    build_research_links,
)
from flowloom.graph.reach import components, shortest_distances
from flowloom.operators.pairs import lookup_pairs
from flowloom.session import write_through
from flowloom.sources.dataset import Dataset


def _rename_vertex_to_label(result: DataFrame) -> DataFrame:
    return result.withColumnRenamed("vertex", "label")


def collaboration_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-way traffic for each pair of research institutions, with no catch-all group."""
    dataset = Dataset(spark, data_dir)
    return build_research_links(dataset.history, dataset.registry)


def collaboration_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's triangle count and local clustering coefficient."""
    edges = links_to_edges(collaboration_links(spark, data_dir))
    return _rename_vertex_to_label(run_on_indexed_graph(edges, triangles))


def collaboration_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each research institution's core number (k-core decomposition)."""
    edges = links_to_edges(collaboration_links(spark, data_dir))
    return _rename_vertex_to_label(run_on_indexed_graph(edges, cores))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by links that meet the noise threshold."""
    edges = links_to_edges(collaboration_links(spark, data_dir).where("strong"))
    return _rename_vertex_to_label(
        run_on_indexed_graph(edges, components, also=["component"])
    )


def collaboration_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities of institutions with far more internal than external traffic."""
    edges = links_to_edges(collaboration_links(spark, data_dir))
    algorithm = partial(find_communities, resolution=resolution)
    return _rename_vertex_to_label(
        run_on_indexed_graph(edges, algorithm, also=["community"])
    )


def hops_from_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each research institution to the nearest pinned one."""
    vertex_index = VertexIndex(links_to_edges(collaboration_links(spark, data_dir)))
    sources = vertex_index.numbers_of(Dataset(spark, data_dir).pinned)
    distances = vertex_index.labelled(
        shortest_distances(vertex_index.edges, sources), also=["nearest"]
    )
    return _rename_vertex_to_label(distances).withColumnRenamed(
        "nearest", "nearest_pinned"
    )


def institution_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for all institutions on the directed, byte-weighted traffic graph."""
    dataset = Dataset(spark, data_dir)
    links = lookup_pairs(
        dataset.history.where(col("ibyt") > 0), dataset.registry, rate=1
    )
    edges = links.where(col("src") != col("dst")).withColumnRenamed("bytes", "weight")
    return _rename_vertex_to_label(run_on_indexed_graph(write_through(edges), pagerank))
