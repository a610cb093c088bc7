"""Connected components of the document graph, computed without collecting edges to the driver."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, stack

from flowloom.llm.steps import store


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges from `doc_id` to a smaller `parent`, map each id to its component's smallest id.

    In each iteration, a node links its other parents to its smallest parent, then points to that
    parent's own smallest parent. This halves path lengths, and high-degree nodes are only ever
    aggregated or joined on. Iteration stops when no node with a parent has any other edge.
    """
    endpoints = stack(lit(2), "doc_id", "parent", "parent", lit(None).cast("long"))
    while True:
        degrees = Observation()
        min_parents = store(
            edges.select(endpoints.alias("doc_id", "parent"))
            .groupBy("doc_id")
            .agg(F.min("parent"), count("parent"), count("*"))
            .toDF("doc_id", "parent", "parents", "links")
            .where("parents > 0")
            .observe(
                degrees, *(count_if(col(c) > 1).alias(c) for c in ("parents", "links"))
            )
            .select("doc_id", "parent")
        )
        if not degrees.get["links"]:
            return min_parents
        parents = min_parents.toDF("doc_id", "least")
        grandparents = min_parents.toDF("least", "above")
        next_edges = parents.join(grandparents, "least", "left")
        next_edges = next_edges.select(
            "doc_id", coalesce("above", "least").alias("parent")
        )
        if degrees.get["parents"]:
            other_parents = edges.join(parents, "doc_id").where("parent != least")
            next_edges = next_edges.union(
                other_parents.select("parent", "least").distinct()
            )
        edges = store(next_edges, min_parents)
