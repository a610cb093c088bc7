"""Build graph edges between institutions from the flow history."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
)

from flowloom.functions.volumes import total_if
from flowloom.operators.lookup import LookupTable
from flowloom.operators.pairs import explode_both_directions
from flowloom.operators.ranking import add_row_number
from flowloom.operators.registry import Registry
from flowloom.session import write_through
from flowloom.settings import NOISE_THRESHOLD, SAMPLING_RATE


def build_research_links(
    history: DataFrame,
    registry: Registry,
    min_bytes: int = NOISE_THRESHOLD,
    rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Aggregate traffic for each pair of research institutions.

    A link is `strong` if either direction carries at least `min_bytes`.
    """
    sender, receiver = col("src"), col("dst")
    return (
        registry.research_only()
        .keeping("label")
        .name_sums(history.where(col("ibyt") > 0), by=["capture_day"])
        .where(sender != receiver)
        .groupBy(
            least("src", "dst").alias("label_a"),
            greatest("src", "dst").alias("label_b"),
        )
        .agg(
            (total_if(sender < receiver, "ibyt") * rate).alias("a_to_b"),
            (total_if(sender > receiver, "ibyt") * rate).alias("b_to_a"),
            count_distinct("capture_day").alias("active_days"),
        )
        .withColumn("strong", greatest("a_to_b", "b_to_a") >= min_bytes)
    )


def links_to_edges(links: DataFrame) -> DataFrame:
    """Materialize `build_research_links` output as undirected edges weighted by total bytes."""
    weight = col("a_to_b").cast("double") + col("b_to_a")
    return write_through(
        links.select("label_a", "label_b", weight).toDF("src", "dst", "weight")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        explode_both_directions(src=("src", "dst"), dst=("dst", "src")), *other_cols
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the degree of each `vertex` as `partners`."""
    endpoints = edges.select(explode(array("src", "dst")).alias("vertex"))
    return endpoints.groupBy("vertex").agg(count("*").alias("partners"))


def join_vertex_values(
    edges: DataFrame, values: LookupTable, endpoint: str, how: str = "inner"
) -> DataFrame:
    """Join values keyed by `vertex` to one edge endpoint, as `<endpoint>_<column>`."""
    renames = {name: f"{endpoint}_{name}" for name in values.rows.columns} | {
        "vertex": endpoint
    }
    return values.view(lambda df: df.withColumnsRenamed(renames)).join_to(
        edges, endpoint, how
    )


def join_both_endpoints(edges: DataFrame, values: LookupTable) -> DataFrame:
    return join_vertex_values(join_vertex_values(edges, values, "dst"), values, "src")


class VertexIndex:
    """Maps vertex labels, which can be very long, to integer IDs with the same sort order."""

    def __init__(self, edges: DataFrame):
        self._numbers = LookupTable.of(
            add_row_number(degrees(edges).select("vertex"), ["vertex"])
        )
        indexed = join_both_endpoints(edges, self._numbers)
        self.edges = write_through(
            indexed.selectExpr("src_place src", "dst_place dst", "weight")
        )

    def numbers_of(self, labels: Sequence[str]) -> list[int]:
        """Return the vertex IDs of `labels` in input order, skipping labels not in the graph."""
        id_by_label = dict(
            self._numbers.rows.where(col("vertex").isin(list(labels))).collect()
        )
        return [id_by_label[label] for label in labels if label in id_by_label]

    def labelled(self, result: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Map vertex IDs back to labels in `vertex` and the columns listed in `also`."""
        labels = self._numbers.view(
            lambda df: df.selectExpr("place vertex", "vertex label")
        )
        for column in ("vertex", *also):
            with_labels = join_vertex_values(result, labels, column, "left").withColumn(
                column, col(f"{column}_label")
            )
            result = with_labels.select(*result.columns)
        return result


def run_on_indexed_graph(
    edges: DataFrame,
    algorithm: Callable[[DataFrame], DataFrame],
    also: Sequence[str] = (),
) -> DataFrame:
    """Run `algorithm` on the graph's `VertexIndex` IDs and restore the labels in its result."""
    vertex_index = VertexIndex(edges)
    return vertex_index.labelled(algorithm(vertex_index.edges), also)
