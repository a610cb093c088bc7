"""Pre-partitioned edges for iterative message passing, shuffled once for all iterations."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowloom.graph.links import join_both_endpoints
from flowloom.operators.lookup import LookupTable
from flowloom.session import (
    materialize,
    overriding,
    release,
    materialize_with_metric,
    write_through,
)

ARCS_PER_TASK = 500_000

# Vertices with more arcs than this are salted into separately partitioned buckets to limit skew.
ARCS_PER_PIECE = 1000


class PartitionedArcs:
    """Arcs from `vertex` to `dst`, partitioned and sorted by vertex and salt (`piece`).

    Vertex value DataFrames contain `vertex` and its salt bucket count, `pieces`. Each iteration
    replicates a vertex's values to all of its buckets. Every vertex must have an outgoing arc.
    """

    def __init__(self, arcs: DataFrame):
        degree = count("*")
        self.vertices, num_arcs = materialize_with_metric(
            arcs.groupBy(col("src").alias("vertex")).agg(
                degree.alias("degree"), ceil(degree / ARCS_PER_PIECE).alias("pieces")
            ),
            F.sum("degree"),
        )
        self._spark = arcs.sparkSession
        self._tasks = 1 + math.ceil((num_arcs or 0) / ARCS_PER_TASK)
        joined = join_both_endpoints(
            arcs, LookupTable.of_stored(self.vertices.drop("degree"))
        )
        salted = joined.withColumn("piece", neighbour_salt("dst", "src_pieces")).drop(
            "src_pieces"
        )
        # Materialize first so that AQE can still split skewed partitions in the joins above.
        salted = write_through(salted.withColumnRenamed("src", "vertex"))
        with self.stepping():
            partitioned = salted.repartition("vertex", "piece").sortWithinPartitions(
                "vertex", "piece"
            )
            self.rows = materialize(partitioned)
        release(salted)

    def stepping(self) -> AbstractContextManager:
        """Return a context for iterating with static query plans, so arcs are not reshuffled."""
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(self._tasks),
        }
        return overriding(self._spark, settings)

    def carrying(self, vertex_values: DataFrame) -> DataFrame:
        """Inner-join vertex values to their outgoing arcs. The result includes `dst_pieces`."""
        return self.rows.join(explode_salts(vertex_values), ["vertex", "piece"])


def neighbour_salt(neighbour_col: str, num_salts_col: str) -> Column:
    """Return the salt for a vertex's arc to the given neighbour."""
    return pmod(xxhash64(neighbour_col), num_salts_col)


def explode_salts(vertex_values: DataFrame) -> DataFrame:
    return vertex_values.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )


def by_receiver(messages: DataFrame) -> GroupedData:
    """Group messages by destination, so that aggregating them yields a vertex value DataFrame."""
    return messages.groupBy(
        col("dst").alias("vertex"), col("dst_pieces").alias("pieces")
    )
