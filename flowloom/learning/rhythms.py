"""Cluster networks by their daily traffic profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zip_with,
)

from flowloom.functions.volumes import coalesce_zero
from flowloom.session import materialize

HOURS = range(24)


def build_daily_profiles(flows: DataFrame, min_records: int = 20) -> DataFrame:
    """Build each source AS's `profile`: the fraction of its records in each hour of the day.

    Networks with fewer than `min_records` records are excluded.
    """
    by_hour = map_from_entries(collect_list(struct("hour", "count")))
    counts = transform(
        lit(list(HOURS)), lambda hour: coalesce_zero(col("by_hour")[hour])
    )
    return (
        flows.where(col("sas").isNotNull())
        .groupBy("sas", F.hour("te").alias("hour"))
        .count()
        .groupBy("sas")
        .agg(F.sum("count").alias("records"), by_hour.alias("by_hour"))
        .where(col("records") >= min_records)
        .withColumn("counts", counts)
        .select(
            "sas",
            "records",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("records")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    seed: int = 0,
    max_starts: int = 10,
    max_iterations: int = 1000,
) -> DataFrame:
    """Replace each `profile` with its k-means `cluster_id` and its `distance` from the centroid.

    Raises `RuntimeError` if none of the `max_starts` attempts converges in under `max_iterations`
    with no empty clusters.
    """
    profiles = materialize(profiles)
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    assigned = _assign_clusters(
        profiles, num_clusters, range(seed, seed + max_starts), max_iterations
    )
    centroids = assigned.groupBy("cluster_id").agg(
        array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.join(broadcast(centroids), "cluster_id").select(
        *profiles.drop("profile").columns, "cluster_id", distance.alias("distance")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, seeds: range, max_iterations: int
) -> DataFrame:
    """Fit k-means, retrying with the next seed on non-convergence or, rarely, an empty cluster."""
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    estimator = KMeans(
        k=num_clusters, maxIter=max_iterations, predictionCol="cluster_id"
    )
    for attempt, seed in enumerate(seeds):
        model = estimator.setParams(seed=seed, initSteps=2 + attempt).fit(vectors)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == num_clusters and model.summary.numIter < max_iterations:
            return model.transform(vectors)
    raise RuntimeError(
        f"k-means did not converge to {num_clusters} clusters in {len(seeds)} starts"
    )
