"""Match flows recorded by multiple routers: same connection, start times within a few seconds.

A busy connection has far more matching pairs than records, so both functions avoid generating the
pairs. They use short time buckets, which also reduces skew by spreading a connection across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, when, xxhash64

from flowloom.functions.times import SECOND, floor_to, periods_between, to_micros
from flowloom.operators.lookup import LookupTable
from flowloom.operators.pairs import explode_both_directions
from flowloom.schemas import CONNECTION
from flowloom.session import materialize, write_through

TOLERANCE_SECONDS = 2

# Bucket size as a multiple of the tolerance. One in four records is close enough to a boundary
# to fall into two buckets.
TOLERANCES_PER_BUCKET = 8


def find_cross_router_duplicates(
    flows: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return the `flows` also recorded, within the tolerance, by a router whose name sorts earlier.

    A router's records within twice the tolerance merge into one contiguous interval. Each record is
    range-joined against those intervals, of which a bucket has at most a few per router.
    """
    tolerance = tolerance_seconds * SECOND
    bucket_size = TOLERANCES_PER_BUCKET * tolerance
    ts_micros = to_micros(col("ts"))
    shared_flows = write_through(
        _filter_shared_connections(flows.withColumn("is_new", lit(True)))
    )
    intervals = (
        shared_flows.select(*CONNECTION, "router", ts_micros.alias("at"))
        .groupBy(*CONNECTION, "router", floor_to(col("at"), 2 * tolerance))
        .agg(
            (F.min("at") - tolerance).alias("first"),
            (F.max("at") + tolerance).alias("last"),
        )
        .withColumn(
            "block", explode(periods_between(col("first"), col("last"), bucket_size))
        )
    )
    records = shared_flows.withColumn("at", ts_micros).withColumn(
        "block", floor_to(col("at"), bucket_size)
    )
    join_condition = [
        *(
            col(f"record.{name}") == col(f"span.{name}")
            for name in (*CONNECTION, "block")
        ),
        col("span.router") < col("record.router"),
        col("record.at").between(col("span.first"), col("span.last")),
    ]
    duplicates = records.alias("record").join(
        intervals.alias("span"), join_condition, "left_semi"
    )
    return duplicates.select(*flows.columns)


def count_overlaps(
    flows: DataFrame, is_new: Column, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Count matching record pairs with at least one new record, per pair of interfaces.

    Side a is the router whose name sorts earlier. Each of its records emits an interval start and
    end event; a running sum over those events gives the match count for each record on side b.
    """
    tolerance = tolerance_seconds * SECOND
    bucket_size = TOLERANCES_PER_BUCKET * tolerance
    ts_micros = col("at")
    record_count = col("records")
    bucket_keys = [*CONNECTION, "block"]
    side_a_keys = ["router_a", "in_if_a"]
    observations = materialize(
        _filter_shared_connections(flows.withColumn("is_new", is_new))
        .groupBy(
            *CONNECTION, "router", "in_if", "is_new", to_micros(col("ts")).alias("at")
        )
        .agg(count("*").alias("records"), F.sum("ibyt").alias("ibyt"))
    )

    intervals = observations.withColumnsRenamed(
        {"router": "router_a", "in_if": "in_if_a"}
    ).withColumn(
        "block",
        explode(
            periods_between(ts_micros - tolerance, ts_micros + tolerance, bucket_size)
        ),
    )
    events = intervals.select(
        *bucket_keys,
        *side_a_keys,
        "is_new",
        explode_both_directions(
            at=(ts_micros - tolerance, ts_micros + tolerance + 1),
            opened=(record_count, -record_count),
        ),
    )
    probes = (
        observations.withColumnsRenamed({"router": "router_b", "in_if": "in_if_b"})
        .withColumn("block", floor_to(ts_micros, bucket_size))
        .join(intervals.select(*bucket_keys, *side_a_keys).distinct(), bucket_keys)
        .where(col("router_a") < col("router_b"))
    )
    running_window = Window.partitionBy(*bucket_keys, *side_a_keys).orderBy("at")
    open_count = F.sum("opened").over(running_window)
    new_open_count = F.sum(when(col("is_new"), col("opened"))).over(running_window)
    return (
        events.unionByName(probes, allowMissingColumns=True)
        .withColumn(
            "matched", when(col("is_new"), open_count).otherwise(new_open_count)
        )
        .where(col("router_b").isNotNull() & (col("matched") > 0))
        .groupBy(*side_a_keys, "router_b", "in_if_b")
        .agg(
            F.sum(col("matched") * record_count).alias("matches"),
            F.sum(col("matched") * col("ibyt")).alias("ibyt_b"),
        )
    )


def _filter_shared_connections(flows: DataFrame) -> DataFrame:
    """Drop connections with only one router or no new records, shuffling only hashes to find them."""
    flows = flows.withColumn("connection", xxhash64(*CONNECTION))
    router_hash = xxhash64("router")
    shared_connections = (
        flows.groupBy("connection")
        .agg(
            ((F.min(router_hash) < F.max(router_hash)) & bool_or("is_new")).alias(
                "can_match"
            )
        )
        .where("can_match")
    )
    return LookupTable.of(shared_connections.select("connection")).join_to(
        flows, "connection", "left_semi"
    )
