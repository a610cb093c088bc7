"""Sessionize flow records to reconstruct transfers that exporters split across records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, xxhash64

from flowloom.functions.times import SECOND, floor_to, from_micros, to_micros
from flowloom.functions.volumes import estimated_bytes
from flowloom.operators.lookup import LookupTable
from flowloom.schemas import CONNECTION
from flowloom.settings import NOISE_THRESHOLD, SAMPLING_RATE

TRANSFER_KEY = ("router", *CONNECTION)


def large_transfers(
    flows: DataFrame,
    min_bytes: int = NOISE_THRESHOLD,
    max_gap_seconds: int = 60,
    sampling_rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Sessionize flows by connection and return the transfers of at least `min_bytes`.

    A gap longer than `max_gap_seconds` starts a new transfer. Records that start in the same time
    bucket of that width always belong to the same transfer, so they are pre-aggregated. This leaves
    at most one row per connection and bucket, regardless of the record count.
    """
    max_gap_micros = max_gap_seconds * SECOND
    started = col("started")
    window = Window.partitionBy(*TRANSFER_KEY).orderBy("started")
    latest_end = F.max("ended").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        _filter_heavy_connections(flows, min_bytes, sampling_rate)
        .withColumns(
            {
                "started": to_micros(col("ts")),
                "ended": to_micros(greatest("ts", "te")),
                "records": lit(1),
                "bytes": col("ibyt") * sampling_rate,
            }
        )
        .groupBy(*TRANSFER_KEY, floor_to(started, max(max_gap_micros, 1)))
        .agg(*_transfer_aggregates())
        .withColumn("follows_pause", started > latest_end + max_gap_micros)
        .withColumn("transfer", count_if("follows_pause").over(window))
        .groupBy(*TRANSFER_KEY, "transfer")
        .agg(*_transfer_aggregates())
        .where(col("bytes") >= min_bytes)
        .withColumns({name: from_micros(col(name)) for name in ("started", "ended")})
        .drop("transfer")
    )


def _transfer_aggregates() -> list[Column]:
    return [
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("records").alias("records"),
        F.max("sas").alias("sas"),
        F.max("das").alias("das"),
        F.sum("bytes").alias("bytes"),
    ]


def _filter_heavy_connections(
    flows: DataFrame, min_bytes: int, sampling_rate: int
) -> DataFrame:
    """Drop connections totalling less than `min_bytes`, shuffling only a hash and a sum.

    This removes nearly all connections. Hash collisions can only cause false positives.
    """
    if min_bytes <= 0:
        return flows
    flows = flows.withColumn("connection", xxhash64(*TRANSFER_KEY))
    candidates = (
        flows.where(col("ibyt") > 0)
        .groupBy("connection")
        .agg(estimated_bytes(sampling_rate).alias("bytes"))
        .where(col("bytes") >= min_bytes)
    )
    return LookupTable.of(candidates.select("connection")).join_to(
        flows, "connection", "left_semi"
    )
