"""Streaming jobs for duplicate traffic: redelivered records and flows observed by two routers.

Both jobs must retain every record indefinitely. That state is as large as the captures themselves,
too large for Spark's state store, so they read back stored rows for the days a batch affects.
"""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    create_map,
    explode,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowloom.functions.times import (
    HOUR,
    SECOND,
    floor_to,
    from_micros,
    periods_between,
    to_micros,
)
from flowloom.operators.sightings import TOLERANCE_SECONDS, count_overlaps
from flowloom.schemas import (
    CONNECTION,
    DATE,
    FLOWS,
    LONG,
    ROUTER_DAY,
    TEXT,
    build_schema,
)
from flowloom.session import with_tuning
from flowloom.sources.daily_log import DailyLog
from flowloom.sources.tables import SummedTable
from flowloom.streaming.job import StreamJob

OBSERVATION_COLUMNS = (*CONNECTION, "router", "in_if", "ts", "ibyt")
OBSERVATIONS = StructType(
    [
        *(FLOWS[name] for name in OBSERVATION_COLUMNS),
        *build_schema(("hour", LONG), ("day", DATE)),
    ]
)
OVERLAPS = build_schema(
    ("router_a", TEXT),
    ("in_if_a", LONG),
    ("router_b", TEXT),
    ("in_if_b matches ibyt_b", LONG),
)

# Approximate limit on the distinct records one task holds in memory to deduplicate and sort.
RECORDS_PER_TASK = 200_000

SMALL_PARTITION_SETTINGS = {
    # A task that shuffles to over 200 partitions buffers all its input, at ten times the file size.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Lowered proportionally, so a task still reads the usual number of small files.
    "spark.sql.files.openCostInBytes": "512k",
}


class UniqueFlows(StreamJob):
    """Deduplicates records and stores them as Parquet, partitioned by day, in `<folder>/flows`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.flows = DailyLog(
            spark, f"{folder}/flows", FLOWS, "capture_day", order=["slot"]
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, applying any `SMALL_PARTITION_SETTINGS` not already set on the session.

        They stay set because each batch sizes its scans from the caller's session, not the stream's.
        """
        for name, value in SMALL_PARTITION_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, value))
        return super().start(stream_df, interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then revert the `SMALL_PARTITION_SETTINGS`."""
        with with_tuning(self.spark, SMALL_PARTITION_SETTINGS):
            return super().catch_up(stream_df)

    def stored(self) -> DataFrame:
        return self.flows.read(self.flows.days())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Append new records. Duplicates share a day and slot, so other stored rows are skipped."""
        day_stats = (
            batch.groupBy("capture_day")
            .agg(F.count("*"), collect_set("slot"))
            .collect()
        )
        day_counts = Counter({day: count for day, count, _ in day_stats})
        days = list(day_counts)
        slots = {slot for _, _, day_slots in day_stats for slot in day_slots}
        if not days:
            return
        existing = self.flows.read(days, before=batch_id).where(col("slot").isin(slots))
        day_counts.update(dict(existing.groupBy("capture_day").count().collect()))
        combined = batch.withColumn("is_known", lit(False)).unionByName(
            existing.withColumn("is_known", lit(True))
        )
        new_records = (
            _repartition_by_day_size(combined, day_counts)
            .groupBy("task", *FLOWS.names)
            .agg(bool_or("is_known").alias("is_known"))
            .where(~col("is_known"))
        )
        self.flows.append(new_records, days, batch_id)

    def result(self) -> DataFrame:
        """Return the stored record count and unscaled bytes per router-day."""
        per_day = self.stored().groupBy(*ROUTER_DAY)
        return per_day.agg(F.count("*").alias("records"), F.sum("ibyt").alias("ibyt"))


def _repartition_by_day_size(flows: DataFrame, day_counts: Counter[date]) -> DataFrame:
    """Repartition by a `task` ID that colocates duplicates, balanced using per-day row counts.

    Days map to consecutive position ranges, and a record's hash gives its offset within its day.
    Positions are split into equal partitions, so a skewed day is spread over many tasks, while a
    small one is not split into many files.
    """
    total = day_counts.total()
    parallelism = flows.sparkSession.sparkContext.defaultParallelism
    partition_size = min(RECORDS_PER_TASK, math.ceil(total / parallelism))

    def lookup_by_day(values: Iterable[int]) -> Column:
        entries = (lit(value) for entry in zip(day_counts, values) for value in entry)
        return create_map(*entries)[col("capture_day")]

    day_offset = lookup_by_day(accumulate(day_counts.values(), initial=0))
    position = day_offset + pmod(
        xxhash64(*FLOWS.names), lookup_by_day(day_counts.values())
    )
    with_task_id = flows.withColumn("task", (position / partition_size).cast("int"))
    return with_task_id.repartitionById(math.ceil(total / partition_size), "task")


class RouterOverlap(StreamJob):
    """Counts how often each pair of interfaces on different routers observed the same flow.

    Each batch is matched against itself and earlier observations, and its matches are added to the
    counts.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_seconds: int = TOLERANCE_SECONDS,
    ):
        super().__init__(spark, folder)
        self.seen = DailyLog(
            spark, f"{folder}/sightings", OBSERVATIONS, "day", order=["hour"]
        )
        self.overlaps = SummedTable(
            spark, f"{folder}/overlaps", OVERLAPS, OVERLAPS.names[:4]
        )
        self.tolerance_seconds = tolerance_seconds

    def transform(self, stream_df: DataFrame) -> DataFrame:
        periods = {
            "hour": floor_to(to_micros(col("ts")), HOUR),
            "day": col("ts").cast("date"),
        }
        return stream_df.select(*OBSERVATION_COLUMNS).withColumns(periods)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        hours, days = self._within_reach(batch)
        existing = self.seen.read(days, before=batch_id).where(col("hour").isin(hours))
        candidates = batch.withColumn("batch_id", lit(batch_id)).unionByName(
            existing, True
        )
        new_overlaps = count_overlaps(
            candidates, isnotnull("batch_id"), self.tolerance_seconds
        )
        self.overlaps.add(new_overlaps, f"batch-{batch_id}")
        self.seen.append(batch.hint("rebalance", "day"), days, batch_id)

    def result(self) -> DataFrame:
        return self.overlaps.read()

    def _within_reach(self, batch: DataFrame) -> tuple[list[int], list[date]]:
        """Return the hours and days within the match tolerance of any observation in the batch."""
        ts = to_micros(col("ts"))
        tolerance = self.tolerance_seconds * SECOND
        hour = explode(periods_between(ts - tolerance, ts + tolerance, HOUR)).alias(
            "hour"
        )
        day = from_micros(col("hour")).cast("date")
        return batch.select(hour).agg(collect_set("hour"), collect_set(day)).first()
