"""Streaming alerts that late records can revise: high-volume AS pairs and router capture gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from flowloom.functions.times import MINUTE, floor_to, seconds_between, to_micros
from flowloom.functions.volumes import estimated_bytes
from flowloom.schemas import AS_PAIR, DATE, LONG, TEXT, TIME, build_schema
from flowloom.session import release, write_through
from flowloom.settings import NOISE_THRESHOLD, SAMPLING_RATE
from flowloom.sources.daily_log import DailyLog
from flowloom.sources.tables import KeyedTable
from flowloom.streaming.job import StreamJob
from flowloom.streaming.totals import RunningTotals

ALERTS = build_schema(
    ("sas das", LONG), ("crossed_on", DATE), ("bytes_then bytes", LONG)
)
DAILY_VOLUMES = build_schema(
    ("sas das", LONG), ("capture_day", DATE), ("bytes batch_id", LONG)
)


def threshold_crossings(
    totals: DataFrame, recent_volumes: DataFrame, min_bytes: int
) -> DataFrame:
    """Return each AS pair's total `bytes` and first `crossing` of `min_bytes` in `recent_volumes`.

    A day's cumulative sum is the total minus all later days, so earlier days aren't needed.
    """
    newest_first = Window.partitionBy(*AS_PAIR).orderBy(desc("capture_day"))
    cumulative_bytes = (
        col("bytes") - F.sum("day_bytes").over(newest_first) + col("day_bytes")
    )
    crossing = struct(col("capture_day").alias("crossed_on"), "bytes_then")
    return (
        totals.join(
            recent_volumes.withColumnRenamed("bytes", "day_bytes"), list(AS_PAIR)
        )
        .withColumn("bytes_then", cumulative_bytes)
        .groupBy(*AS_PAIR, "bytes")
        .agg(F.min(when(col("bytes_then") >= min_bytes, crossing)).alias("crossing"))
    )


class ThresholdAlerts(StreamJob):
    """Maintains one alert per AS pair whose cumulative traffic has reached `min_bytes`.

    Volumes are stored per day, so a late record can move an alert to an earlier day. A batch cannot
    affect days before its earliest one, so it only reads volumes from that day onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = NOISE_THRESHOLD,
        rate: int = SAMPLING_RATE,
    ):
        super().__init__(spark, folder)
        self.volumes = DailyLog(
            spark, f"{folder}/volumes", DAILY_VOLUMES, "capture_day", AS_PAIR
        )
        self.alerts = KeyedTable(spark, f"{folder}/alerts", ALERTS, AS_PAIR)
        self.min_bytes = min_bytes
        self.rate = rate

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate bytes per AS pair and day, with the pair's overall total under a null day."""
        rollup_day = explode(array("capture_day", lit(None)))
        pairs = stream_df.dropna(subset=list(AS_PAIR)).withColumn(
            "capture_day", rollup_day
        )
        return pairs.groupBy(*AS_PAIR, "capture_day").agg(
            estimated_bytes(self.rate).alias("bytes")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch = write_through(batch.withColumn("batch_id", lit(batch_id).cast("long")))
        days = batch.agg(collect_set("capture_day")).first()[0]
        if not days:
            return
        self.volumes.append(
            batch.dropna().hint("rebalance", "capture_day"), days, batch_id
        )
        earliest_day = min(days)
        recent_volumes = (
            self.volumes.read(
                [day for day in self.volumes.days() if day >= earliest_day]
            )
            .groupBy(*AS_PAIR, "capture_day")
            .agg(max_by("bytes", "batch_id").alias("bytes"))
        )
        totals = batch.where("capture_day IS NULL").select(*AS_PAIR, "bytes")
        existing_alerts = self.result().select(
            *AS_PAIR, struct("crossed_on", "bytes_then").alias("former")
        )
        unaffected_crossing = when(
            col("former.crossed_on") < earliest_day, col("former")
        )
        self.alerts.upsert(
            threshold_crossings(totals, recent_volumes, self.min_bytes)
            .join(existing_alerts, list(AS_PAIR), "left")
            .where("crossing IS NOT NULL OR former IS NOT NULL")
            .withColumn("crossing", coalesce(unaffected_crossing, "crossing"))
            .select(*AS_PAIR, "crossing.*", "bytes")
        )
        release(batch)

    def result(self) -> DataFrame:
        """Return the active alerts. Alerts retracted by a correction have a null `crossed_on`."""
        return self.alerts.read().where("crossed_on IS NOT NULL")


class CaptureGaps(RunningTotals):
    """Detects gaps longer than `max_silence_minutes` with no records received from a router.

    Such a gap cannot fit inside a period of that length, so the state holds only the first and last
    receive time per period: a few dozen rows per router and day, regardless of traffic volume.
    """

    schema = build_schema(("router", TEXT), ("period", LONG), ("first last", TIME))
    key = ("router", "period")

    def __init__(self, spark: SparkSession, folder: str, max_silence_minutes: int = 30):
        super().__init__(spark, folder)
        self.max_silence_minutes = max_silence_minutes

    def transform(self, stream_df: DataFrame) -> DataFrame:
        period = floor_to(to_micros(col("tr")), self.max_silence_minutes * MINUTE)
        return (
            stream_df.where(col("tr").isNotNull())
            .groupBy("router", period.alias("period"))
            .agg(F.min("tr").alias("first"), F.max("tr").alias("last"))
        )

    def result(self) -> DataFrame:
        previous_end = lag("last").over(Window.partitionBy("router").orderBy("period"))
        return (
            self.totals.read()
            .select(
                "router", previous_end.alias("gap_start"), col("first").alias("gap_end")
            )
            .withColumn(
                "gap_seconds", seconds_between(col("gap_start"), col("gap_end"))
            )
            .where(col("gap_seconds") > 60 * self.max_silence_minutes)
        )
