"""Streaming aggregations over flows. Each batch upserts only the rows that it changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from flowloom.functions.volumes import estimated_bytes
from flowloom.operators.registry import Registry
from flowloom.operators.summaries import SUMMARY_COLUMNS, SUMMARY_KEY, aggregate_flows
from flowloom.schemas import DOUBLE, FLOWS, LONG, TEXT, TIME, build_schema
from flowloom.settings import SAMPLING_RATE
from flowloom.sources.tables import KeyedTable
from flowloom.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """A streaming aggregation upserted into the `totals` table.

    Each updated row holds the full total rather than an increment, so writes are idempotent.
    """

    schema: StructType
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = KeyedTable(spark, f"{folder}/totals", self.schema, self.key)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch)

    def result(self) -> DataFrame:
        return self.totals.read()


class DailySummaries(RunningTotals):
    """Aggregates flows per router-day, exporter and AS pair. A late record updates its own day."""

    schema = StructType([FLOWS[name] for name in SUMMARY_COLUMNS])
    key = SUMMARY_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_flows(stream_df).select(*SUMMARY_COLUMNS)


class ResearchHourly(RunningTotals):
    """Aggregates traffic between research networks by source institution and flow end hour."""

    schema = build_schema(
        ("hour_start", TIME), ("label", TEXT), ("records bytes largest_ibyt", LONG)
    )
    key = ("hour_start", "label")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry,
        rate: int = SAMPLING_RATE,
    ):
        super().__init__(spark, folder)
        self.research = registry.research_only().keeping("label")
        self.rate = rate

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            self.research.name_ends(stream_df.select("sas", "das", "te", "ibyt"))
            .groupBy(F.window("te", "1 hour"), col("src").alias("label"))
            .agg(
                count("*").alias("records"),
                estimated_bytes(self.rate).alias("bytes"),
                F.max("ibyt").alias("largest_ibyt"),
            )
            .withColumn("hour_start", col("window.start"))
        )


class SlidingRates(RunningTotals):
    """Computes each router's traffic and bit rate over sliding windows."""

    schema = build_schema(
        ("router", TEXT),
        ("period_start", TIME),
        ("records bytes", LONG),
        ("bps", DOUBLE),
    )
    key = ("router", "period_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_minutes: int = 60,
        step_minutes: int = 15,
        rate: int = SAMPLING_RATE,
    ):
        super().__init__(spark, folder)
        self.period_minutes = period_minutes
        self.step_minutes = step_minutes
        self.rate = rate

    def transform(self, stream_df: DataFrame) -> DataFrame:
        window = F.window(
            "te", f"{self.period_minutes} minutes", f"{self.step_minutes} minutes"
        )
        return (
            stream_df.groupBy("router", window)
            .agg(count("*").alias("records"), estimated_bytes(self.rate).alias("bytes"))
            .withColumn("period_start", col("window.start"))
            .withColumn("bps", col("bytes") * 8.0 / (60 * self.period_minutes))
        )
