"""Permanent streaming state, partitioned by day so that a batch reads only the days it affects."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowloom.operators.literals import create_literal_df
from flowloom.session import with_tuning
from flowloom.sources.files import Folder, literal_path

# Once a day has this many parts, the next batch compacts the most recent ones.
MERGE_AT_PARTS = 8


class Part(NamedTuple):
    """A segment of a day partition, covering batch IDs `first` to `last` inclusive."""

    first: int
    last: int


class DailyLog:
    """An append-only log of micro-batches, stored in `<day column>=<day>/batches=<first>-<last>`.

    Each part is published by an atomic rename and supersedes the parts within its batch range.
    A batch replayed after a restart publishes only the days it had not yet committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str,
        order: Sequence[str],
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.day = day
        self.order = order

    def days(self) -> list[date]:
        return self._days_in("")

    def read(self, days: Collection[date], before: int | None = None) -> DataFrame:
        """Read the rows for `days`, optionally limited to batch IDs lower than `before`."""
        return self._scan({day: self._parts(day, before) for day in days})

    def append(self, df: DataFrame, days: Collection[date], batch_id: int) -> None:
        """Append a batch. Every row must belong to one of `days`."""
        to_compact = {
            day: _select_parts_to_compact(self._parts(day, batch_id), batch_id)
            for day in days
        }
        df = df.select(*self.schema.names).union(self._scan(to_compact))
        with self.folder.staging() as staging:
            with with_tuning(df.sparkSession):
                sorted_df = df.sortWithinPartitions(self.day, *self.order)
                sorted_df.write.partitionBy(self.day).parquet(self.folder / staging)
            for day in self._days_in(staging):
                first_batch_id = (
                    to_compact[day][0].first if to_compact[day] else batch_id
                )
                part_path = self._name(day, Part(first_batch_id, batch_id))
                if not self.folder.exists(part_path):
                    self.folder.publish(f"{staging}/{self.day}={day}", part_path)

    def _days_in(self, subfolder: str) -> list[date]:
        names = self.folder.names(subfolder, f"{self.day}=")
        return [date.fromisoformat(name.partition("=")[2]) for name in names]

    def _name(self, day: date, part: Part) -> str:
        return f"{self.day}={day}/batches={part.first:09d}-{part.last:09d}"

    def _parts(self, day: date, before: int | None) -> list[Part]:
        """Return the parts that have not been superseded, oldest first."""
        names = self.folder.names(f"{self.day}={day}", "batches=")
        all_parts = [
            Part(*map(int, name.partition("=")[2].split("-"))) for name in names
        ]
        live_parts = []
        for part in sorted(all_parts, key=lambda part: -part.last):
            if before is None or part.last < before:
                live_parts.insert(0, part)
                before = part.first
        return live_parts

    def _scan(self, parts: dict[date, list[Part]]) -> DataFrame:
        paths = [
            self.folder / self._name(day, part) for day in parts for part in parts[day]
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*map(literal_path, paths)).select(*self.schema.names)


def _select_parts_to_compact(parts: list[Part], batch_id: int) -> list[Part]:
    """Return the most recent parts to compact, once there are at least `MERGE_AT_PARTS`.

    Older parts that span more batches than followed them are skipped to limit write amplification.
    """
    if len(parts) < MERGE_AT_PARTS:
        return []
    eligible = (
        i
        for i, part in enumerate(parts)
        if part.last - part.first < batch_id - part.last
    )
    return parts[next(eligible, len(parts)) :]
