"""Flow record storage: a capture archive partitioned by router and day, or a Parquet table."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit
from pyspark.sql.types import StructType

from flowloom.days import DayRange
from flowloom.functions.volumes import coalesce_zero
from flowloom.operators.captures import FIRST_SLOT, FOLDER_DAY, is_used_folder
from flowloom.operators.literals import create_literal_df
from flowloom.operators.lookup import LookupTable
from flowloom.schemas import (
    ARCHIVED_CAPTURES,
    CAPTURE_FILE,
    FLOWS,
    QUARANTINED_LINES,
    TIME,
)
from flowloom.session import with_tuning
from flowloom.sources.files import Folder, literal_path
from flowloom.sources.tables import GroupedTable, KeyedTable

# Characters that Spark escapes in partition folder names.
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


class Captures(ABC):
    """A snapshot of the available captures, with record counts per folder and day."""

    def __init__(self, listing_df: DataFrame, records: Column):
        self.spark = listing_df.sparkSession
        stats_df = listing_df.groupBy(*FOLDER_DAY).agg(
            records.alias("records"),
            bool_or(col("slot") == FIRST_SLOT).alias("has_first_slot"),
        )
        self._folder_days = LookupTable.of(
            stats_df.withColumn("is_used", is_used_folder())
        )

    @cached_property
    def routers(self) -> list[str]:
        """Sorted router names. Safe to collect, as their number is independent of traffic."""
        return sorted(self._folder_days.rows.agg(collect_set("router")).first()[0])

    def router_days(
        self, routers: Sequence[str] | None = None, days: DayRange | None = None
    ) -> LookupTable:
        """Return matching router-days with their used `folder`, `records` and `has_first_slot`.

        Passing None for `routers` or `days` disables that filter.
        """
        condition = col("is_used") & (lit(True) if days is None else days.covers())
        if routers is not None:
            condition &= col("router").isin(list(routers))
        return self._folder_days.view(lambda df: df.where(condition).drop("is_used"))

    @abstractmethod
    def read(self, router_days: LookupTable, days: DayRange | None = None) -> DataFrame:
        """Read the flow records for `router_days`, which must all fall within `days`."""


class TableCaptures(Captures):
    """Captures backed by a flow table.

    A single column-pruned scan finds the routers, folders and complete days.
    """

    def __init__(self, flows: DataFrame):
        super().__init__(flows, count("*"))
        self._flows = flows

    def read(self, router_days: LookupTable, days: DayRange | None = None) -> DataFrame:
        flows = self._flows if days is None else self._flows.where(days.covers())
        return router_days.join_to(flows, FOLDER_DAY, "left_semi").select(*FLOWS.names)


class Archive:
    """Captures in `records/batch=.../router=.../folder=.../capture_day=...`, and their `catalog`.

    A capture becomes visible only when the catalog references its batch. Readers never see a
    partial write, and a later delivery replaces the capture atomically.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.records = f"{base}/records"
        self.catalog = KeyedTable(
            spark, f"{base}/catalog", ARCHIVED_CAPTURES, CAPTURE_FILE.names
        )
        self.quarantine = GroupedTable(
            spark, f"{base}/quarantine", QUARANTINED_LINES, ["file_name"]
        )

    def replace(self, captures: DataFrame, flows: DataFrame) -> DataFrame:
        """Replace the records of `captures` with `flows` and return the new catalog entries.

        `captures` must include `delivered_at` and `checksum`. A capture may have no records.
        """
        batch_id = uuid.uuid4().hex
        path = f"{self.records}/batch={batch_id}"
        # Rebalance so that small router-days get one file and skewed ones are split across tasks.
        rebalanced_df = flows.select(*FLOWS.names).hint("rebalance", *FOLDER_DAY)
        with with_tuning(flows.sparkSession):
            rebalanced_df.write.partitionBy(*FOLDER_DAY).parquet(path)
        counts_df = flows.groupBy(*CAPTURE_FILE.names).count()
        entries_df = captures.join(counts_df, CAPTURE_FILE.names, "left")
        batch_columns = {"records": coalesce_zero("count"), "batch": lit(batch_id)}
        return self.catalog.upsert(entries_df.withColumns(batch_columns))

    def read(self, entries_df: DataFrame | None = None) -> DataFrame:
        """Read the records for the given catalog entries, or for all captures by default.

        Only matching partitions are scanned, so the cost per day is independent of archive size.
        """
        join_keys = ["batch", *CAPTURE_FILE.names]
        entries_df = self.catalog.read() if entries_df is None else entries_df
        capture_lookup = LookupTable.of(
            entries_df.where("records > 0").select(*join_keys)
        )
        partitions = capture_lookup.rows.drop("slot").distinct().collect()
        if not partitions:
            return create_literal_df(self.spark, [], FLOWS)
        paths = [
            "/".join([self.records, *map(_partition_folder_name, join_keys, row)])
            for row in partitions
        ]
        reader = self.spark.read.schema(
            StructType([*FLOWS, ARCHIVED_CAPTURES["batch"]])
        )
        records_df = reader.option("basePath", self.records).parquet(
            *map(literal_path, paths)
        )
        return capture_lookup.join_to(records_df, join_keys, "left_semi").select(
            *FLOWS.names
        )


class ArchivedCaptures(Captures):
    """Captures backed by an archive.

    The listing comes from the catalog, so it includes empty captures and scans no flow records.
    """

    def __init__(self, archive: Archive):
        self._archive = archive
        self.catalog = archive.catalog.read()
        super().__init__(self.catalog, F.sum("records"))

    def read(self, router_days: LookupTable, days: DayRange | None = None) -> DataFrame:
        return self._archive.read(
            router_days.join_to(self.catalog, FOLDER_DAY, "left_semi")
        )


def open_captures(spark: SparkSession, base: str) -> Captures:
    """Open `base` as an `Archive` if it has a catalog, otherwise as a Parquet flow table."""
    if Folder(spark, base).exists("catalog"):
        return ArchivedCaptures(Archive(spark, base))
    return TableCaptures(spark.read.schema(FLOWS).parquet(base))


def read_captures(
    spark: SparkSession,
    base: str,
    routers: Sequence[str] | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Read records from the used folder of the given routers and capture days; None means all."""
    captures = open_captures(spark, base)
    return captures.read(captures.router_days(routers, days), days)


def store_captures(flows: DataFrame, base: str) -> DataFrame:
    """Upsert complete captures from a flow table into the archive and return the new entries.

    Captures already archived with the same checksum and record count are skipped.
    """
    archive = Archive(flows.sparkSession, base)
    join_keys = [*CAPTURE_FILE.names, "checksum"]
    incoming_df = flows.groupBy(*CAPTURE_FILE.names).agg(
        count("*").alias("records"), F.sum(F.hash(*FLOWS.names)).alias("checksum")
    )
    changed = LookupTable.of(
        incoming_df.join(archive.catalog.read(), [*join_keys, "records"], "left_anti")
    )
    captures = changed.rows.select(
        *join_keys, lit(None).cast(TIME).alias("delivered_at")
    )
    return archive.replace(
        captures, changed.join_to(flows, CAPTURE_FILE.names, "left_semi")
    )


def _partition_folder_name(column: str, value: object) -> str:
    escaped = re.sub(
        PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{column}={escaped}"
