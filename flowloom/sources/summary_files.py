"""Summary CSV files, either cached by the daily job or delivered by external sources."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from flowloom.functions.file_names import (
    PREFIX,
    day_of,
    extract_router_day,
    source_file_name,
    source_file_mtime,
    summary_file_name,
)
from flowloom.functions.times import seconds_between
from flowloom.operators.literals import create_literal_df
from flowloom.operators.lookup import LookupTable
from flowloom.schemas import CSV_FIELDS, FLOW_FIELDS, HISTORY, TEXT, build_schema
from flowloom.sources.files import Folder
from flowloom.sources.streams import file_stream
from flowloom.sources.tables import Table
from flowloom.sources.text_files import CSV_READING, write_csv_files

SUMMARY_GLOB = f"{PREFIX}.*.csv"
FILE_NAMES = build_schema(("file_name", TEXT))


class SummaryCache:
    """A cache of one summary file per router-day, used to avoid recomputation.

    Like all stored data, files are soft-deleted: a file listed in `discarded` is hidden from all
    jobs, is regenerated by the next run, and may be expired by a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.discarded = Table(spark, f"{path}/_discarded", FILE_NAMES)

    def names(self) -> DataFrame:
        """Return the `file_name` of every cached file without reading its contents."""
        if not Folder(self.spark, self.path).exists():
            return create_literal_df(self.spark, [], FILE_NAMES)
        files_df = self.spark.read.format("binaryFile").load(self.path)
        names_df = files_df.select(source_file_name().alias("file_name"))
        if not self.discarded.exists():
            return names_df
        return names_df.join(self.discarded.read(), "file_name", "left_anti")

    def discard(self, condition: Column) -> None:
        """Atomically soft-delete the files whose `file_name` matches `condition`."""
        names_df = self.names().where(condition)
        if not names_df.isEmpty():
            self.discarded.replace(self.discarded.read().union(names_df))

    def write(self, summaries_df: DataFrame, router_days_df: DataFrame) -> None:
        """Write one file per router-day, sorted by `place`, with all 48 fields.

        Fields that don't apply to aggregated flows, such as addresses and ports, are left empty.
        """
        output_df = summaries_df.withColumns(
            {
                "file_name": summary_file_name(),
                "line_no": col("place"),
                "td": seconds_between(col("ts"), col("te")).cast("decimal(18,3)"),
            }
        )
        available_columns = set(output_df.columns)
        fields = [
            expr(
                f"CAST({name if name in available_columns else 'NULL'} AS string) AS {name}"
            )
            for name in FLOW_FIELDS.names
        ]
        files_df = router_days_df.select(summary_file_name().alias("file_name"))
        write_csv_files(files_df, output_df, CSV_FIELDS.names, fields, self.path)
        if self.discarded.exists():
            self.discarded.replace(
                self.discarded.read().join(files_df, "file_name", "left_anti")
            )

    def read(self, file_lookup: LookupTable, days: Collection[date]) -> DataFrame:
        """Read the files in `file_lookup` as history rows, numbered within each file by `place`.

        Only files whose names match one of `days` are scanned. A corrupt record in a requested
        file fails the job.
        """
        if not days:
            return create_literal_df(self.spark, [], HISTORY).withColumn(
                "place", lit(0)
            )
        reader = self.spark.read.schema(
            StructType([*CSV_FIELDS, *build_schema(("damage", TEXT))])
        )
        options = {
            "pathGlobFilter": SUMMARY_GLOB,
            "columnNameOfCorruptRecord": "damage",
        }
        parsed_df = (
            reader.options(**CSV_READING, **options)
            .csv(self.path)
            .where(day_of(col("_metadata.file_name")).isin(list(days)))
            .select("*", source_file_name(), monotonically_increasing_id())
            .toDF(*FLOW_FIELDS.names, "damage", "file_name", "position")
        )
        position = when(col("damage").isNull(), col("position")).otherwise(
            raise_error(concat(lit("damaged line in "), "file_name"))
        )
        row_number = F.row_number().over(
            Window.partitionBy("file_name").orderBy(position)
        )
        return (
            file_lookup.join_to(parsed_df, "file_name", "left_semi")
            .withColumns(extract_router_day(col("file_name")))
            .select(*HISTORY.names, row_number.alias("place"))
        )


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read delivered summary files as raw lines; `paths` may be files, folders or globs.

    Files can be truncated or concatenated, and a CSV reader would pad or truncate lines with the
    wrong field count. Reading text lets lines be validated before parsing with the 48-field schema.
    """
    return _with_file_metadata(
        spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    )


def watch_deliveries(
    spark: SparkSession, inbox: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Streaming version of `read_deliveries`. Picks up every `*.csv` file, regardless of age."""
    reader = file_stream(spark, files_per_batch)
    return _with_file_metadata(
        reader.text(
            inbox, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        source_file_name().alias("file_name"),
        source_file_mtime().alias("delivered_at"),
        col("_metadata.file_path").alias("file_path"),
        col("value").alias("line_text"),
    )
