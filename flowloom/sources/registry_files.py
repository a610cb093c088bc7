"""Readers for the public and private CSV files used to build the AS registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    raise_error,
    struct,
)

from flowloom.sources.files import Folder
from flowloom.sources.text_files import CSV_READING

COLUMNS = ("as_number", "as_name", "country_code", "research_flag")


def read_registry_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read registry lines from a CSV file with a header, or from a folder of such files.

    The four `COLUMNS` are selected by name and others are ignored. `line_no` sorts by file path,
    then line position. A line without an integer AS number fails the job rather than being
    silently dropped.
    """
    lines_df = spark.read.options(**CSV_READING, enforceSchema=False).csv(path)
    as_number = coalesce(
        col("as_number").cast("long"), raise_error(f"a line of {path} has no AS number")
    )
    return lines_df.select(
        struct("_metadata.file_path", monotonically_increasing_id()).alias("line_no"),
        as_number.alias("as_number"),
        *COLUMNS[1:],
    )


def read_optional_registry_lines(
    spark: SparkSession, path: str | None
) -> DataFrame | None:
    """Read registry lines, or return None if `path` is None or does not exist."""
    if path is None or not Folder(spark, path).exists():
        return None
    return read_registry_lines(spark, path)
