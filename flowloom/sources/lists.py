"""Readers for small, manually maintained configuration lists."""

from pyspark.sql import DataFrame, SparkSession

from flowloom.schemas import INTERFACE_FILTERS


def read_list(spark: SparkSession, path: str) -> list[str]:
    """Read one label or keyword per non-empty line of a text file, preserving order."""
    row = spark.read.text(path, wholetext=True).first()
    return [line for line in row.value.splitlines() if line] if row else []


def read_interface_filters(spark: SparkSession, path: str) -> DataFrame:
    """Read interface filters from a CSV file with the header `router,if_index`."""
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
    return reader.csv(path, INTERFACE_FILTERS)
