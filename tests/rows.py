"""Helpers for building small test datasets. All names and addresses are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.operators.registry import Registry
from flowloom.schemas import CSV_FIELDS, FLOW_FIELDS, FLOWS, HISTORY, REGISTRY_LINES

DAY = date(2024, 2, 5)
NOON = datetime(2024, 2, 5, 12)
HEADER = ",".join(CSV_FIELDS.names)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_flow(**overrides) -> dict:
    """Build a flow record or history row, applying `overrides` to the default values."""
    start_time = overrides.get("ts", NOON)
    capture = {"router": "r1", "folder": ".", "capture_day": DAY, "slot": "0000"}
    connection = {
        "sa": "192.0.2.1",
        "da": "192.0.2.2",
        "sp": 50000,
        "dp": 443,
        "pr": "TCP",
    }
    other_fields = {
        "td": 0.0,
        "flg": "",
        "fwd": 0,
        "stos": 0,
        "ipkt": 1,
        "ibyt": 100,
        "sas": 1,
        "das": 2,
    }
    return {
        **capture,
        "ts": start_time,
        "te": start_time,
        **connection,
        **other_fields,
        **overrides,
    }


def make_summary_line(**overrides) -> str:
    """Build a summary CSV line, inserting `overrides` without validation or escaping."""
    record = make_flow(**overrides)
    return ",".join(str(record.get(name, "")) for name in FLOW_FIELDS.names)


def make_summary_filename(router: str, capture_day: date = DAY) -> str:
    return f"aggregated_netflow.{router}.{capture_day:%Y%m%d}.csv"


def to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Iterable[dict | tuple], schema: StructType = FLOWS
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def create_flows_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, rows, FLOWS)


def create_history_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, rows, HISTORY)


def create_registry_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    """Build registry rows from (as_number, as_name, country_code[, research_flag]) in line order."""
    return table(
        spark,
        [(line_number, *line) for line_number, line in enumerate(lines)],
        REGISTRY_LINES,
    )


def registry_of(spark: SparkSession, *lines: tuple) -> Registry:
    return Registry.build(create_registry_df(spark, *lines))
