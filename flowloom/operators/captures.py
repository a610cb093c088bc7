"""Source folder selection and daily completeness checks for raw flow records.

A router with an `ipv4` folder is read only from that folder; other routers are read from their
root folder. A day is considered incomplete if its first five-minute capture is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    when,
)

from flowloom.days import DayRange
from flowloom.functions.file_names import summary_file_name
from flowloom.functions.volumes import total_if
from flowloom.operators.literals import create_literal_df
from flowloom.operators.lookup import LookupTable
from flowloom.schemas import ROUTER_DAY, TEXT, build_schema

IPV4_FOLDER = "ipv4"
ROUTER_ROOT_FOLDER = "."
FIRST_SLOT = "0000"
FOLDER_DAY = ("router", "folder", "capture_day")


def is_used_folder() -> Column:
    """Return whether the folder is the router's source folder, which is the same for all days.

    Expects one row per router, folder and day.
    """
    has_ipv4 = bool_or(col("folder") == IPV4_FOLDER).over(Window.partitionBy("router"))
    return col("folder") == when(has_ipv4, IPV4_FOLDER).otherwise(ROUTER_ROOT_FOLDER)


def summarize_folder_days(flows: DataFrame) -> DataFrame:
    """Aggregate flows by router, folder and day, flagging source folders with `is_used`."""
    return (
        flows.groupBy(*FOLDER_DAY)
        .agg(
            count("*").alias("records"),
            F.sum("ibyt").alias("ibyt"),
            count_distinct("slot").alias("slots"),
            bool_or(col("slot") == FIRST_SLOT).alias("has_first_slot"),
        )
        .withColumn("is_used", is_used_folder())
    )


def router_days(flows: DataFrame) -> DataFrame:
    """Return the source folder's `records`, `slots` and `has_first_slot` per captured router-day."""
    is_used = col("is_used")
    return (
        summarize_folder_days(flows)
        .groupBy(*ROUTER_DAY)
        .agg(
            total_if(is_used, "records").alias("records"),
            total_if(is_used, "slots").alias("slots"),
            bool_or(is_used).alias("has_data"),
            bool_or(is_used & col("has_first_slot")).alias("has_first_slot"),
        )
    )


def coverage(
    flows: DataFrame, days: DayRange, routers: Sequence[str] | None = None
) -> DataFrame:
    """Return `router_days` for every day in the range, including days without captures."""
    expected_routers = flows.select("router").distinct() if routers is None else routers
    return fill_missing_router_days(router_days(flows), days, expected_routers)


def fill_missing_router_days(
    daily_stats: DataFrame, days: DayRange, routers: DataFrame | Sequence[str]
) -> DataFrame:
    """Return one row per router and day, filling gaps in `daily_stats` with 0 and false."""
    if not isinstance(routers, DataFrame):
        routers = create_literal_df(
            daily_stats.sparkSession, zip(set(routers)), build_schema(("router", TEXT))
        )
    date_spine = routers.withColumn("capture_day", explode(days.as_array()))
    return (
        date_spine.join(daily_stats, list(ROUTER_DAY), "left").fillna(0).fillna(False)
    )


def find_unloaded_router_days(flows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return captured router-days with no summary in the ledger, flagging those `ready` for one."""
    return (
        router_days(flows)
        .withColumn("file_name", summary_file_name())
        .join(ledger.select("file_name").distinct(), "file_name", "left_anti")
        .select(
            *ROUTER_DAY, "file_name", "records", col("has_first_slot").alias("ready")
        )
    )


def filter_by_interface(flows: DataFrame, filters: DataFrame) -> DataFrame:
    """Keep flows received on an allowed interface. Routers not in `filters` keep all their flows."""
    allowed_interfaces = LookupTable.of(
        filters.groupBy("router").agg(collect_set("if_index").alias("listed"))
    )
    return (
        allowed_interfaces.join_to(flows, "router", "left")
        .where(col("listed").isNull() | array_contains("listed", col("in_if")))
        .select(*flows.columns)
    )
