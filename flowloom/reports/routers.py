"""Throughput and capture delay reports for routers and their interfaces, from raw flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    least,
    row_number,
    to_date,
    when,
)

from flowloom.days import DayRange
from flowloom.functions.times import (
    HOUR,
    SECOND,
    from_micros,
    periods_between,
    seconds_between,
    to_micros,
)
from flowloom.functions.volumes import safe_divide, total_if, estimated_bytes
from flowloom.settings import SAMPLING_RATE

SLOT_SECONDS = 300
SLOTS_PER_DAY = 288


def traffic_by_capture_delay(
    flows: DataFrame, sampling_rate: int = SAMPLING_RATE
) -> DataFrame:
    """Aggregate each router's traffic by the delay in days between a flow's end and its capture."""
    router_record_count = F.sum("records").over(Window.partitionBy("router"))
    return (
        flows.groupBy(
            "router", datediff("capture_day", to_date("te")).alias("days_late")
        )
        .agg(
            count("*").alias("records"),
            estimated_bytes(sampling_rate).alias("bytes"),
            F.max(seconds_between(col("te"), col("tr"))).alias("max_delay_seconds"),
        )
        .withColumn("share", safe_divide("records", router_record_count))
        .select("router", "days_late", "records", "bytes", "share", "max_delay_seconds")
    )


def interface_rates(
    flows: DataFrame, days: DayRange, sampling_rate: int = SAMPLING_RATE
) -> DataFrame:
    """Compute mean, 95th-percentile and peak bits per second per interface over all capture slots.

    As in burstable billing, the percentile is the highest rate after dropping the top 5% of slots.
    Idle slots count as 0 without being materialised, and an interface has at most one row per slot.
    """
    total_slots = len(days) * SLOTS_PER_DAY
    interface_window = Window.partitionBy("router", "in_if")
    idle_slots = total_slots - count("*").over(interface_window)
    rank = row_number().over(interface_window.orderBy(desc("ibyt")))

    def to_bits_per_second(sampled_bytes: Column) -> Column:
        return sampled_bytes.cast("double") * (8 * sampling_rate) / SLOT_SECONDS

    def get_rate_at_rank(target_rank: int) -> Column:
        return to_bits_per_second(total_if(col("position") == target_rank, "ibyt"))

    return (
        flows.where(days.covers())
        .groupBy("router", "in_if", "capture_day", "slot")
        .agg(F.sum("ibyt").alias("ibyt"))
        .withColumn("position", rank + when(col("ibyt") < 0, idle_slots).otherwise(0))
        .groupBy("router", "in_if")
        .agg(
            count("*").alias("active_slots"),
            (to_bits_per_second(F.sum("ibyt")) / total_slots).alias("mean_bps"),
            get_rate_at_rank(total_slots // 20 + 1).alias("p95_bps"),
            get_rate_at_rank(1).alias("peak_bps"),
        )
    )


def traffic_time_series(
    flows: DataFrame,
    interval_seconds: int = SLOT_SECONDS,
    sampling_rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Aggregate bytes per router and interval, prorating each record over its duration.

    Records with a non-positive duration, or one over an hour (which indicates a clock error), are
    attributed entirely to the interval containing their end time.
    """
    interval_micros = interval_seconds * SECOND
    start = col("start")
    end = col("end")
    interval_start = col("interval")
    has_valid_duration = (end - start).between(1, HOUR)
    overlap = least(end, interval_start + interval_micros) - greatest(
        start, interval_start
    )
    return (
        flows.withColumns({"start": to_micros(col("ts")), "end": to_micros(col("te"))})
        .select(
            "router",
            "ibyt",
            when(has_valid_duration, start).otherwise(end).alias("start"),
            when(has_valid_duration, end).otherwise(end + 1).alias("end"),
        )
        .withColumn(
            "interval", explode(periods_between(start, end - 1, interval_micros))
        )
        .groupBy("router", "interval")
        .agg(
            (F.sum(overlap / (end - start) * col("ibyt")) * sampling_rate).alias(
                "bytes"
            )
        )
        .select("router", from_micros(interval_start).alias("interval_start"), "bytes")
    )
