"""Forecast each router's hourly traffic as its mean level times a daily seasonal factor.

A few irregularly timed bulk transfers carry most bytes, so seasonality estimated from bytes would
mostly fit noise. It is estimated from record counts instead, and a regression on the training hours
determines how strongly byte volume follows it.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    hour,
    least,
    lit,
    timestamp_add,
    weekday,
    when,
)

from flowloom.days import DayRange
from flowloom.functions.volumes import coalesce_zero, safe_divide, estimated_bytes
from flowloom.session import materialize
from flowloom.settings import SAMPLING_RATE

# Cap hourly record counts at this multiple of the router's mean so floods don't distort the fit.
FLOOD_MULTIPLE = 4

# Smoothing strength: at this many records, an hour's own estimate and its prior have equal weight.
PRIOR_RECORDS = 200


def forecast_traffic(
    flows: DataFrame, training: DayRange, horizon: DayRange, rate: int = SAMPLING_RATE
) -> DataFrame:
    """Return `forecast_bytes` and `actual_bytes` for each hour of `horizon`, by time received."""
    if horizon.first <= training.last:
        raise ValueError("the horizon must begin after the training days")
    hourly = _aggregate_hourly_volumes(
        flows, DayRange(training.first, horizon.last), rate
    )
    is_training = training.covers("day")
    fitted = materialize(_with_level_and_seasonality(hourly, is_training))

    level = col("level")
    seasonal = level * (col("rhythm") - 1)
    slope = coalesce_zero(
        safe_divide(
            F.sum((col("bytes") - level) * seasonal), F.sum(seasonal * seasonal)
        )
    )
    seasonal_weight = fitted.where(is_training).agg(
        least(greatest(slope, lit(0)), lit(1))
    )
    return fitted.where(horizon.covers("day")).select(
        "router",
        timestamp_add("HOUR", "hour", col("day").cast("timestamp_ntz")).alias(
            "hour_start"
        ),
        col("bytes").alias("actual_bytes"),
        greatest(level + seasonal_weight.scalar() * seasonal, lit(0.0)).alias(
            "forecast_bytes"
        ),
    )


def _aggregate_hourly_volumes(flows: DataFrame, days: DayRange, rate: int) -> DataFrame:
    """Aggregate `bytes` and `records` by router, `day` and `hour`, zero-filling idle hours."""
    active_hours = materialize(
        flows.groupBy(
            "router", col("tr").cast("date").alias("day"), hour("tr").alias("hour")
        )
        .agg(estimated_bytes(rate).alias("bytes"), count("*").alias("records"))
        .where(days.covers("day"))
    )
    return (
        active_hours.select("router")
        .distinct()
        .withColumn("day", explode(days.as_array()))
        .withColumn("hour", explode(lit(list(range(24)))))
        .join(active_hours, ["router", "day", "hour"], "left")
        .fillna(0)
    )


def _with_level_and_seasonality(hourly: DataFrame, is_training: Column) -> DataFrame:
    """Add each router's mean bytes (`level`) and seasonal factor (`rhythm`) from training hours.

    Weekdays and weekends have separate factors. Factors for low-traffic routers shrink towards
    those of all routers combined.
    """
    season_keys = ["hour", weekday("day") >= 5]
    router_window = Window.partitionBy("router")
    mean_records = avg(when(is_training, col("records"))).over(router_window)
    capped_records = least("records", FLOOD_MULTIPLE * ceil("usual"))

    def estimate_seasonality(window: WindowSpec, prior: Column) -> Column:
        observed, expected = (
            coalesce_zero(F.sum(name).over(window)) for name in ("seen", "expected")
        )
        return (observed + PRIOR_RECORDS * prior) / (expected + PRIOR_RECORDS)

    global_seasonality = estimate_seasonality(
        Window.partitionBy(*season_keys), lit(1.0)
    )
    return (
        hourly.withColumn(
            "level", avg(when(is_training, col("bytes"))).over(router_window)
        )
        .withColumn("usual", mean_records)
        .where(col("usual") > 0)
        .withColumn("seen", when(is_training, capped_records))
        .withColumn("expected", when(is_training, avg("seen").over(router_window)))
        .withColumn(
            "rhythm",
            estimate_seasonality(
                Window.partitionBy("router", *season_keys), global_seasonality
            ),
        )
    )
