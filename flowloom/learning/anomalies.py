"""Detect hours in which a network deviates from its baseline, such as floods and scans.

Byte volume is a poor signal: a data release is large but harmless, while a flood of tiny packets is
small but harmful. The model uses record and distinct peer counts instead. The baseline for each
network, direction and hour of the day comes from the median and upper quartile over all days, which
are robust to attacks on a few days.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    nth_value,
    sqrt,
    substring,
    timestamp_add,
    when,
)

from flowloom.functions.volumes import coalesce_zero, safe_divide, estimated_bytes
from flowloom.operators.lookup import LookupTable
from flowloom.operators.pairs import explode_both_directions
from flowloom.settings import SAMPLING_RATE

MEASURES = ("records", "peers")
HOURLY_KEYS = ("as_number", "direction", "capture_day", "hour")

# Relative error of the baseline peer counts. It can be high: an anomaly is many times the baseline.
PEER_COUNT_RSD = 0.15


def find_anomalous_hours(
    flows: DataFrame, min_score: float = 8.0, rate: int = SAMPLING_RATE
) -> DataFrame:
    """Return hours whose `score`, in standard deviations above baseline, is at least `min_score`.

    `kind` is `flood` if unusually many hosts sent to the network, `scan` if it sent to unusually
    many, and `burst` if only its record count rose. Endpoints with an unknown AS (null or 0) are
    not attributed to any network.

    The record count is an upper bound on the peer count. Exact peer counts are computed for hours
    with enough records to be anomalous in either measure; only the baselines are approximate.
    """
    num_days = flows.select("capture_day").distinct().count()
    endpoints = _explode_known_endpoints(flows)
    hourly = _aggregate_hourly_activity(endpoints, rate).withColumns(
        {
            f"{level}_{measure}": _trimmed_max(measure, int(num_days * trim_fraction))
            for measure in MEASURES
            for level, trim_fraction in (("usual", 0.5), ("high", 0.25))
        }
    )
    score_upper_bound = greatest(
        *(_anomaly_score("records", measure) for measure in MEASURES)
    )
    candidates = LookupTable.of(
        hourly.drop("peers").where(score_upper_bound >= min_score)
    )
    exact_counts = (
        candidates.join_to(endpoints, HOURLY_KEYS, "left_semi")
        .groupBy(*HOURLY_KEYS)
        .agg(count_distinct("peer"))
    )
    hourly = candidates.join_to(
        exact_counts.toDF(*HOURLY_KEYS, "peers"), HOURLY_KEYS
    ).withColumns(
        {f"{measure}_score": _anomaly_score(measure, measure) for measure in MEASURES}
    )
    kind = (
        when(col("peers_score") < min_score, "burst")
        .when(col("direction") == "received", "flood")
        .otherwise("scan")
    )
    day_start = col("capture_day").cast("timestamp_ntz")
    return hourly.select(
        "as_number",
        "direction",
        timestamp_add("HOUR", "hour", day_start).alias("hour_start"),
        kind.alias("kind"),
        greatest("records_score", "peers_score").alias("score"),
        "records",
        "usual_records",
        "peers",
        "usual_peers",
        "bytes",
        "packet_size",
    ).where(col("score") >= min_score)


def _explode_known_endpoints(flows: DataFrame) -> DataFrame:
    """Explode each flow into one row per endpoint with a known AS.

    The hour comes from the capture slot because exporter clocks are unreliable.
    """
    endpoints = explode_both_directions(
        as_number=("sas", "das"),
        direction=(lit("sent"), lit("received")),
        peer=("da", "sa"),
    )
    hour = substring("slot", 1, 2).try_cast("int").alias("hour")
    return flows.select(endpoints, "capture_day", hour, "ipkt", "ibyt").where(
        col("as_number") != 0
    )


def _aggregate_hourly_activity(endpoints: DataFrame, rate: int) -> DataFrame:
    return endpoints.groupBy(*HOURLY_KEYS).agg(
        count("*").alias("records"),
        least(approx_count_distinct("peer", PEER_COUNT_RSD), count("*")).alias("peers"),
        estimated_bytes(rate).alias("bytes"),
        safe_divide(F.sum("ibyt"), F.sum("ipkt")).alias("packet_size"),
    )


def _trimmed_max(measure: str, trim_days: int) -> Column:
    """Return the maximum per hour of day, excluding the top `trim_days`. Idle days count as 0."""
    descending_window = (
        Window.partitionBy("as_number", "direction", "hour")
        .orderBy(desc(measure))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return coalesce_zero(nth_value(measure, trim_days + 1).over(descending_window))


def _anomaly_score(count_col: str, measure: str) -> Column:
    """Compute a robust z-score of `count_col` against the baseline for `measure`.

    The Anscombe transform gives Poisson noise a standard deviation of about 1 at any count.
    """
    count_cols = (count_col, f"usual_{measure}", f"high_{measure}")
    value, median, upper_quartile = (2 * sqrt(col(name) + 3 / 8) for name in count_cols)
    return (value - median) / greatest(
        (upper_quartile - median) / NormalDist().inv_cdf(0.75), lit(1.0)
    )
