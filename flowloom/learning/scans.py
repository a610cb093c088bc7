"""Detect address and port scans and distinguish them from routine monitoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    lit,
    nullifzero,
)

from flowloom.operators.pairs import explode_both_directions


def find_scanning_hosts(
    flows: DataFrame,
    min_targets: int = 20,
    max_packets: int = 2,
    routine_fraction: float = 0.5,
) -> DataFrame:
    """Return one row per host, day, scan `kind` and `aim` with at least `min_targets` targets.

    A probe is a record with at most `max_packets` packets. An `addresses` (horizontal) scan probes
    one port on many hosts, and a `ports` (vertical) scan probes many ports on one host; `aim` is
    the fixed port or host. `is_routine` is true if the host probes the same aim on at least
    `routine_fraction` of all captured days, and on at least two.
    """
    port = concat_ws("/", "dp", "pr")
    scan_cols = explode_both_directions(
        kind=(lit("addresses"), lit("ports")), aim=(port, "da"), target=("da", port)
    )
    num_days = flows.agg(count_distinct("capture_day")).scalar()
    active_days = count("*").over(Window.partitionBy("sa", "kind", "aim"))
    return (
        flows.where(col("ipkt") <= max_packets)
        .select("sa", "sas", "capture_day", scan_cols)
        .groupBy("sa", "capture_day", "kind", "aim")
        .agg(
            F.max(nullifzero("sas")).alias("as_number"),
            count_distinct("target").alias("targets"),
            count("*").alias("probes"),
        )
        .withColumn("active_days", active_days)
        .where(col("targets") >= min_targets)
        .withColumn(
            "is_routine",
            col("active_days") >= greatest(num_days * routine_fraction, lit(2)),
        )
    )
