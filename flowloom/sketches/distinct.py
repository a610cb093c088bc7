"""Approximate distinct counts of hosts and pairs using HyperLogLog sketches.

A sketch uses at most 16 KB, is practically exact up to a few hundred values and has a standard
error of 0.8% at higher cardinalities. Daily sketches can be merged without double-counting hosts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from flowloom.functions.volumes import coalesce_zero
from flowloom.operators.registry import Registry
from flowloom.schemas import DATE, ROUTER_DAY, TEXT, build_schema

HLL_LG_CONFIG_K = 14
REACH_SKETCHES = build_schema(
    ("label", TEXT), ("capture_day", DATE), ("hosts", BinaryType())
)


def _hll_sketch(hash_col: Column) -> Column:
    return hll_sketch_agg(hash_col, HLL_LG_CONFIG_K)


def distinct_per_router_day(flows: DataFrame) -> DataFrame:
    """Count records and estimate distinct senders, host pairs and AS pairs per router-day."""
    as_pair = when(
        F.col("sas").isNotNull() & F.col("das").isNotNull(), xxhash64("sas", "das")
    )
    hash_cols = {
        "senders": xxhash64("sa"),
        "host_pairs": xxhash64("sa", "da"),
        "as_pairs": as_pair,
    }
    return flows.groupBy(*ROUTER_DAY).agg(
        count("*").alias("records"),
        *(
            hll_sketch_estimate(_hll_sketch(col)).alias(name)
            for name, col in hash_cols.items()
        ),
    )


def build_reach_sketches(
    flows: DataFrame, registry: Registry, labels: Sequence[str]
) -> DataFrame:
    """Build a sketch of destination `hosts` per label and capture day, or null if none exist."""
    sketches = (
        registry.where(F.col("label").isin(list(labels)))
        .name_senders(flows)
        .groupBy(F.col("src").alias("label"), "capture_day")
        .agg(_hll_sketch(xxhash64("da")).alias("hosts"))
    )
    label_col = explode(lit(list(labels)).cast("array<string>")).alias("label")
    label_day_grid = (
        flows.select("capture_day").distinct().select(label_col, "capture_day")
    )
    return label_day_grid.join(sketches, ["label", "capture_day"], "left")


def estimate_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window distinct hosts from `build_reach_sketches` output."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy("label", date_add("capture_day", F.col("age")).alias("capture_day"))
        .agg(
            bool_or(is_current_day).alias("is_captured"),
            _estimate_union(when(is_current_day, F.col("hosts"))).alias("day_hosts"),
            _estimate_union(F.col("hosts")).alias("week_hosts"),
        )
        .where("is_captured")
        .drop("is_captured")
    )


def _estimate_union(sketches: Column) -> Column:
    return coalesce_zero(hll_sketch_estimate(hll_union_agg(sketches)))
