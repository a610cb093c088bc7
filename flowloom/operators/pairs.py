"""Aggregate traffic by directed pair of AS numbers or institutions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    greatest,
    inline,
    least,
    lit,
    named_struct,
    when,
)

from flowloom.functions.volumes import total, total_if, estimated_bytes
from flowloom.operators.literals import create_literal_df
from flowloom.operators.registry import Registry
from flowloom.schemas import AS_PAIR, LONG, PAIR_SUMMARY, build_schema
from flowloom.settings import SAMPLING_RATE


def _counter_sums() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in PAIR_SUMMARY.names if name not in AS_PAIR
    ]


def summarize_pairs(traffic: DataFrame) -> DataFrame:
    """Sum unscaled counters per (sas, das). All-null counters stay null. Supports streaming."""
    return traffic.groupBy(*AS_PAIR).agg(*_counter_sums())


def merge_pairs(summary: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch of history rows to the pair summary totals, recording each pair's `action`."""
    is_new = col("is_new")
    action = (
        when(bool_and(is_new), "inserted")
        .when(bool_or(is_new), "updated")
        .otherwise("kept")
    )
    return (
        summary.select(*PAIR_SUMMARY.names, lit(False).alias("is_new"))
        .union(batch.select(*PAIR_SUMMARY.names, lit(True)))
        .groupBy(*AS_PAIR)
        .agg(action.alias("action"), *_counter_sums())
    )


def look_up_pairs(traffic: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Return unscaled bytes for each requested (sender, receiver) pair, or 0 if it has no traffic."""
    requested_pairs = create_literal_df(
        traffic.sparkSession, pairs, build_schema(("sas das", LONG))
    )
    totals = (
        traffic.where(col("sas").isin([sender for sender, _ in pairs]))
        .where(col("das").isin([receiver for _, receiver in pairs]))
        .groupBy(*AS_PAIR)
        .agg(total("ibyt").alias("bytes"))
    )
    result_df = requested_pairs.join(totals, list(AS_PAIR), "left").fillna({"bytes": 0})
    return result_df.toDF("src_as", "dst_as", "bytes")


def lookup_pairs(
    traffic: DataFrame,
    registry: Registry,
    rate: int = SAMPLING_RATE,
    two_way: bool = False,
) -> DataFrame:
    """Return scaled `bytes` per directed label pair, with no catch-all node or noise threshold.

    With `two_way`, both directions share one row: `src` is the label that sorts first, and
    `bytes_back` is the traffic from `dst` to `src`. Traffic within one label counts toward `bytes`
    only.
    """
    labeled_df = registry.keeping("label").name_sums(traffic)
    if not two_way:
        return labeled_df.groupBy("src", "dst").agg(
            estimated_bytes(rate).alias("bytes")
        )
    pair_keys = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    is_reverse = col("src") > col("dst")
    return labeled_df.groupBy(*pair_keys).agg(
        (total_if(~is_reverse, "ibyt") * rate).alias("bytes"),
        (total_if(is_reverse, "ibyt") * rate).alias("bytes_back"),
    )


def is_research_pair() -> Column:
    """Return whether both endpoints of a registry-enriched row are research networks."""
    return col("src_research") & col("dst_research")


def involves_countries(countries: Sequence[str]) -> Column:
    """Return whether either country code of a registry-enriched row exactly matches a given code."""
    return col("src_country").isin(list(countries)) | col("dst_country").isin(
        list(countries)
    )


def explode_both_directions(**columns: tuple[Column | str, Column | str]) -> Column:
    """Explode each pair into one row per endpoint without scanning the input twice.

    Each keyword argument maps an output column to its values for the first and second endpoint:
    `explode_both_directions(label=("src", "dst"), partner=("dst", "src"))`.
    """

    def build_struct(endpoint_idx: int) -> Column:
        return named_struct(
            *(x for name in columns for x in (lit(name), columns[name][endpoint_idx]))
        )

    return inline(array(build_struct(0), build_struct(1)))
