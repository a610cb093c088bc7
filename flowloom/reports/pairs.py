"""Traffic between pairs of networks, institutions, countries and regions.

All reports exclude traffic whose source or destination is not in the registry.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping_id,
    lit,
    sqrt,
    trunc,
    when,
)

from flowloom.functions.names import country_prefix, region
from flowloom.functions.volumes import total, total_if, estimated_bytes
from flowloom.operators.literals import create_literal_df
from flowloom.operators.pairs import explode_both_directions, is_research_pair
from flowloom.operators.ranking import add_row_number
from flowloom.operators.registry import Registry
from flowloom.schemas import AS_PAIR, LONG, build_schema
from flowloom.settings import REGIONS, SAMPLING_RATE

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def named_pair_totals(
    traffic: DataFrame, registry: Registry, condition: Column | None = None
) -> DataFrame:
    """Return unscaled bytes per AS pair, with the name and country of both endpoints.

    The optional `condition` filters the pairs after the registry join.
    """
    enriched = registry.name_ends(
        traffic.groupBy(*AS_PAIR).agg(total("ibyt").alias("bytes"))
    )
    return (enriched if condition is None else enriched.where(condition)).select(
        col("sas").alias("src_as"),
        col("das").alias("dst_as"),
        "src_country",
        "src_name",
        "dst_country",
        "dst_name",
        "bytes",
    )


def rank_pairs_by_bytes(pairs: DataFrame) -> DataFrame:
    """Rank the rows of `named_pair_totals` by descending bytes, adding the rank as `place`."""
    return add_row_number(pairs, [desc("bytes"), "src_as", "dst_as"])


def traffic_between_regions(
    traffic: DataFrame,
    registry: Registry,
    regions: Mapping[str, Sequence[str]] = REGIONS,
    rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Return estimated bytes and AS pair counts per source and destination region."""
    region_cols = {
        f"{endpoint}_region": region(col(f"{endpoint}_country"), regions)
        for endpoint in ("src", "dst")
    }
    pairs = traffic.groupBy(*AS_PAIR).agg(F.sum("ibyt").alias("ibyt"))
    return (
        registry.keeping("country_code")
        .name_ends(pairs)
        .withColumns(region_cols)
        .groupBy(*region_cols)
        .agg(estimated_bytes(rate).alias("bytes"), count("*").alias("as_pairs"))
    )


def traffic_between_countries(
    history: DataFrame, registry: Registry, rate: int = SAMPLING_RATE
) -> DataFrame:
    """Roll up monthly country-to-country traffic. `depth` is a row's number of grouping keys."""
    keys = ("month_start", "src_country", "dst_country")
    monthly = history.withColumn("month_start", trunc("capture_day", "month"))
    per_sender = (
        registry.keeping("country_code", "research_flag")
        .name_sums(monthly, by=["month_start"])
        .withColumns({col_name: country_prefix(col(col_name)) for col_name in keys[1:]})
        .groupBy(*keys, "sas")
        .agg(
            F.sum("ibyt").alias("ibyt"),
            total_if(is_research_pair(), "ibyt").alias("research"),
        )
    )
    return (
        per_sender.rollup(*keys)
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("depth"),
            estimated_bytes(rate).alias("bytes"),
            (F.sum("research") * rate).alias("research_bytes"),
            count_distinct("sas").alias("senders"),
        )
        .select("depth", *keys, "bytes", "research_bytes", "senders")
    )


def sampling_confidence_intervals(
    traffic: DataFrame, registry: Registry, rate: int = SAMPLING_RATE
) -> DataFrame:
    """Compute a 95% confidence interval for each institution pair's estimated bytes.

    The sampled packet count is binomial, so its relative error scales with 1 / sqrt(packets).
    """
    packets = col("packets")
    num_bytes = col("bytes")
    margin = col("margin")
    return (
        registry.keeping("label")
        .name_sums(traffic, counters=("ipkt", "ibyt"))
        .groupBy("src", "dst")
        .agg(total("ipkt").alias("packets"), estimated_bytes(rate).alias("bytes"))
        .withColumn("margin", when(packets > 0, Z_95 * sqrt((1 - 1 / rate) / packets)))
        .withColumn(
            "low_bytes", when(packets > 0, greatest(num_bytes * (1 - margin), lit(0.0)))
        )
        .withColumn("high_bytes", num_bytes * (1 + margin))
    )


def link_stats_by_threshold(links: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return link count, bytes and distinct institutions for links at or above each threshold."""
    unique_thresholds = sorted(set(thresholds))
    num_bytes = col("bytes")
    thresholds_met = F.filter(
        lit(unique_thresholds).cast("array<bigint>"),
        lambda threshold: threshold <= num_bytes,
    )
    # Count each link on its sender's row; the receiver's row only adds to the institution count.
    endpoints = explode_both_directions(
        label=("src", "dst"),
        links=(lit(1), lit(0)),
        bytes=(num_bytes, lit(0).cast("long")),
    )
    stats = (
        links.withColumn("min_bytes", explode(thresholds_met))
        .select("min_bytes", endpoints)
        .groupBy("min_bytes")
        .agg(
            F.sum("links").alias("links"),
            F.sum("bytes").alias("bytes"),
            count_distinct("label").alias("institutions"),
        )
    )
    thresholds_df = create_literal_df(
        links.sparkSession, zip(unique_thresholds), build_schema(("min_bytes", LONG))
    )
    return thresholds_df.join(stats, "min_bytes", "left").fillna(0)
