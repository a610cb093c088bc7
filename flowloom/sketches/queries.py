"""Entry points for running the approximate queries on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from flowloom.schemas import AS_PAIR, ROUTER_DAY
from flowloom.session import new_work_folder
from flowloom.sketches.distinct import (
    REACH_SKETCHES,
    distinct_per_router_day,
    estimate_reach,
    build_reach_sketches,
)
from flowloom.sketches.sampling import threshold_sample
from flowloom.sketches.sizes import heavy_pairs, size_quantiles
from flowloom.sources.dataset import Dataset
from flowloom.sources.tables import KeyedTable, Table


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts, host pairs and AS pairs per router-day."""
    return distinct_per_router_day(Dataset(spark, data_dir).flows)


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and weekly distinct destination hosts for each pinned institution.

    Daily sketches are upserted into the `output` table. Estimates are computed from that table
    alone, so they also cover days whose captures have been deleted.
    """
    dataset = Dataset(spark, data_dir)
    output = output or new_work_folder(spark, "reach")
    table = KeyedTable(spark, output, REACH_SKETCHES, ["label", "capture_day"])
    table.upsert(build_reach_sketches(dataset.flows, dataset.registry, dataset.pinned))
    return estimate_reach(table.read())


def approx_flow_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flow size quantiles per router and protocol."""
    return size_quantiles(Dataset(spark, data_dir).flows)


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the AS pairs that account for at least `min_share` of total raw flow bytes."""
    return heavy_pairs(Dataset(spark, data_dir).flows, min_share)


def weighted_flow_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Write a weighted sample for estimating totals to `output`, keeping all large flows."""
    flows = Dataset(spark, data_dir).flows.select(
        *ROUTER_DAY, "ts", "sa", "da", *AS_PAIR, "ibyt"
    )
    sample = threshold_sample(flows, seed=seed)
    return Table(
        spark, output or new_work_folder(spark, "sample"), sample.schema
    ).replace(sample)
