"""Entry points that run the machine learning jobs on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowloom.days import DayRange
from flowloom.graph.links import links_to_edges, build_research_links
from flowloom.learning.anomalies import find_anomalous_hours
from flowloom.learning.forecast import forecast_traffic
from flowloom.learning.partners import mark_hits, predict_links
from flowloom.learning.research_names import score_names
from flowloom.learning.rhythms import cluster_profiles, build_daily_profiles
from flowloom.learning.scans import find_scanning_hosts
from flowloom.operators.registry import resolve_registry_lines
from flowloom.sources.dataset import Dataset


def learn_research_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every network's name, to catch what the keywords miss or wrongly match."""
    dataset = Dataset(spark, data_dir)
    return score_names(resolve_registry_lines(dataset.public, dataset.private))


def cluster_traffic_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster networks by daily traffic profile, such as office hours or night-time transfers."""
    return cluster_profiles(
        build_daily_profiles(Dataset(spark, data_dir).flows), clusters
    )


def forecast_router_traffic(
    spark: SparkSession,
    data_dir: str,
    training: DayRange = DayRange(date(2024, 1, 29), date(2024, 2, 25)),
    horizon: DayRange = DayRange(date(2024, 2, 26), date(2024, 3, 3)),
) -> DataFrame:
    """Forecast each router's hourly traffic and return it alongside the actual traffic."""
    return forecast_traffic(Dataset(spark, data_dir).flows, training, horizon)


def suggest_partners(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 1), count: int = 5
) -> DataFrame:
    """Suggest new research partners from data before `as_of`, and flag links that formed later."""
    dataset = Dataset(spark, data_dir)
    is_training = col("capture_day") < as_of
    train_edges = links_to_edges(
        build_research_links(dataset.history.where(is_training), dataset.registry)
    )
    test_edges = links_to_edges(
        build_research_links(dataset.history.where(~is_training), dataset.registry)
    )
    return mark_hits(predict_links(train_edges, count), test_edges).toDF(
        "label", "place", "partner", "hit"
    )


def detect_unusual_traffic(
    spark: SparkSession, data_dir: str, min_score: float = 8.0
) -> DataFrame:
    """Flag hours in which a network's traffic far exceeds its baseline, as in floods and scans."""
    return find_anomalous_hours(Dataset(spark, data_dir).flows, min_score)


def detect_scans(
    spark: SparkSession, data_dir: str, min_targets: int = 20
) -> DataFrame:
    """Detect address and port scans in edge flows, and flag routine monitoring."""
    return find_scanning_hosts(Dataset(spark, data_dir).edge_flows, min_targets)
