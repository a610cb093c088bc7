"""Report queries that run against a dataset directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from flowloom.days import DayRange
from flowloom.operators import captures, deliveries, matrix
from flowloom.operators.pairs import (
    lookup_pairs,
    is_research_pair,
    look_up_pairs,
    involves_countries,
)
from flowloom.operators.registry import build_registry, resolve_registry_lines
from flowloom.reports import (
    accounting,
    diagram,
    institutions,
    pairs,
    registry_audit,
    routers,
    transfers,
)
from flowloom.session import new_work_folder
from flowloom.settings import GB, HOME_COUNTRIES, OPERATOR_AS, RANKED_SENDERS, TB
from flowloom.sources.dataset import Dataset
from flowloom.sources.site import read_site, write_site


def _select_matrix_nodes(dataset: Dataset) -> DataFrame:
    return matrix.select_nodes(
        dataset.history, dataset.registry, dataset.matrix_options()
    )


def _cells(dataset: Dataset, **choices) -> DataFrame:
    return matrix.traffic_matrix(
        dataset.history, dataset.registry, dataset.matrix_options(**choices)
    )


def top_source_orgs(
    spark: SparkSession, data_dir: str, limit: int = RANKED_SENDERS
) -> DataFrame:
    """Return the top organisations by bytes sent, merging AS numbers that share a name."""
    dataset = Dataset(spark, data_dir)
    return matrix.top_senders(dataset.history, dataset.registry, limit)


def select_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix nodes in order: pinned institutions, top senders, then the catch-all."""
    return _select_matrix_nodes(Dataset(spark, data_dir))


def home_first_nodes(
    spark: SparkSession, data_dir: str, home: Sequence[str] = HOME_COUNTRIES
) -> DataFrame:
    """Reindex the matrix nodes by country, with the home countries first."""
    return matrix.order_home_first(_select_matrix_nodes(Dataset(spark, data_dir)), home)


def matrix_without_operator(
    spark: SparkSession, data_dir: str, operator_as: int = OPERATOR_AS
) -> DataFrame:
    """Build the matrix without operator-sent traffic, so its mirrors and caches don't dominate."""
    return _cells(Dataset(spark, data_dir), excluded_senders=[operator_as])


def custom_range_matrix(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = DayRange(date(2023, 11, 20), date(2024, 1, 10)),
    pinned: Sequence[str] | None = None,
    ranked_senders: int = 10,
) -> DataFrame:
    """Build the matrix for a date range and pinned institutions (default: the Australian pins)."""
    dataset = Dataset(spark, data_dir)
    if pinned is None:
        pinned = [label for label in dataset.pinned if label.startswith("au.")]
    options = matrix.MatrixOptions(pinned, ranked_senders)
    return matrix.traffic_matrix(
        dataset.history.where(days.covers()), dataset.registry, options
    )


def monthly_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one matrix per month using that month's top senders and return the non-zero cells."""
    dataset = Dataset(spark, data_dir)
    history = dataset.history.withColumn("month_start", trunc("capture_day", "month"))
    cells = matrix.traffic_matrix(
        history, dataset.registry, dataset.matrix_options(), ["month_start"]
    )
    return cells.where(col("bytes") != 0)


def chord_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bidirectional diagram links with draw order and tooltips, from the published files."""
    site_dir = new_work_folder(spark, "site")
    write_site(_cells(Dataset(spark, data_dir)), site_dir)
    return diagram.two_way_links(read_site(spark, site_dir))


def node_outbound_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix node's outbound total, country, display name and tooltip."""
    return diagram.outbound_totals(_cells(Dataset(spark, data_dir)))


def focus_institution(
    spark: SparkSession, data_dir: str, label: str = "au.Marrowick University"
) -> DataFrame:
    """Return the diagram links to or from the given institution."""
    return diagram.links_for_node(_cells(Dataset(spark, data_dir)), label)


def rank_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each matrix node's destinations by traffic volume."""
    return diagram.ranked_destinations(_cells(Dataset(spark, data_dir)))


def one_way_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links shown as unidirectional, with the reverse traffic dropped by the threshold."""
    dataset = Dataset(spark, data_dir)
    options = dataset.matrix_options()
    raw_cells = matrix.raw_matrix(dataset.history, dataset.registry, options)
    return diagram.hidden_reverse_traffic(raw_cells, options.min_bytes)


def pair_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all directed AS pairs with source and destination names, by descending bytes."""
    dataset = Dataset(spark, data_dir)
    return pairs.rank_pairs_by_bytes(
        pairs.named_pair_totals(dataset.history, dataset.registry)
    )


def research_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AS pairs whose source and destination are both research networks."""
    dataset = Dataset(spark, data_dir)
    return pairs.named_pair_totals(
        dataset.history, dataset.registry, is_research_pair()
    )


def home_country_pair_report(
    spark: SparkSession, data_dir: str, home: Sequence[str] = HOME_COUNTRIES
) -> DataFrame:
    """Return the AS pairs whose source or destination is in a home country."""
    dataset = Dataset(spark, data_dir)
    return pairs.named_pair_totals(
        dataset.history, dataset.registry, involves_countries(home)
    )


def pair_total_lookup(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[int, int]] = (
        (64496, 64497),
        (64497, 64496),
        (64511, 64500),
        (64496, 0),
        (64511, 64511),
    ),
) -> DataFrame:
    """Return total sampled bytes for each requested directed AS pair, or 0 if it has no records."""
    return look_up_pairs(Dataset(spark, data_dir).history, requests)


def region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between the world regions used to group countries in the diagram."""
    dataset = Dataset(spark, data_dir)
    return pairs.traffic_between_regions(dataset.history, dataset.registry)


def country_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up country-to-country traffic by month, with subtotals and the research portion."""
    dataset = Dataset(spark, data_dir)
    return pairs.traffic_between_countries(dataset.history, dataset.registry)


def sampling_error_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95% margin of error from packet sampling for each institution pair's volume."""
    dataset = Dataset(spark, data_dir)
    return pairs.sampling_confidence_intervals(dataset.history, dataset.registry)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (GB, 10 * GB, 100 * GB, TB, 10 * TB),
) -> DataFrame:
    """Count the institution links and bytes that each noise threshold would retain."""
    dataset = Dataset(spark, data_dir)
    return pairs.link_stats_by_threshold(
        lookup_pairs(dataset.history, dataset.registry), thresholds
    )


def all_other_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the institutions in the catch-all by volume to find candidates for their own node."""
    dataset = Dataset(spark, data_dir)
    links = lookup_pairs(dataset.history, dataset.registry)
    return institutions.catch_all_breakdown(links, _select_matrix_nodes(dataset))


def institution_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's outbound, inbound and internal traffic, and its top partners."""
    dataset = Dataset(spark, data_dir)
    return institutions.traffic_balances(
        lookup_pairs(dataset.history, dataset.registry, two_way=True)
    )


def research_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's captured traffic that is between research networks."""
    dataset = Dataset(spark, data_dir)
    return institutions.research_shares(dataset.flows, dataset.registry)


def weekly_institution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week trend in each institution's outbound volume."""
    dataset = Dataset(spark, data_dir)
    return institutions.weekly_trend(dataset.flows, dataset.registry)


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an institution sent more than its total for the preceding week."""
    dataset = Dataset(spark, data_dir)
    return institutions.detect_spikes(dataset.flows, dataset.registry)


def partner_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each institution's new, retained and lost research partners month over month."""
    dataset = Dataset(spark, data_dir)
    return institutions.partner_changes(dataset.history, dataset.registry)


def research_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each institution's research traffic by service."""
    dataset = Dataset(spark, data_dir)
    return institutions.service_mix(dataset.flows, dataset.registry)


def pending_router_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured router-days missing from the ledger, which the next run will process."""
    dataset = Dataset(spark, data_dir)
    return captures.find_unloaded_router_days(dataset.flows, dataset.ledger)


def summary_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered summary file will be loaded and how many lines are valid."""
    dataset = Dataset(spark, data_dir)
    return deliveries.delivery_report(dataset.summary_lines, dataset.ledger)


def capture_coverage(
    spark: SparkSession, data_dir: str, days: DayRange = DayRange.month(2024, 2)
) -> DataFrame:
    """Report whether each router-day has any captures and whether its first capture is present."""
    return captures.coverage(Dataset(spark, data_dir).flows, days)


def late_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each router's traffic has a capture day other than the flow's end date."""
    return routers.traffic_by_capture_delay(Dataset(spark, data_dir).flows)


def interface_peak_rates(
    spark: SparkSession, data_dir: str, days: DayRange = DayRange.month(2024, 2)
) -> DataFrame:
    """Compute each interface's mean, 95th-percentile and peak five-minute rate."""
    return routers.interface_rates(Dataset(spark, data_dir).flows, days)


def five_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a traffic time series per router, prorating each record over its duration."""
    return routers.traffic_time_series(Dataset(spark, data_dir).flows)


def bulk_transfers(
    spark: SparkSession, data_dir: str, min_bytes: int = 100 * GB
) -> DataFrame:
    """Reconstruct large transfers from their flow records."""
    return transfers.large_transfers(Dataset(spark, data_dir).flows, min_bytes)


def matrix_byte_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all captured bytes by the stage of the diagram pipeline that drops them."""
    dataset = Dataset(spark, data_dir)
    return accounting.traffic_by_drop_stage(
        dataset.flows, dataset.registry, dataset.matrix_options()
    )


def daily_cut_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic dropped by limiting each router-day to its top rows by volume."""
    return accounting.daily_limit_losses(Dataset(spark, data_dir).flows)


def history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded router-days against their captures to find those that need reprocessing."""
    dataset = Dataset(spark, data_dir)
    return accounting.detect_history_drift(
        dataset.history, dataset.ledger, dataset.flows
    )


def trace_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each visible cell to its summary files, flagging those it needs to remain visible."""
    dataset = Dataset(spark, data_dir)
    return accounting.cell_lineage(
        dataset.history, dataset.ledger, dataset.registry, dataset.matrix_options()
    )


def cross_router_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AS pair totals before and after deduplicating flows across routers."""
    return accounting.deduplicated_pair_totals(Dataset(spark, data_dir).flows)


def unregistered_as_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find AS numbers with traffic but no registry entry, as candidates for the private file."""
    dataset = Dataset(spark, data_dir)
    return registry_audit.unregistered_networks(dataset.flows, dataset.registry)


def unknown_as_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic with an unknown AS by address block and infer each block's likely AS."""
    return registry_audit.infer_prefix_owners(Dataset(spark, data_dir).flows)


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct names that normalise to the same label, and names split across countries."""
    dataset = Dataset(spark, data_dir)
    return registry_audit.find_label_collisions(
        build_registry(dataset.public, dataset.private)
    )


def keyword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the network count and bytes attributable to each research keyword."""
    dataset = Dataset(spark, data_dir)
    return registry_audit.keyword_matches(
        resolve_registry_lines(dataset.public, dataset.private), dataset.history
    )


def pinned_institution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pinned label is registered and has traffic, and suggest fixes for typos."""
    dataset = Dataset(spark, data_dir)
    return registry_audit.check_pins(dataset.pinned, dataset.registry, dataset.history)
