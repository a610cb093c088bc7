"""Traffic profiles and trends for all institutions, including those without a matrix node."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from flowloom.functions.volumes import (
    coalesce_zero,
    safe_divide,
    total_if,
    estimated_bytes,
)
from flowloom.operators.pairs import explode_both_directions
from flowloom.operators.ranking import add_row_number, top_n_per_group
from flowloom.operators.registry import Registry
from flowloom.session import materialize
from flowloom.settings import NOISE_THRESHOLD, SAMPLING_RATE


def _explode_link_endpoints(links: DataFrame, two_way: bool = False) -> DataFrame:
    """Explode each institution link into one row for its sender and one for its receiver."""
    reverse_bytes = col("bytes_back") if two_way else lit(0).cast("long")
    return links.select(
        explode_both_directions(
            label=("src", "dst"),
            partner=("dst", "src"),
            sent=("bytes", reverse_bytes),
            received=(reverse_bytes, "bytes"),
        )
    )


def _distinct_periods(df: DataFrame, start: Column) -> Column:
    """Return the distinct weeks or months in `df` as an array, bounded in size by the date range."""
    return df.agg(collect_set(start)).scalar()


def catch_all_breakdown(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rank institutions without a node by two-way volume, with a running total to pick a cutoff."""
    total_bytes = col("sent") + col("received")
    unmatched = (
        _explode_link_endpoints(links)
        .groupBy("label")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
        .join(broadcast(nodes.select("label")), "label", "left_anti")
    )
    return add_row_number(
        unmatched, [total_bytes.desc(), "label"], running={"running_bytes": total_bytes}
    )


def traffic_balances(links: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each institution's sent, received and internal bytes, and its `top_n` partners.

    `links` must be two-way `lookup_pairs` output, where each row already covers both directions.
    """
    is_external = col("label") != col("partner")
    per_partner = _explode_link_endpoints(materialize(links), two_way=True)
    totals = per_partner.groupBy("label").agg(
        total_if(is_external, "sent").alias("sent"),
        total_if(is_external, "received").alias("received"),
        total_if(~is_external, "sent").alias("internal"),
        count_if(is_external).alias("partners"),
    )
    volume_order = [(col("sent") + col("received")).desc(), "partner"]
    sorted_partners = sort_array(collect_list(struct("place", "partner")))["partner"]
    top_partners = (
        top_n_per_group(
            per_partner.where(is_external), top_n, volume_order, by=["label"]
        )
        .groupBy("label")
        .agg(sorted_partners.alias("top_partners"))
    )
    return totals.join(top_partners, "label", "left").withColumn(
        "top_partners", coalesce("top_partners", array())
    )


def research_shares(
    flows: DataFrame, registry: Registry, rate: int = SAMPLING_RATE
) -> DataFrame:
    """Return daily record and byte totals, grouped by which endpoints are research networks."""
    src_is_research = col("src_research")
    dst_is_research = col("dst_research")
    category = (
        when(src_is_research.isNull() | dst_is_research.isNull(), "unknown")
        .when(src_is_research & dst_is_research, "both")
        .when(src_is_research, "sender_only")
        .when(dst_is_research, "receiver_only")
        .otherwise("neither")
    )
    flows_with_count = flows.withColumn("records", lit(1))
    return (
        registry.keeping("research_flag")
        .name_sums(flows_with_count, ["capture_day"], ["records", "ibyt"], how="left")
        .groupBy("capture_day", category.alias("category"))
        .agg(F.sum("records").alias("records"), estimated_bytes(rate).alias("bytes"))
        .withColumn(
            "share",
            safe_divide(
                "bytes", F.sum("bytes").over(Window.partitionBy("capture_day"))
            ),
        )
    )


def _sent_per_period(
    flows: DataFrame, registry: Registry, period_col: str, rate: int
) -> DataFrame:
    per_network = flows.groupBy("sas", period_col).agg(F.sum("ibyt").alias("ibyt"))
    return (
        registry.keeping("label")
        .name_senders(per_network)
        .groupBy(col("src").alias("label"), period_col)
        .agg(estimated_bytes(rate).alias("bytes"))
    )


def weekly_trend(
    flows: DataFrame, registry: Registry, rate: int = SAMPLING_RATE
) -> DataFrame:
    """Return bytes per sender and captured week, with week-over-week change and running total."""
    flows = flows.withColumn("week_start", trunc("capture_day", "week"))
    sender_window = Window.partitionBy("label").orderBy("week_start")
    return (
        _sent_per_period(flows, registry, "week_start", rate)
        .groupBy("label")
        .agg(
            map_from_entries(collect_list(struct("week_start", "bytes"))).alias("sent")
        )
        .withColumn("weeks", _distinct_periods(flows, col("week_start")))
        .withColumn("week_start", explode("weeks"))
        .withColumn("bytes", coalesce_zero(try_element_at("sent", "week_start")))
        .select("label", "week_start", "bytes")
        .withColumn("change_bytes", col("bytes") - lag("bytes").over(sender_window))
        .withColumn("running_bytes", F.sum("bytes").over(sender_window))
    )


def detect_spikes(
    flows: DataFrame,
    registry: Registry,
    lookback_days: int = 7,
    min_bytes: int = NOISE_THRESHOLD,
    rate: int = SAMPLING_RATE,
) -> DataFrame:
    """Find days when an institution sent more than its total over the previous `lookback_days`.

    The earliest capture days are excluded because they lack a full lookback window.
    """
    lookback_window = (
        Window.partitionBy("label")
        .orderBy(unix_date("capture_day"))
        .rangeBetween(-lookback_days, -1)
    )
    first_day = flows.agg(F.min("capture_day")).scalar()
    return (
        _sent_per_period(flows, registry, "capture_day", rate)
        .withColumn(
            "previous_bytes", coalesce_zero(F.sum("bytes").over(lookback_window))
        )
        .where((col("bytes") >= min_bytes) & (col("bytes") > col("previous_bytes")))
        .where(datediff("capture_day", first_day) >= lookback_days)
    )


def partner_changes(history: DataFrame, registry: Registry) -> DataFrame:
    """Count the research partners each institution gained, retained and lost per month."""
    history = history.withColumn("month_start", trunc("capture_day", "month"))
    research_registry = registry.research_only().keeping("label")
    monthly_pairs = research_registry.name_sums(
        history.where(col("ibyt") > 0), by=["month_start"]
    )
    # Emit each pair twice: as current in its own month and as previous in the following month.
    current_and_next_month = explode_both_directions(
        month_start=("month_start", add_months("month_start", 1)),
        is_current=(lit(True), lit(False)),
    )
    is_active = col("now")
    was_active = col("before")
    return (
        monthly_pairs.where(col("src") != col("dst"))
        .withColumns({"a": least("src", "dst"), "b": greatest("src", "dst")})
        .select("a", "b", current_and_next_month)
        .groupBy("a", "b", "month_start")
        .agg(
            bool_or("is_current").alias("now"),
            bool_or(~col("is_current")).alias("before"),
        )
        .where(
            array_contains(
                _distinct_periods(history, col("month_start")), col("month_start")
            )
        )
        .withColumn("label", explode(array("a", "b")))
        .groupBy("label", "month_start")
        .agg(
            count_if(is_active & ~was_active).alias("gained"),
            count_if(is_active & was_active).alias("kept"),
            count_if(was_active & ~is_active).alias("lost"),
        )
    )


def service_mix(
    flows: DataFrame, registry: Registry, top_n: int = 5, rate: int = SAMPLING_RATE
) -> DataFrame:
    """Return the `top_n` services in each sender's research traffic.

    A service is identified by the protocol and the lower of the two port numbers.
    """
    flows_with_port = flows.withColumn("port", least("sp", "dp"))
    per_service = materialize(
        registry.research_only()
        .keeping("label")
        .name_sums(flows_with_port, by=["pr", "port"])
        .groupBy(col("src").alias("label"), "pr", "port")
        .agg(estimated_bytes(rate).alias("bytes"))
    )
    totals = per_service.groupBy("label").agg(F.sum("bytes").alias("all_bytes"))
    return (
        top_n_per_group(per_service, top_n, [desc("bytes"), "pr", "port"], by=["label"])
        .join(totals, "label")
        .select(
            "label",
            "place",
            "pr",
            "port",
            "bytes",
            safe_divide("bytes", "all_bytes").alias("share"),
        )
    )
