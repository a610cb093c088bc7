"""Reconciliation of published totals against captures: dropped bytes and double counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from flowloom.functions.file_names import summary_file_name
from flowloom.functions.volumes import safe_divide, total, total_if, estimated_bytes
from flowloom.operators.captures import FOLDER_DAY, summarize_folder_days
from flowloom.operators.literals import create_literal_df
from flowloom.operators.lookup import LookupTable
from flowloom.operators.matrix import (
    MatrixOptions,
    assign_nodes,
    index_registry_by_node,
    select_nodes,
)
from flowloom.operators.ranking import top_n_per_group
from flowloom.operators.registry import Registry
from flowloom.operators.sieve import find_duplicates
from flowloom.operators.sightings import TOLERANCE_SECONDS, find_cross_router_duplicates
from flowloom.operators.summaries import (
    SUMMARY_KEY,
    top_rows_by_bytes,
    aggregate_flows,
    filter_ready_flows,
    summarize,
)
from flowloom.schemas import AS_PAIR, CONNECTION, LONG, ROUTER_DAY, TEXT, build_schema
from flowloom.session import materialize, write_through
from flowloom.settings import CATCH_ALL, DAILY_ROW_LIMIT

FATES = (
    "other_folder",
    "no_first_slot",
    "daily_cut",
    "unregistered",
    "under_threshold",
    "all_other",
    "named",
)
DRIFT_MEASURES = ("stored_rows", "stored_ibyt", "fresh_rows", "fresh_ibyt")


def _record_and_byte_sums() -> list[Column]:
    return [total("records").alias("records"), total("ibyt").alias("ibyt")]


def traffic_by_drop_stage(
    flows: DataFrame,
    registry: Registry,
    options: MatrixOptions,
    limit: int = DAILY_ROW_LIMIT,
) -> DataFrame:
    """Sum records and bytes by the stage at which they exit the capture-to-diagram pipeline.

    Traffic dropped by the daily row limit is computed as input minus retained traffic, which
    avoids ranking the long tail of each router-day.
    """
    is_used = col("is_used")
    has_first_slot = col("has_first_slot")
    folder_days = LookupTable.of(summarize_folder_days(flows).drop("slots"))
    ready_folder_days = folder_days.view(lambda df: df.where(is_used & has_first_slot))
    aggregated = aggregate_flows(
        ready_folder_days.join_to(flows, FOLDER_DAY, "left_semi")
    )
    retained = materialize(
        top_rows_by_bytes(aggregated, limit)
        .groupBy(*AS_PAIR)
        .agg(*_record_and_byte_sums())
    )

    enriched = registry.name_ends(retained, "left").withColumn(
        "is_registered", col("src").isNotNull() & col("dst").isNotNull()
    )
    nodes = materialize(select_nodes(retained, registry, options))
    cells = (
        assign_nodes(enriched, nodes)
        .groupBy("is_registered", "src", "dst")
        .agg(*_record_and_byte_sums())
    )
    summary_stage = (
        when(~is_used, "other_folder")
        .when(~has_first_slot, "no_first_slot")
        .otherwise("daily_cut")
    )
    matrix_stage = (
        when(~col("is_registered"), "unregistered")
        .when(
            col("ibyt") * options.sampling_rate < options.min_bytes, "under_threshold"
        )
        .when((col("src") == CATCH_ALL) | (col("dst") == CATCH_ALL), "all_other")
        .otherwise("named")
    )
    stage_schema = build_schema(("fate", TEXT), ("records ibyt", LONG))
    return (
        create_literal_df(
            flows.sparkSession, [(stage, 0, 0) for stage in FATES], stage_schema
        )
        .union(folder_days.rows.select(summary_stage, "records", "ibyt"))
        .union(retained.select(lit("daily_cut"), -col("records"), -col("ibyt")))
        .union(cells.select(matrix_stage, "records", "ibyt"))
        .groupBy("fate")
        .agg(
            F.sum("records").alias("records"),
            estimated_bytes(options.sampling_rate).alias("bytes"),
        )
    )


def daily_limit_losses(flows: DataFrame, limit: int = DAILY_ROW_LIMIT) -> DataFrame:
    """Return the bytes lost per summarised router-day by keeping its top `limit` rows by bytes."""
    aggregated = aggregate_flows(filter_ready_flows(flows)).select(*ROUTER_DAY, "ibyt")
    totals = aggregated.groupBy(*ROUTER_DAY).agg(
        count("*").alias("merged_rows"), F.sum("ibyt").alias("total_ibyt")
    )
    retained = (
        top_n_per_group(aggregated, limit, [desc("ibyt")], by=ROUTER_DAY)
        .groupBy(*ROUTER_DAY)
        .agg(
            F.sum("ibyt").alias("kept_ibyt"),
            F.max(when(col("place") == limit, col("ibyt"))).alias("cutoff_ibyt"),
        )
    )
    lost_bytes = col("total_ibyt") - col("kept_ibyt")
    return totals.join(retained, list(ROUTER_DAY)).select(
        *ROUTER_DAY,
        "merged_rows",
        "total_ibyt",
        lost_bytes.alias("lost_ibyt"),
        "cutoff_ibyt",
        safe_divide(lost_bytes, "total_ibyt").alias("lost_share"),
    )


def detect_history_drift(
    history: DataFrame, ledger: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compare each captured router-day in the history or ledger with a recomputed summary.

    `differing_rows` counts the (exporter, AS pair) keys whose row counts or byte totals differ.
    `status` is the first of these that applies:

    - `no_first_slot`: loaded despite incomplete captures.
    - `not_stored`: listed in the ledger, so every run skips it, but missing from the history.
    - `differs`: loaded with different settings, or before late captures arrived.
    - `doubled`: the rows are correct, but some are duplicated.
    - `unrecorded`: the rows are correct, but the ledger entry is missing.
    - `ok`.
    """
    ready_folder = F.max(when(col("is_used") & col("has_first_slot"), col("folder")))
    captured = LookupTable.of(
        summarize_folder_days(flows)
        .groupBy(*ROUTER_DAY)
        .agg(ready_folder.alias("folder"))
    )
    days = captured.rows.agg(collect_set("capture_day")).first()[0]
    stored = captured.join_to(
        history.where(col("capture_day").isin(days)), ROUTER_DAY, "semi"
    )
    ledger_counts = ledger.groupBy("file_name").agg(count("*").alias("ledger_rows"))
    loaded = LookupTable.of(
        captured.rows.withColumn("file_name", summary_file_name())
        .join(ledger_counts, "file_name", "left")
        .join(stored.groupBy(*ROUTER_DAY).count(), list(ROUTER_DAY), "left")
        .where("ledger_rows > 0 OR count > 0")
    )
    recomputed = summarize(loaded.join_to(flows, FOLDER_DAY, "semi"))
    status = (
        when(col("folder").isNull(), "no_first_slot")
        .when(col("stored_rows") == 0, "not_stored")
        .when(col("differing_rows") > col("copied_rows"), "differs")
        .when(col("copied_rows") > 0, "doubled")
        .when(col("ledger_rows") == 0, "unrecorded")
        .otherwise("ok")
    )
    comparison = loaded.rows.join(
        _diff_summaries(stored, recomputed), list(ROUTER_DAY), "left"
    ).fillna(0)
    return comparison.select(
        *ROUTER_DAY, status.alias("status"), *DRIFT_MEASURES, "differing_rows"
    )


def _diff_summaries(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    is_stored = col("is_stored")
    is_mismatch = expr("stored_rows != fresh_rows OR stored_ibyt != fresh_ibyt")
    is_duplicated = expr(
        "stored_rows > 1 AND fresh_rows = 1 AND stored_ibyt = stored_rows * fresh_ibyt"
    )
    return (
        stored.select(*SUMMARY_KEY, "ibyt", lit(True).alias("is_stored"))
        .union(recomputed.select(*SUMMARY_KEY, "ibyt", lit(False)))
        .groupBy(*SUMMARY_KEY)
        .agg(
            count_if(is_stored).alias("stored_rows"),
            total_if(is_stored, "ibyt").alias("stored_ibyt"),
            count_if(~is_stored).alias("fresh_rows"),
            total_if(~is_stored, "ibyt").alias("fresh_ibyt"),
        )
        .groupBy(*ROUTER_DAY)
        .agg(
            *(F.sum(measure).alias(measure) for measure in DRIFT_MEASURES),
            count_if(is_mismatch).alias("differing_rows"),
            count_if(is_duplicated).alias("copied_rows"),
        )
    )


def deduplicated_pair_totals(
    flows: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return totals per AS pair before and after removing exact and cross-router duplicates.

    Both kinds are rare, so they are identified separately and subtracted from the raw totals.
    """
    columns = ("router", *CONNECTION, "ts", *AS_PAIR, "ibyt")
    duplicates = write_through(
        find_duplicates(flows, telling=columns).select(*columns, "surplus")
    )
    weighted = flows.selectExpr(*columns, "1L AS plain", "1L AS kept").union(
        duplicates.selectExpr(*columns, "0L", "-surplus")
    )
    cross_router_duplicates = find_cross_router_duplicates(
        weighted, tolerance_seconds
    ).selectExpr(*columns, "0L", "-kept")
    return (
        weighted.union(cross_router_duplicates)
        .groupBy(*AS_PAIR)
        .agg(
            F.sum("plain").alias("records"),
            F.sum(col("plain") * col("ibyt")).alias("ibyt"),
            F.sum("kept").alias("kept_records"),
            F.sum(col("kept") * col("ibyt")).alias("kept_ibyt"),
        )
    )


def cell_lineage(
    history: DataFrame, ledger: DataFrame, registry: Registry, options: MatrixOptions
) -> DataFrame:
    """Return each summary file's contribution to each cell visible in the diagram.

    A file is `decisive` if the cell would fall below the noise threshold without it.
    """
    nodes = materialize(select_nodes(history, registry, options))
    history_with_count = history.withColumn("history_rows", lit(1))
    indexed_registry = index_registry_by_node(registry, nodes)
    # Skip pre-aggregation: a router-day's summary already has one row per exporter and AS pair.
    enriched = indexed_registry.name_sums(
        history_with_count, ROUTER_DAY, ("ibyt", "history_rows"), sum_first=False
    )
    contributions = write_through(
        enriched.where(options.counts())
        .groupBy(*ROUTER_DAY, col("src").alias("src_idx"), col("dst").alias("dst_idx"))
        .agg(
            F.sum("history_rows").alias("history_rows"),
            estimated_bytes(options.sampling_rate).alias("bytes"),
        )
        .withColumn("file_name", summary_file_name())
    )
    cells = contributions.groupBy("src_idx", "dst_idx").agg(
        F.sum("bytes").alias("cell")
    )
    visible_cells = cells.where((col("cell") >= options.min_bytes) & (col("cell") != 0))
    for endpoint in ("src", "dst"):
        labels = nodes.selectExpr(f"idx AS {endpoint}_idx", f"label AS {endpoint}")
        visible_cells = visible_cells.join(broadcast(labels), f"{endpoint}_idx")
    load_dates = LookupTable.of(
        ledger.groupBy("file_name").agg(F.min("load_date").alias("load_date"))
    )
    # Safe to broadcast: the matrix options bound the number of cells.
    lineage = contributions.join(broadcast(visible_cells), ["src_idx", "dst_idx"])
    return load_dates.join_to(lineage, "file_name", "left").select(
        *("src", "dst", *ROUTER_DAY, "file_name", "load_date", "history_rows", "bytes"),
        (col("cell") - col("bytes") < options.min_bytes).alias("decisive"),
    )
