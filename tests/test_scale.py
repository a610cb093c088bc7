"""Scalability tests: scan pruning, size-based broadcast joins and data skew."""

import re
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from flowloom.graph.arcs import PartitionedArcs
from flowloom.graph.links import symmetrize_edges
from flowloom.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from flowloom.operators.ranking import add_row_number, top_n_per_group
from flowloom.operators.sieve import find_duplicates
from flowloom.operators.sightings import count_overlaps, find_cross_router_duplicates
from flowloom.reports import accounting, institutions, queries
from flowloom.reports.transfers import large_transfers
from flowloom.schemas import CONNECTION
from flowloom.session import new_work_folder, get_shared_folder, with_tuning
from tests.compare import collect_sorted_rows
from tests.rows import make_flow, create_flows_df, registry_of

HOT_KEY_RECORD_COUNT = 300_000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_connection(spark) -> DataFrame:
    """One connection with a record every 100 microseconds for 30 s, alternating routers a and b."""
    return spark.range(HOT_KEY_RECORD_COUNT).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS router",
        "timestampadd(MICROSECOND, 100 * id, TIMESTAMP_NTZ '2024-02-05 12:00:00') AS ts",
        "ts AS te",
        *(f"1L AS {name}" for name in (*CONNECTION, "in_if", "sas", "das", "ibyt")),
    )


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, typical_dir, plan_of):
    plan = plan_of(queries.custom_range_matrix(spark, typical_dir))
    assert "GreaterThanOrEqual(capture_day,2023-11-20)" in plan
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "capture_day:date,ibyt:bigint,sas:bigint,das:bigint"
    ]


def test_lookup_table_is_broadcast_only_within_size_limit(spark, configure, plan_of):
    configure({BROADCAST_LIMIT_SETTING: "100000"})
    for width, join_strategy in ((1, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        lookup = LookupTable.of(spark.range(1000).withColumn("name", lit("x" * width)))
        assert join_strategy in plan_of(lookup.join_to(spark.range(10), "id"))


@pytest.mark.usefixtures("without_broadcasts")
def test_large_lookup_table_uses_skew_join(spark, configure, plan_of):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) id", "id AS n"
    )
    joined_df = (
        LookupTable.of(spark.range(1000).distinct())
        .join_to(fact_df, "id")
        .agg(F.sum("n"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_keys_are_salted_when_aqe_is_disabled(spark, configure, plan_of, how):
    configure({"spark.sql.adaptive.enabled": "false"})
    fact_df = spark.range(300).selectExpr("nullif(id % 3, 2) AS id", "id AS n")
    lookup_df = spark.range(1).withColumn("name", lit("hot"))
    joined_df = LookupTable.of(lookup_df).join_to(fact_df, "id", how)
    assert "salt" in plan_of(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "id", how)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(10_000).withColumn("group", col("id") % 2)
    assert "row_number(), 1000, Partial" in plan_of(
        top_n_per_group(df, 1000, ["id"], ["group"])
    )


@pytest.mark.parametrize("limit", [5, 1001])
def test_top_n_is_exact_with_salting_and_large_limits(spark, monkeypatch, limit):
    monkeypatch.setattr("flowloom.operators.ranking.MAX_ROWS_PER_GROUP", 10)
    df = spark.range(10_000).withColumn("group", col("id") % 2)
    expected = [(n, n % 2, n // 2 + 1) for n in range(2 * limit)]
    assert (
        collect_sorted_rows(top_n_per_group(df, limit, ["id"], ["group"])) == expected
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_range_partitioned_row_numbers_match_single_window(spark, configure, by):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, NULL) group", "id % 5 size"
    )
    order_by = [desc("size"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected_df = df.select("*", row_number().over(window), F.sum("size").over(window))
    assert collect_sorted_rows(
        add_row_number(df, order_by, by, {"so_far": col("size")})
    ) == collect_sorted_rows(expected_df)


def test_counts_billions_of_overlaps_without_materializing_pairs(hot_connection):
    pair_count = sum(HOT_KEY_RECORD_COUNT - offset for offset in range(1, 20_001, 2))
    assert collect_sorted_rows(count_overlaps(hot_connection, lit(True))) == [
        ("a", 1, "b", 1, pair_count, pair_count)
    ]


def test_finds_cross_router_duplicates_for_hot_key(hot_connection):
    duplicates_df = find_cross_router_duplicates(hot_connection)
    assert collect_sorted_rows(duplicates_df.groupBy("router").count()) == [
        ("b", HOT_KEY_RECORD_COUNT // 2)
    ]


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Execute a non-adaptive plan and return (column count, records written) for each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    metrics = []
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            metrics.append((node.output().size(), records_written))
    return sorted(metrics)


def test_full_rows_are_shuffled_only_for_duplicate_hashes(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    ids_df = spark.range(-2, 5000, numPartitions=2).selectExpr("abs(id) AS id")
    duplicates_df = find_duplicates(
        ids_df.selectExpr("id", *(f"id * {n} c{n}" for n in range(9))), ["id"]
    )
    assert [
        shuffle for shuffle in collect_shuffle_metrics(duplicates_df) if shuffle[0] > 2
    ] == [(11, 2)]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    records = [
        make_flow(svln=5),
        make_flow(dvln=5),
        make_flow(nh=""),
        make_flow(),
        make_flow(),
        make_flow(),
    ]
    duplicates_df = find_duplicates(
        create_flows_df(spark, *records), telling=["router"]
    )
    assert collect_sorted_rows(duplicates_df, "svln", "dvln", "nh", "surplus") == [
        (None, None, None, 2)
    ]


def test_delivery_report_does_not_shuffle_raw_lines(spark, typical_dir, plan_of):
    plan = plan_of(queries.summary_delivery_report(spark, typical_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "line_text" in line or "fields" in line for line in shuffle_inputs
    )


def test_institution_balance_aggregates_both_directions_in_one_shuffle(
    spark, typical_dir, configure, plan_of, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    materialize_spy = MagicMock(wraps=institutions.materialize)
    monkeypatch.setattr(institutions, "materialize", materialize_spy)
    final_plan = plan_of(queries.institution_balance(spark, typical_dir))
    assert [
        plan_of(*call.args).count(") Exchange")
        for call in materialize_spy.call_args_list
    ] == [1]
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", final_plan) == [
        "label",
        "label",
    ]
    assert (
        final_plan.count(") Exchange") == 2 and "row_number(), 5, Partial" in final_plan
    )


@pytest.fixture
def trace_shuffles(spark, typical_dir, monkeypatch, without_broadcasts) -> list[str]:
    """Return each shuffle's schema for the trace's history aggregation, with broadcasts off."""
    write_spy = MagicMock(wraps=accounting.write_through)
    monkeypatch.setattr(accounting, "write_through", write_spy)
    queries.trace_matrix_cells(spark, typical_dir)
    nodes = [
        write_spy.call_args.args[0]._jdf.queryExecution().executedPlan().initialPlan()
    ]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]


def test_trace_does_not_shuffle_labels(trace_shuffles):
    assert set(re.findall(r"(\w+):string", " ".join(trace_shuffles))) == {"router"}


def test_trace_shuffles_history_once_per_endpoint_and_once_for_cell_aggregation(
    trace_shuffles,
):
    assert sum("capture_day" in schema for schema in trace_shuffles) == 3


def test_graph_iteration_shuffles_vertex_values_but_not_arcs(spark):
    edges_df = spark.range(1, 5001).selectExpr("0L AS src", "id AS dst")
    arcs = PartitionedArcs(symmetrize_edges(edges_df))
    with arcs.stepping():
        joined_df = arcs.carrying(arcs.vertices.where("vertex = 0").drop("degree"))
        assert collect_shuffle_metrics(joined_df) == [(3, 5)]
    assert joined_df.select("piece").distinct().count() == 5


def test_narrow_projection_of_large_registry_is_broadcast(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "5000"})
    registry = registry_of(spark, *((n, "x" * 1000, "AU") for n in range(20)))
    assert (
        registry.keeping("research_flag").lookup.is_small
        and not registry.lookup.is_small
    )


def test_hot_key_produces_one_transfer_per_router(hot_connection):
    transfers_df = large_transfers(hot_connection, min_bytes=1)
    assert (
        collect_sorted_rows(transfers_df, "records")
        == [(HOT_KEY_RECORD_COUNT // 2,)] * 2
    )


def test_tuning_is_temporary_and_does_not_override_session_config(spark, configure):
    configured_key = "spark.sql.codegen.maxFields"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({configured_key: "77"})
    with with_tuning(spark, {unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "77",
            "3",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "77",
        None,
    )


def test_work_folders_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_work_folder(spark, "test")


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
