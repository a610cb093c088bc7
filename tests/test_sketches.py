"""Test that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from flowloom.operators.sql import registry
from flowloom.sketches import queries, sampling
from flowloom.sketches.distinct import distinct_per_router_day
from flowloom.sketches.sampling import threshold_sample
from flowloom.sources.dataset import Dataset
from tests.awkward import write_dataset
from tests.compare import collect_sorted_rows, run_sql
from tests.rows import DAY, day, make_flow


def assert_close_counts(estimated: list[tuple], exact: list[tuple], keys: int) -> None:
    assert [row[:keys] for row in estimated] == [row[:keys] for row in sorted(exact)]
    for estimated_row, exact_row in zip(estimated, sorted(exact)):
        for estimate, count in zip(estimated_row[keys:], exact_row[keys:], strict=True):
            assert abs(estimate - count) <= (
                max(3, 0.05 * count) if count else 0
            ), exact_row


def test_distinct_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT router, capture_day, count(*), count(DISTINCT sa), count(DISTINCT (sa, da)),
                  count(DISTINCT (sas, das)) FILTER (sas IS NOT NULL AND das IS NOT NULL)
        FROM flows GROUP BY ALL""",
    )
    assert_close_counts(
        collect_sorted_rows(queries.approx_distinct_hosts(spark, data_dir)),
        exact,
        keys=3,
    )


def test_distinct_counts_when_cardinality_far_exceeds_sketch_size(spark):
    flows_df = spark.range(10**6).selectExpr(
        "'r1' router",
        "1 capture_day",
        "string(id % 300000) sa",
        "string(id) da",
        "id sas",
        "7 das",
    )
    exact = [("r1", 1, 10**6, 300_000, 10**6, 10**6)]
    assert_close_counts(
        collect_sorted_rows(distinct_per_router_day(flows_df)), exact, keys=3
    )


def test_weekly_reach(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""WITH {registry()},
        sent AS (SELECT label, capture_day AS day, da FROM flows JOIN registry ON as_number = sas)
        SELECT p.label, capture_day, count(DISTINCT da) FILTER (day = capture_day),
               count(DISTINCT da)
        FROM pinned_institutions p CROSS JOIN (SELECT DISTINCT capture_day FROM flows)
        LEFT JOIN sent ON sent.label = p.label AND day BETWEEN capture_day - 6 AND capture_day
        GROUP BY p.label, capture_day""",
    )
    assert_close_counts(
        collect_sorted_rows(queries.approx_weekly_reach(spark, data_dir)), exact, keys=2
    )


def test_persisted_sketches_cover_days_missing_from_source(spark, tmp_path):
    lookup_tables = {
        "as_public": [(1, 1, "Alpha", "AU")],
        "pinned_institutions": [(1, "au.Alpha")],
    }
    for offset, hosts in enumerate(["ab", "bc"]):
        flows = [make_flow(capture_day=day(offset), da=host) for host in hosts]
        data_dir = write_dataset(tmp_path / hosts, {**lookup_tables, "flows": flows})
        reach_df = queries.approx_weekly_reach(
            spark, data_dir, str(tmp_path / "sketches")
        )
    assert collect_sorted_rows(reach_df) == [
        ("au.Alpha", DAY, 2, 2),
        ("au.Alpha", day(1), 2, 3),
    ]


def test_quantiles_are_input_values_within_rank_tolerance(spark, large_dir):
    exact = run_sql(
        large_dir,
        "SELECT router, pr, list_sort(list(ibyt)) FROM flows GROUP BY ALL ORDER BY 1, 2",
    )
    estimated = collect_sorted_rows(
        queries.approx_flow_size_quantiles(spark, large_dir)
    )
    for (*key, sizes), (router, pr, count, *quantiles, max_size) in zip(
        exact, estimated, strict=True
    ):
        assert (key, len(sizes), sizes[-1]) == ([router, pr], count, max_size)
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sizes, value) + 1
            max_rank = bisect_right(sizes, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_heavy_pairs_match_exact_heavy_hitters(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT sas, das, 100 * sum(ibyt) AS bytes FROM flows
        WHERE ibyt > 0 AND sas IS NOT NULL AND das IS NOT NULL
        GROUP BY sas, das QUALIFY 1000 * sum(ibyt) >= sum(sum(ibyt)) OVER ()""",
    )
    assert collect_sorted_rows(queries.approx_heavy_pairs(spark, data_dir)) == sorted(
        exact
    )


def test_sample_keeps_large_flows_and_estimates_bytes_per_router(spark, data_dir):
    flows = run_sql(
        data_dir, "SELECT router, capture_day, ts, sa, da, sas, das, ibyt FROM flows"
    )
    sample = collect_sorted_rows(queries.weighted_flow_sample(spark, data_dir))
    large_flows = Counter(row for row in flows if row[-1] >= 10**6)
    assert (
        large_flows
        <= Counter(row[:-1] for row in sample)
        <= Counter(r for r in flows if r[-1] > 0)
    )
    for router in {row[0] for row in flows}:
        sizes = [row[-1] for row in flows if row[0] == router and row[-1] > 0]
        tolerance = (
            5 * math.sqrt(10**6 * sum(size for size in sizes if size < 10**6))
            + 3 * 10**6
        )
        assert (
            abs(sum(row[-1] for row in sample if row[0] == router) - sum(sizes))
            <= tolerance
        )


def test_sample_depends_on_seed_but_not_row_order(spark, typical_dir):
    flows_df = Dataset(spark, typical_dir).flows.select("router", "sas", "ibyt")
    sample = collect_sorted_rows(threshold_sample(flows_df))
    assert (
        collect_sorted_rows(
            threshold_sample(flows_df.repartition(5).sortWithinPartitions("ibyt"))
        )
        == sample
    )
    assert collect_sorted_rows(threshold_sample(flows_df, seed=1)) != sample


def test_duplicate_rows_are_sampled_independently(spark, monkeypatch):
    duplicates_df = spark.range(100_000).selectExpr("100000L AS ibyt")
    sample_count = threshold_sample(duplicates_df).count()
    assert abs(sample_count - 10_000) < 500
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 999)
    assert threshold_sample(duplicates_df).count() == sample_count
