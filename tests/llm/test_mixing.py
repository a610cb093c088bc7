"""Tests for weighted mixing of data sources."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from flowloom.llm.mixing import (
    Mixture,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    compute_source_targets,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import table

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
MIXTURE = Mixture(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(["B", "a", "é", None], [1, 3, 12, 4], k=600)
    rows = [
        (doc_id, source, "w " * int(rng.paretovariate(1.5) * 9))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (700, "a", None),
        (701, "wordless", ""),
        (None, "a", "x y"),
        (702, "é", "w " * 3000),
    ]
    return rows + [(800, "é", "the same row")] * 300


@pytest.mark.parametrize(
    "mixture, targets",
    [
        # Split 1500 words 5:2:1:5. B and null are capped at 200 and 400, then a at 500, leaving 400.
        (MIXTURE, {"B": 200, "a": 500, "é": 400, None: 400}),
        (
            Mixture(named_weights({"a": 3, None: 1}), 0.4),
            {"B": 0, "a": 300, "é": 0, None: 100},
        ),
        (
            Mixture(named_weights({}, default=1), 9, 1),
            {"B": 100, "a": 250, "é": 450, None: 200},
        ),
    ],
    ids=["excess is shared twice", "unweighted sources", "more than all can give"],
)
def test_compute_source_targets(spark, mixture, targets):
    sizes = [("B", 100), ("a", 250), ("é", 450), (None, 200)]
    targets_df = compute_source_targets(
        table(spark, "source string, source_size long", sizes), mixture
    )
    assert dict(collect_sorted_rows(targets_df, "source", "target")) == pytest.approx(
        targets
    )


def test_plan_is_order_independent_and_within_one_document_of_targets(
    spark, tiny_batches
):
    rows = make_skewed_rows()
    plan = plan_mix(table(spark, DOCUMENTS_SCHEMA, rows), MIXTURE).collect()
    assert Counter(plan) == Counter(
        plan_mix(table(spark, DOCUMENTS_SCHEMA, rows[::-1], 5), MIXTURE).collect()
    )
    assert len(plan) == len(rows)
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        expected_copies = source_rows[0].target / (source_rows[0].source_size or 1)
        assert source_rows[0].source_size == sum(row["size"] for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row["size"] for row in source_rows)


def test_output_row_counts_match_plan(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, make_skewed_rows())
    docs = docs.withColumns(
        dict.fromkeys(["identity", "copy", "size", "place"], lit("mine"))
    )
    planned_counts = Counter()
    for row in plan_mix(docs, MIXTURE).collect():
        planned_counts[row.doc_id, "mine"] += row.copies
    mixed_df = mix_sources(docs, MIXTURE)
    assert (
        mixed_df.columns == docs.columns
        and Counter(collect_sorted_rows(mixed_df, "doc_id", "copy")) == planned_counts
    )


def test_empty_input(spark):
    assert mix_sources(table(spark, DOCUMENTS_SCHEMA, []), MIXTURE).collect() == []
