"""Spark settings for tests on small datasets."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def tiny_batches(configure) -> None:
    """Make groups span several Arrow batches and tasks."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
