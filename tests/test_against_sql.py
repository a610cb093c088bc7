"""Compare every query that has a unique correct result against its reference SQL on DuckDB."""

import pytest

from flowloom.catalog import QUERIES
from flowloom.graph import sql as graph
from flowloom.plans import sql as plans
from flowloom.reports import sql as reports
from flowloom.streaming import sql as streaming
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (plans, reports, streaming, graph)
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name])
