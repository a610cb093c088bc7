"""Named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowloom.graph import queries as graph
from flowloom.learning import queries as learning
from flowloom.plans import queries as plans
from flowloom.reports import queries as reports
from flowloom.sketches import queries as sketches
from flowloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, streaming, graph, sketches, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}


def get_query_description(name: str) -> str:
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
