"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps Spark type names to their DuckDB equivalents.
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in a dataset folder and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query."""
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == [row[:2] for row in run_sql(data_dir, f"DESCRIBE {sql}")], columns
    assert_same_rows(collect_sorted_rows(df), run_sql(data_dir, sql))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [value for value in row if not isinstance(value, float)]
        return [
            (value is not None, type(value).__name__, value) for value in non_floats
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
