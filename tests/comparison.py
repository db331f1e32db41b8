"""Helpers for comparing Spark job output with DuckDB query results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _normalize_value(value: object) -> object:
    """Convert timestamps to naive UTC; Spark's are in local time and DuckDB's timezone-aware."""
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _order(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that rounding errors cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_order)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: list[tuple], *columns: str) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = collect_sorted_rows(df, *columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:8]}"
    for actual_row, expected_row in zip(actual, sorted(expected, key=_order)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the query's schema and rows, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
        rows = expected.fetchall()
    assert_rows(df, rows)
    return len(rows)


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the source tables and return its rows, with timestamps in UTC."""
    with connect_duckdb(data_dir) as connection:
        return [
            tuple(map(_normalize_value, row)) for row in connection.sql(sql).fetchall()
        ]
