"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from moodwire.sources.tables import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_sorted_rows(result: DataFrame | list) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps normalized to UTC."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    normalized_rows = [
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized_rows, key=_sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, expected_types)
        ), result.dtypes
        assert_same_rows(result, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
