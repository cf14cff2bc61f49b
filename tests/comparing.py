"""Helpers for comparing Spark results with DuckDB queries or expected rows built in Python."""

import math
from collections.abc import Iterable, Sequence
from itertools import zip_longest
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from feedwatch.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with every input table registered as a view."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        table_path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows."""
    connection = connect_duckdb(data_dir)
    schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema_rows
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_rows_equal(actual_df, connection.execute(sql).fetchall())


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has the expected rows, including duplicates, in any order."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip_longest(
        actual_rows, expected_rows, fillvalue=()
    ):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"{len(actual_rows)} rows for {len(expected_rows)}; first found {actual_row} for {expected_row}"


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
