"""Assertion helpers that compare Spark results with DuckDB queries or expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types)), (
            actual_df.dtypes,
            types,
        )
        assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(
    actual_df: DataFrame, expected: Iterable[tuple] | DataFrame
) -> None:
    """Assert that rows match in any order. Only doubles are compared with a tolerance."""
    actual_rows = _sort_rows(actual_df.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert is_match, f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return value == wanted
