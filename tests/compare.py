"""Helpers for comparing Spark results with reference SQL and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from ledgermart.definitions import build_definition_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection


def query_reference_rows(query_name: str, data_dir) -> list[tuple]:
    """Run the named reference query and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(build_definition_sql(query_name)).fetchall()


def query_reference_frame(query_name: str, data_dir) -> pd.DataFrame:
    """Run the named reference query and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(build_definition_sql(query_name)).df()


def assert_matches_reference(actual_df: DataFrame, query_name: str, data_dir) -> int:
    """Assert that the schema and rows match the reference query, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(build_definition_sql(query_name))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_same_rows(actual_df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-13)
    return got == wanted
