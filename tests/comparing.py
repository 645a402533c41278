"""Helpers for comparing Spark results with DuckDB reference results on the same inputs."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwright import duckdb_sql
from claimwright.sources.inputs import SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def expected_rows(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query's DuckDB SQL and return the result."""
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(duckdb_sql.statement(query_name)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(value) if value is None else str(value)
            for value in row
            if not isinstance(value, float)
        ]
        return non_floats, [
            float(f"{value:.7g}") if abs(value) > 1e-9 else 0.0
            for value in row
            if isinstance(value, float)
        ]

    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=sort_key
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates. Row order is ignored and floats use a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}\nnot {expected_row}"
