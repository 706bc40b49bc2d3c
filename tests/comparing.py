"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from paystrata.definitions import prepend_shared_ctes

Rows = DataFrame | Iterable[Sequence]

RAW_TABLES = ("raw_users", "raw_transactions", "raw_details", "raw_csv_lines")

SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(folder: str, statement: str, *cte_names: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB statement over the raw tables in the folder, with the named shared CTEs."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.read_parquet(str(Path(folder) / f"{table}.parquet")).create_view(
            table
        )
    return connection.sql(prepend_shared_ctes(statement, cte_names))


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Rows, expected: Rows):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = _sorted(actual)
    expected_rows = _sorted(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows against {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, folder: str, statement: str, *cte_names: str):
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = run_sql(folder, statement, *cte_names)
    actual_schema = [(name, SQL_TYPES[dtype]) for name, dtype in actual.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_same_rows(actual, expected.fetchall())


def _sorted(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_numeric = [
            repr(value) for value in row if not isinstance(value, float | int)
        ]
        numbers = [value + 0.0 for value in row if isinstance(value, float | int)]
        return (
            non_numeric,
            [f"{number:.6e}" for number in numbers],
            list(map(repr, numbers)),
        )

    return sorted(
        rows_of(rows) if isinstance(rows, DataFrame) else map(tuple, rows), key=sort_key
    )


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
