"""Helpers for comparing Spark results against DuckDB."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.made_up import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(query))


def rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps as naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return rows(run_sql(data_dir, query))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    if sorted(map(repr, actual)) == sorted(map(repr, expected)):
        return

    def approx_if_float(value):
        if isinstance(value, float):
            return pytest.approx(value, rel=1e-9, abs=0, nan_ok=True)
        return value

    expected_approx = [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=_sort_key)
    ]
    assert sorted(actual, key=_sort_key) == expected_approx


def assert_matches_sql(result, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_same_rows(rows(result), rows(expected))
