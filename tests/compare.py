"""Assertion helpers that compare Spark results with reference SQL and Python values."""

import json
from pathlib import Path

import duckdb
import pytest

from trendstream.sources.tables import SCHEMAS

_SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def sorted_rows(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def assert_rows_equal(df, expected):
    """Assert that `df` has exactly the expected rows, ignoring order and float rounding."""
    _assert_rows_approx_equal(sorted_rows(df.collect()), sorted_rows(expected))


def assert_matches_sql(df, query, data_dir):
    """Assert that `df` has the same schema and rows as `query` run in DuckDB over `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(query)
        types = [
            _SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        expected = result.fetchall()
    actual = df.collect()
    if df.columns[-1] == "report":
        actual, expected = (_parse_report_column(rows) for rows in (actual, expected))
    _assert_rows_approx_equal(sorted_rows(actual), sorted_rows(expected))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _parse_report_column(rows):
    return [(*row[:-1], json.loads(row[-1])) for row in rows]


def _assert_rows_approx_equal(actual, expected):
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual) == len(expected)


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
