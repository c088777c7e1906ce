"""Helpers for comparing job output with DuckDB SQL or expected rows, ignoring order and using a float tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9

# Absolute tolerance applies only to log-scale or relative results, since a flux of 1e-12 is a meaningful value.
_ABSOLUTE_TOLERANCE = 1e-13


def run_sql(sql: str, tables: str) -> pa.Table:
    """Run a DuckDB query with the directory's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            if path.stem in sql:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _is_close(left, right, abs_tol: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=abs_tol)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(value, right[name], 0 if "flux" in name else _ABSOLUTE_TOLERANCE)
            for name, value in left.items()
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, abs_tol) for pair in zip(left, right)
        )
    return left == right


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so rounding errors do not change which rows are compared."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        str(value) for value in values if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value:.6e}" for value in values if isinstance(value, float)
    ]


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts in a deterministic order."""
    return sorted(df.toArrow().to_pylist(), key=_sort_key)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual_rows, sorted(expected, key=_sort_key)):
        assert row == expected_row or _is_close(
            row, expected_row, 0
        ), f"\n   found {row}\nexpected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, tables: str) -> int:
    """Assert that the DataFrame has the same columns and rows as the query result, and return the row count."""
    expected = run_sql(sql, tables)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected.to_pylist())
    return expected.num_rows
