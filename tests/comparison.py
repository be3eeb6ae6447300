"""Helpers for comparing a DataFrame with a reference SQL query, ignoring row order."""

import math
from datetime import UTC, datetime
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.sources.datasets import DATASETS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in DATASETS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result (float tolerance: 1e-9)."""
    got = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(got) == _get_column_types(expected)
    got_rows = _sorted_rows(got)
    expected_rows = _sorted_rows(expected)
    for got_row, expected_row in zip(got_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"
    assert len(got_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list[Any]]:
    def sort_key(row: list[Any]) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    rows = [
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row.values()
        ]
        for row in table.to_pylist()
    ]
    return sorted(rows, key=sort_key)


def _values_match(got: Any, expected: Any) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected
