"""Helpers for comparing query results as multisets of plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

Row = dict[str, Any]


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def collect_dicts(df: DataFrame) -> list[Row]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return _normalize_value(df.toArrow().to_pylist())


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def read_table_rows(tables_dir: str, table_name: str) -> list[Row]:
    return _normalize_value(
        pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()
    )


def run_duckdb_query(tables_dir: str, query: str) -> list[Row]:
    """Run `query` in DuckDB, with each Parquet table in `tables_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(path.stem)
        return _normalize_value(connection.sql(query).to_arrow_table().to_pylist())


def assert_rows_equal(df: DataFrame, expected: Iterable[Row | tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    columns = df.columns
    expected_rows = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=True))
        for r in expected
    ]
    actual_rows = collect_dicts(df)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        if not all(
            _is_close(actual_row[column], expected_row[column]) for column in columns
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-15)
    return actual == expected


def _sort_key(row: Row) -> tuple:
    """Build a sort key with floats last, so that rounding errors cannot pair up the wrong rows."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
