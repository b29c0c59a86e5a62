"""Parse string columns into typed values. Malformed values become null and never fail a job.

These functions take column names. Every job calls them many times, so each sends a single SQL
expression to the JVM instead of making one Py4J call per operation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, zeroifnull

# Markers for a field on a truncated line, an unset field and an empty list, respectively.
MISSING_MARKERS = ("", "-", "(empty)")

MAX_PORT = 65535

_COUNT_PATTERN = r"\A[0-9]{1,15}\z"


def is_set(*cells: str) -> Column:
    """Check that none of the columns is null or a missing-value marker. Never returns null."""
    return expr(
        " AND ".join(
            f"{cell} IS NOT NULL AND {cell} NOT IN {MISSING_MARKERS}" for cell in cells
        )
    )


def null_if_missing(cell: str) -> Column:
    """Replace missing-value markers with null."""
    return expr(f"CASE WHEN {cell} NOT IN {MISSING_MARKERS} THEN {cell} END")


def as_count(cell: str) -> Column:
    """Parse a string of 1 to 15 digits as a bigint, returning null for anything else."""
    return expr(f"CASE {_build_count_when_clause(cell)} END")


def count_or_zero(cell: str) -> Column:
    return zeroifnull(as_count(cell))


def lenient_sum(cell: str) -> Column:
    """Sum a string column, treating invalid counts as 0. Returns null only for all-null input."""
    return expr(
        f"sum(CASE {_build_count_when_clause(cell)} WHEN {cell} IS NOT NULL THEN 0 END)"
    )


def byte_totals() -> tuple[Column, Column]:
    """Return the `sent_bytes` and `received_bytes` aggregates, treating unknown values as 0."""
    return (
        F.sum(count_or_zero("orig_bytes")).alias("sent_bytes"),
        F.sum(count_or_zero("resp_bytes")).alias("received_bytes"),
    )


def as_port(cell: str) -> Column:
    port_expr = f"try_cast({cell} AS INT)"
    is_valid_port = f"{cell} RLIKE r'{_COUNT_PATTERN}' AND {port_expr} <= {MAX_PORT}"
    return expr(f"CASE WHEN {is_valid_port} THEN {port_expr} END")


def as_flag(cell: str) -> Column:
    return expr(f"CASE {cell} WHEN 'T' THEN true WHEN 'F' THEN false END")


def items(cell: str) -> Column:
    """Split a comma-separated column into its non-missing values, in order; empty if none."""
    split_expr = f"split(coalesce({cell}, ''), ',')"
    return expr(
        reduce(
            lambda acc, marker: f"array_remove({acc}, '{marker}')",
            MISSING_MARKERS,
            split_expr,
        )
    )


def first_item(cell: str) -> Column:
    return get(items(cell), 0)


def _build_count_when_clause(cell: str) -> str:
    return f"WHEN {cell} RLIKE r'{_COUNT_PATTERN}' THEN try_cast({cell} AS BIGINT)"
