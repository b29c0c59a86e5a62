"""Brute-force DuckDB SQL reference implementations for some of the `queries`."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str, package: str = __package__) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text("utf-8")
