"""Reference SQL that defines the expected output of the batch jobs with default settings.

The queries target DuckDB and favor clarity over scalability. Tests validate each job against its
reference query. The queries read the log tables through the views in `sql/typed_logs.sql`.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str, package: str = __package__) -> str:
    """Load a package's `sql/<name>.sql` as a single statement, including the views it needs."""
    return wrap_with_typed_logs(_read_sql_file(package, name))


def wrap_with_typed_logs(query: str) -> str:
    return f"{_read_sql_file(__package__, 'typed_logs')}SELECT * FROM (\n{query})"


def has_sql_file(name: str) -> bool:
    return (files(__package__) / "sql" / f"{name}.sql").is_file()


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text("utf-8")
