"""Parse a log's string columns into their logical types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from wiretally.functions.times import MICROS_PER_SECOND, as_micros, as_time
from wiretally.functions.values import as_count, as_flag, as_port
from wiretally.sources.schemas import COLUMN_KINDS

_PARSERS_BY_KIND = {
    "time": as_time,
    "duration": lambda column: as_micros(column) / MICROS_PER_SECOND,
    "count": as_count,
    "port": as_port,
    "flag": as_flag,
}


def parse_typed_columns(df: DataFrame) -> dict[str, Column]:
    """Return the parsed timestamp, numeric and boolean columns by name; invalid values are null."""
    return {
        name: _PARSERS_BY_KIND[COLUMN_KINDS[name]](name)
        for name in df.columns
        if name in COLUMN_KINDS
    }
