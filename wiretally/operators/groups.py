"""Select one row per group without shuffling the whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's `by` columns, the `order` columns of its first row, and `aggregates`.

    Each task partially aggregates its rows before the shuffle. Spark sorts by group to do this, and
    a leading hash speeds up the sort because IP addresses share long prefixes.
    """
    grouped = df.groupBy(F.hash(*by).alias("_hash"), *by)
    result = grouped.agg(F.min(struct(*order)).alias("_first"), *aggregates).drop(
        "_hash"
    )
    return result.select(
        *("_first.*" if name == "_first" else name for name in result.columns)
    )
