"""As-of join: match each row to the most recent record with the same join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from wiretally.functions.times import MICROS_PER_SECOND
from wiretally.operators.ordered import MIN, with_running_aggregate


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    value_col: str,
    max_age_seconds: int,
) -> DataFrame:
    """Add `value_col` from the latest `right` row 0 to `max_age_seconds` before each `left` row.

    Ties on `ts` resolve to the smallest value, and unmatched rows get null. Both sides are unioned
    and sorted, which avoids a many-to-many join on the key.
    """
    micros = unix_micros("ts")
    latest_first = struct((-micros).alias("negated_time"), value_col).alias("_fact")
    combined = left.unionByName(
        right.select(*on, "ts", latest_first), allowMissingColumns=True
    )
    combined = combined.withColumn("_is_row", col("_fact").isNull())
    is_recent = (
        micros + col("_latest.negated_time") <= max_age_seconds * MICROS_PER_SECOND
    )
    return (
        with_running_aggregate(
            combined, "_latest", MIN, "_fact", by=on, order=["ts", "_is_row"]
        )
        .filter("_is_row")
        .select(
            *left.columns, when(is_recent, col("_latest")[value_col]).alias(value_col)
        )
    )
