"""Overlap counting and gap detection for time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, unix_micros

from wiretally.functions.times import MICROS_PER_SECOND, period_index
from wiretally.operators.ordered import SUM, with_running_aggregate


def count_concurrent_intervals(
    intervals: DataFrame, by: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return each interval's group, start time (`moment`) and concurrency at that time (`open`).

    Intervals are half-open: [start, end). Those with the same start are counted sequentially, so
    only the last has the full count. This sweep-line algorithm scales with the number of intervals,
    not the number of overlaps.
    """
    endpoints = array(
        struct(start.alias("moment"), lit(1).alias("step")),
        struct(end.alias("moment"), lit(-1).alias("step")),
    )
    events = intervals.select(*by, inline(endpoints))
    running_counts = with_running_aggregate(
        events, "open", SUM, "step", by, order=["moment", "step"]
    )
    return running_counts.filter(col("step") > 0).drop("step")


def mark_inactivity_gaps(
    intervals: DataFrame,
    by: Sequence[str],
    silence_seconds: int,
    start: Column,
    end: Column,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Flag inactivity gaps longer than `silence_seconds` within each group.

    No such gap fits between intervals that start in the same time bucket of that length, so each
    bucket is pre-aggregated to one row: its earliest `start`, its latest `end` and the `totals`.
    The window's input size therefore depends on the time range, not the traffic volume.
    Adds `previous_end`, the latest end in earlier buckets, and the `after_silence` flag, which is
    also true for a group's first bucket.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = unix_micros("start") - unix_micros("previous_end")
    return (
        intervals.groupBy(*by, period_index(start, silence_seconds).alias("_period"))
        .agg(F.min(start).alias("start"), F.max(end).alias("end"), *totals)
        .drop("_period")
        .withColumn("previous_end", F.max("end").over(preceding))
        .withColumn(
            "after_silence",
            coalesce(gap > silence_seconds * MICROS_PER_SECOND, lit(True)),
        )
    )
