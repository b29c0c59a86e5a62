"""Sensor health checks: logging gaps, data quality and capture loss."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from wiretally.functions.times import MICROS_PER_SECOND, integer_divide, utc_day
from wiretally.functions.values import as_count, is_set
from wiretally.operators.intervals import mark_inactivity_gaps
from wiretally.sources.imported import LOG_TABLE_SUFFIX
from wiretally.sources.schemas import COLUMN_KINDS
from wiretally.sources.tables import Source, read_table, read_timestamped_log
from wiretally.sources.typed import parse_typed_columns


def logging_gaps(
    spark: SparkSession,
    source: Source,
    log_types: Sequence[str] = ("conn", "dns", "http"),
    longer_than_seconds: int = 1800,
) -> DataFrame:
    """Find intervals in which a log has no rows, indicating sensor downtime or missing files."""

    def read_timestamps(log_type: str) -> DataFrame:
        df = read_timestamped_log(spark, source, log_type + LOG_TABLE_SUFFIX)
        return df.select(lit(log_type).alias("log_type"), "ts")

    timestamps = reduce(lambda acc, df: acc.union(df), map(read_timestamps, log_types))
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    return (
        mark_inactivity_gaps(
            timestamps, ["log_type"], longer_than_seconds, col("ts"), col("ts")
        )
        .filter(col("after_silence") & col("previous_end").isNotNull())
        .selectExpr("log_type", "previous_end AS gap_start", "start AS gap_end")
        .withColumn("gap_seconds", integer_divide(gap_micros, MICROS_PER_SECOND))
    )


def cell_quality(
    spark: SparkSession,
    source: Source,
    log_types: Sequence[str] = (
        "conn",
        "dns",
        "http",
        "ssl",
        "x509",
        "ssh",
        "files",
        "software",
    ),
) -> DataFrame:
    """Count valid, missing and invalid values in each timestamp, numeric or boolean column.

    The import stores raw strings, and jobs silently skip invalid values. This shows how much data
    their results exclude, with each column's lexicographically smallest invalid value as an example.
    """

    def profile_log(log_type: str) -> DataFrame:
        df = read_table(spark, source, log_type + LOG_TABLE_SUFFIX)
        parsed_columns = parse_typed_columns(df)
        validated = df.withColumns(
            {f"{name}_is_valid": v.isNotNull() for name, v in parsed_columns.items()}
        )
        totals = validated.agg(
            array(*map(_column_quality_counts, parsed_columns)).alias("tallies")
        )
        return totals.select(lit(log_type).alias("log_type"), inline("tallies"))

    return reduce(lambda acc, df: acc.union(df), map(profile_log, log_types))


def capture_loss_by_day(
    spark: SparkSession, source: Source, alarming_percent: float = 10
) -> DataFrame:
    """Aggregate capture loss by sensor process and UTC day.

    Each process (`peer`) reports how many TCP ACKs it saw and how many of them acknowledged data it
    never captured (`gaps`). High loss means all other logs are incomplete. Reports are
    deduplicated, and those with no traffic are excluded.
    """
    percent_lost = 100 * col("gaps") / col("acks")
    return (
        read_timestamped_log(spark, source, "capture_loss_log")
        .select(
            "ts", "peer", as_count("gaps").alias("gaps"), as_count("acks").alias("acks")
        )
        .filter(col("gaps").isNotNull() & (col("acks") > 0))
        .distinct()
        .groupBy(utc_day("ts").alias("day"), "peer")
        .agg(
            count("*").alias("reports"),
            F.sum("gaps").alias("gaps"),
            F.sum("acks").alias("acks"),
            (100.0 * F.sum("gaps") / F.sum("acks")).alias("percent_lost"),
            F.max(percent_lost).alias("worst_percent_lost"),
            count_if(percent_lost >= alarming_percent).alias("alarming_reports"),
        )
    )


def _column_quality_counts(column: str) -> Column:
    is_valid = col(f"{column}_is_valid")
    populated_count = count_if(is_set(column))
    valid_count = count_if(is_valid)
    return struct(
        lit(column).alias("column_name"),
        lit(COLUMN_KINDS[column]).alias("kind"),
        valid_count.alias("valid_rows"),
        (count("*") - populated_count).alias("missing_rows"),
        (populated_count - valid_count).alias("junk_rows"),
        F.min(when(is_set(column) & ~is_valid, col(column))).alias("junk_example"),
    )
