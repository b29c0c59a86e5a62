"""Network-wide bandwidth usage and outbound traffic by destination country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from wiretally.defaults import FROM_MS, TO_MS
from wiretally.functions.events import is_outbound
from wiretally.functions.times import (
    MICROS_PER_SECOND,
    TimeRange,
    as_micros,
    integer_divide,
    utc_day,
)
from wiretally.functions.values import byte_totals, count_or_zero, is_set
from wiretally.operators.geolocation import with_location
from wiretally.sources.tables import Source, read_table, read_timestamped_log

_BYTE_COLUMNS = ("sent_bytes", "received_bytes")


def bandwidth_over_time(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    period_seconds: int = 900,
) -> DataFrame:
    """Return bytes per period, prorating each connection's bytes over its duration.

    Attributing a long transfer to its start time would create a false spike. Each connection is
    split into at most three ranges: its first period, its last period, and the full periods between.
    Identical ranges are aggregated before being exploded, so long connections add no extra cost.
    """
    time_range = TimeRange.from_millis(from_ms, to_ms)
    start_offset = unix_micros("ts") - time_range.start * MICROS_PER_SECOND
    # Treat a missing or zero duration as one microsecond so the connection falls in one period.
    duration_micros = greatest(as_micros("duration"), lit(1))
    intervals_df = (
        read_timestamped_log(spark, source, "conn_log", TimeRange(0, time_range.end))
        .withColumn("length", duration_micros)
        .select(
            "length",
            greatest(start_offset, lit(0)).alias("start"),
            least(
                start_offset + col("length"),
                lit(time_range.seconds * MICROS_PER_SECOND),
            ).alias("end"),
            count_or_zero("orig_bytes").alias("sent_bytes"),
            count_or_zero("resp_bytes").alias("received_bytes"),
        )
    )
    overlap_ratio = col("overlap") / col("length")
    return (
        intervals_df.select(
            "length",
            *_BYTE_COLUMNS,
            inline(_period_overlap_ranges(period_seconds * MICROS_PER_SECOND)),
        )
        .filter((col("overlap") > 0) & (col("first") <= col("last")))
        .groupBy("first", "last")
        .agg(
            *(
                F.sum(col(column) * overlap_ratio).alias(column)
                for column in _BYTE_COLUMNS
            )
        )
        .withColumn("number", explode(sequence("first", "last")))
        .groupBy((col("number") * period_seconds + time_range.start).alias("time"))
        .agg(*(F.sum(column).alias(column) for column in _BYTE_COLUMNS))
        .filter(col("sent_bytes") + col("received_bytes") > 0)
    )


def traffic_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate outbound traffic by UTC day and destination country (null if unknown)."""
    server_totals_df = (
        read_timestamped_log(spark, source, "conn_log")
        .filter(is_outbound())
        .groupBy(utc_day("ts").alias("day"), "id_resp_h")
        .agg(count("*").alias("connections"), *byte_totals())
    )
    return (
        with_location(
            server_totals_df, "id_resp_h", read_table(spark, source, "geo_ranges")
        )
        .groupBy("day", "country_code")
        .agg(
            F.sum("connections").alias("connections"),
            count_if(is_set("id_resp_h")).alias("servers"),
            *(F.sum(column).alias(column) for column in _BYTE_COLUMNS),
        )
    )


def _period_overlap_ranges(period_micros: int) -> Column:
    """Split [`start`, `end`) into period ranges (`first` to `last`) with a per-period `overlap`."""
    start, end = col("start"), col("end")
    start_period = integer_divide(start, period_micros)
    end_period = integer_divide(end, period_micros)

    def build_range(first: Column, last: Column, overlap: Column) -> Column:
        return struct(
            first.alias("first"), last.alias("last"), overlap.alias("overlap")
        )

    return array(
        build_range(
            start_period,
            start_period,
            least(end, (start_period + 1) * period_micros) - start,
        ),
        build_range(
            start_period + 1, end_period - 1, lit(period_micros).cast("bigint")
        ),
        build_range(
            end_period,
            end_period,
            when(end_period > start_period, end - end_period * period_micros),
        ),
    )
