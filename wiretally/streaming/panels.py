"""Streaming jobs that keep dashboard panels up to date."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_seconds,
)

from wiretally.functions.times import (
    DAY,
    HOUR,
    as_time,
    integer_divide,
    is_valid_timestamp,
    round_to_period,
    with_valid_timestamp,
)
from wiretally.incremental.summaries import Summary
from wiretally.plans import dashboard
from wiretally.session import checkpoint_with_metrics, run_concurrently
from wiretally.storage import Store
from wiretally.streaming.sinks import LiveTable, write_stream_to_store

_LEADERBOARD_TABLE = "board"
_LEADERBOARD_SCHEMA = (
    "place int, query string, total_count bigint, first_seen double, last_seen double"
)

_SECONDS_PER_MINUTE = 60
_CLOSED = "closed_minutes"
_OPEN = "open_minutes"
_LATE = "late_lookups"
_COUNTS_SCHEMA = "time bigint, value bigint"
_CLOSED_BEFORE_KEY = "closed_before"


def outgoing_bytes_per_host(
    connections: DataFrame, output_dir: str, interval_seconds: int = 60
) -> LiveTable:
    """Build a time series of bytes sent per host. Late rows are always counted."""
    aggregate_fn = partial(dashboard.bytes_per_host, interval_seconds=interval_seconds)
    return _build_time_series(connections, output_dir, aggregate_fn)


def connection_counts(
    connections: DataFrame, output_dir: str, interval_seconds: int = 5
) -> LiveTable:
    """Build a time series of connection counts. Late rows are always counted."""
    aggregate_fn = partial(
        dashboard.rows_per_interval, interval_seconds=interval_seconds
    )
    return _build_time_series(connections, output_dir, aggregate_fn)


def top_dns_queries(
    lookups: DataFrame, output_dir: str, limit: int = dashboard.TOP_NAMES
) -> LiveTable:
    """Maintain an all-time leaderboard of the most queried DNS names, updated after each batch.

    Counts only increase, so the only candidates are names on the previous leaderboard or in the
    current batch. Work per batch therefore scales with batch size, not the number of known names.
    """

    def read_leaderboard(store: Store) -> DataFrame:
        return store.read(_LEADERBOARD_TABLE, _LEADERBOARD_SCHEMA)

    def update_leaderboard(updates: DataFrame, store: Store) -> None:
        previous_leaderboard = read_leaderboard(store).drop("place")
        candidates = (
            dashboard.most_requested_first(updates)
            .limit(limit)
            .unionByName(previous_leaderboard)
            .groupBy("query")
            .agg(F.max("total_count"), F.min("first_seen"), F.max("last_seen"))
            .toDF(*previous_leaderboard.columns)
        )
        entry = struct(
            (-col("total_count")).alias("order"), *previous_leaderboard.columns
        )
        leaderboard = (
            candidates.agg(
                F.slice(sort_array(collect_list(entry)), 1, limit).alias("entries")
            )
            .select(posexplode("entries").alias("place", "entry"))
            .select((col("place") + 1).alias("place"), "entry.*")
        )
        store.replace(_LEADERBOARD_TABLE, leaderboard.drop("order"))

    query_stats = dashboard.aggregate_dns_queries(with_valid_timestamp(lookups))
    return write_stream_to_store(
        query_stats, output_dir, update_leaderboard, read_leaderboard, "update"
    )


def dns_volume(
    lookups: DataFrame, output_dir: str, patience_seconds: int = HOUR
) -> LiveTable:
    """Append finalized per-minute DNS lookup counts, storing late rows separately.

    A one-minute window closes once a lookup more than `patience_seconds` past its end is seen. Late
    rows, which a watermark would drop, are written to the `late_lookups` table. Reading returns
    each closed window's appended `value`, its `late_rows`, and their `total`.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        is_late = col("time") < store.notes.get(_CLOSED_BEFORE_KEY, 0)
        minute_counts, metrics = checkpoint_with_metrics(
            batch_df.select("time", lit(1).alias("value"), as_time("ts").alias("ts"))
            .unionByName(store.read(_OPEN, _COUNTS_SCHEMA), allowMissingColumns=True)
            .groupBy("time")
            .agg(F.sum("value").alias("value"), F.max("ts").alias("newest")),
            newest=unix_seconds(F.max("newest")),
            late_minutes=count_if(is_late),
        )
        if metrics["late_minutes"]:
            store.append(_LATE, batch_df.filter(is_late))
        cutoff = (metrics["newest"] or 0) - patience_seconds - _SECONDS_PER_MINUTE // 2
        _close(store, minute_counts.filter(~is_late).drop("newest"), cutoff)

    def read_counts(store: Store) -> DataFrame:
        closed_df = store.read(_CLOSED, _COUNTS_SCHEMA).selectExpr(
            "time", "value", "0 AS late"
        )
        late_df = store.read(_LATE, "time bigint").selectExpr(
            "time", "0 AS value", "1 AS late"
        )
        return (
            closed_df.union(late_df)
            .groupBy("time")
            .agg(F.sum("value").alias("value"), F.sum("late").alias("late_rows"))
            .withColumn("total", col("value") + col("late_rows"))
        )

    minute = round_to_period(as_time("ts"), _SECONDS_PER_MINUTE)
    stream_df = lookups.filter(is_valid_timestamp("ts")).withColumn("time", minute)
    return write_stream_to_store(stream_df, output_dir, process_batch, read_counts)


def close_dns_volume(spark: SparkSession, output_dir: str) -> None:
    """Permanently close the remaining open windows of a stopped `dns_volume` job."""
    store = Store(spark, output_dir)
    open_minutes = store.read(_OPEN, _COUNTS_SCHEMA)
    (latest_minute,) = open_minutes.agg(F.max("time")).first()
    if latest_minute is not None:
        _close(store, open_minutes, before=latest_minute + 1)
        store.commit()


def _close(store: Store, open_minutes: DataFrame, before: int) -> None:
    is_final = col("time") < before
    writes = (
        partial(store.append, _CLOSED, open_minutes.filter(is_final)),
        partial(store.replace, _OPEN, open_minutes.filter(~is_final)),
    )
    run_concurrently(store.spark, writes)
    store.notes[_CLOSED_BEFORE_KEY] = max(
        before, store.notes.get(_CLOSED_BEFORE_KEY, 0)
    )


def _build_time_series(
    connections: DataFrame,
    output_dir: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Append partial aggregates per batch and sum them on read. No other state is kept."""
    summary = Summary(
        table="panel",
        log="conn_log",
        summarise=lambda batch_df: aggregate_fn(with_valid_timestamp(batch_df)),
        totals={"value": F.sum},
        partition=lambda: integer_divide("time", DAY),
        key_fixes_partition=False,
    )
    return write_stream_to_store(
        connections, output_dir, summary.append, summary.stored_in
    )
