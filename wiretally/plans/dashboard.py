"""Panel queries for the traffic dashboard.

Every panel covers `from_ms` (inclusive) to `to_ms` (exclusive), both truncated to whole seconds.
Time series have the columns `time`, `metric` and `value`, where `time` is in epoch seconds, rounded
to the nearest multiple of the interval. Addresses and names are grouped by their raw values,
including missing-value markers, and rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    zeroifnull,
)

from wiretally.defaults import FROM_MS, TO_MS
from wiretally.functions.times import (
    DAY,
    HOUR,
    TimeRange,
    epoch_seconds,
    first_and_last_seen,
    round_to_period,
)
from wiretally.functions.values import as_count, lenient_sum
from wiretally.operators.groups import first_per_group
from wiretally.operators.ordered import with_rank
from wiretally.session import checkpoint, run_concurrently
from wiretally.sources.tables import Source, read_timestamped_log
from wiretally.storage import Store, open_output
from wiretally.storage.plain import publish_tables

TOP_NAMES = 30
TOP_NAMES_OVER_TIME = 20
TOP_PAIRS = 30
TOP_ORIGINATORS = 20

# Maps each of the nine published panels to the measure column summed in its summary.
PANEL_MEASURES = {
    "outgoing_bytes_per_host": "value",
    "connections_per_5s": "value",
    "top_dns_queries": "count",
    "top_dns_queries_over_time": "value",
    "unique_dns_queries": "total_count",
    "dns_volume_over_time": "value",
    "top_host_pairs": "total_resp",
    "top_originators": "total_orig_bytes",
    "raw_connections": "total_resp",
}

_HOST_PAIR_KEY = ("id_orig_h", "id_resp_h")


def outgoing_bytes_per_host(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    interval_seconds: int = 60,
) -> DataFrame:
    """Return a time series of bytes sent per originating host."""
    connections = _read_connections(spark, source, from_ms, to_ms)
    return bytes_per_host(connections, interval_seconds).orderBy("time", "metric")


def traffic_auto_interval(
    spark: SparkSession,
    source: Source,
    ranges_ms: Sequence[tuple[int, int]] = (
        (TO_MS - 3000 * 1000, TO_MS),
        (TO_MS - DAY * 1000, TO_MS),
        (FROM_MS, TO_MS),
    ),
) -> DataFrame:
    """Return bytes sent per host for each time range, choosing the interval by range length."""

    def aggregate_range(from_ms: int, to_ms: int) -> DataFrame:
        range_seconds = TimeRange.from_millis(from_ms, to_ms).seconds
        interval = interval_for(range_seconds)
        return bytes_per_host(
            _read_connections(spark, source, from_ms, to_ms), interval
        ).select(
            lit(range_seconds).cast("bigint").alias("range_seconds"),
            lit(interval).alias("interval_seconds"),
            "*",
        )

    return reduce(
        lambda acc, df: acc.union(df),
        (aggregate_range(*bounds) for bounds in ranges_ms),
    )


def connections_per_5s(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    interval_seconds: int = 5,
) -> DataFrame:
    """Return a time series of connection counts."""
    connections = _read_connections(spark, source, from_ms, to_ms)
    return rows_per_interval(connections, interval_seconds).orderBy("time")


def top_host_pairs(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    limit: int = TOP_PAIRS,
) -> DataFrame:
    """Return the top originator-responder pairs by bytes received."""
    pairs = _read_connections(spark, source, from_ms, to_ms).groupBy(*_HOST_PAIR_KEY)
    return busiest_pairs(pairs.agg(*pair_totals()), limit)


def top_originators(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    limit: int = TOP_ORIGINATORS,
) -> DataFrame:
    """Return the top hosts by bytes sent."""
    connections = _read_connections(spark, source, from_ms, to_ms)
    return _top_hosts_by_bytes(connections, lenient_sum("orig_bytes"), limit)


def raw_connections(
    spark: SparkSession, source: Source, from_ms: int = FROM_MS, to_ms: int = TO_MS
) -> DataFrame:
    """Return each host pair's byte totals and the timestamp and port of its first connection."""
    connections = _read_connections(spark, source, from_ms, to_ms)
    return pairs_by_time(
        first_per_group(
            connections, _HOST_PAIR_KEY, ["ts", "id_resp_p"], *pair_totals()
        )
    )


def connection_listing(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export individual connections sorted by time ascending, then bytes received descending.

    Tied rows share a `position`. Reading the output files in name order preserves the sort order.
    """
    connections = _read_connections(spark, source, from_ms, to_ms).select(
        "ts",
        "uid",
        "id_orig_h",
        "id_resp_h",
        "id_resp_p",
        as_count("orig_bytes").alias("orig_bytes"),
        as_count("resp_bytes").alias("resp_bytes"),
    )
    with_sort_key = connections.withColumn(
        "most_first", -coalesce("resp_bytes", lit(-1))
    )
    listing = with_rank(with_sort_key, "position", order=["ts", "most_first"])
    listing = listing.select("position", *connections.columns).withColumn(
        "ts", epoch_seconds("ts")
    )

    store = open_output(spark, output_dir, "connection-listing")
    store.replace("connection_listing", listing)
    store.commit()
    return store.read("connection_listing").orderBy("position", spark_partition_id())


def top_dns_queries(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    limit: int = TOP_NAMES,
) -> DataFrame:
    """Return the most frequently queried DNS names."""
    return top_name_counts(
        aggregate_dns_queries(_read_dns_lookups(spark, source, from_ms, to_ms)), limit
    )


def unique_dns_queries(
    spark: SparkSession, source: Source, from_ms: int = FROM_MS, to_ms: int = TO_MS
) -> DataFrame:
    """Return each DNS name with its count and first and last seen times, most frequent first."""
    return most_requested_first(
        aggregate_dns_queries(_read_dns_lookups(spark, source, from_ms, to_ms))
    )


def dns_volume_over_time(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    interval_seconds: int = 60,
) -> DataFrame:
    """Return a time series of DNS lookup counts."""
    lookups = _read_dns_lookups(spark, source, from_ms, to_ms)
    return rows_per_interval(lookups, interval_seconds).orderBy("time")


def top_dns_queries_over_time(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    interval_seconds: int = 60,
    limit: int = TOP_NAMES_OVER_TIME,
) -> DataFrame:
    """Return a time series of lookup counts for each of the most queried DNS names.

    A null name counts toward `limit` but produces no series.
    """
    lookups = _read_dns_lookups(spark, source, from_ms, to_ms)
    top_name_lookups = _filter_to_top_names(
        lookups, aggregate_dns_queries(lookups), limit
    )
    return _lookups_per_name(top_name_lookups, interval_seconds)


def all_dns_queries_over_time(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    interval_seconds: int = 60,
) -> DataFrame:
    """Return a time series of lookup counts for every DNS name."""
    lookups = _read_dns_lookups(spark, source, from_ms, to_ms)
    return _lookups_per_name(lookups.filter(col("query").isNotNull()), interval_seconds)


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    output_dir: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Overwrite all nine panels and return the row count and measure total of each.

    The panels are committed atomically. The four DNS panels share one scan, and the top hosts are
    derived from the written host pairs, which reduces the log scans from ten to four.
    If `publish_dir` is set, each panel is also exported for other tools as plain Parquet, in a
    subdirectory named after the panel.
    """
    store = open_output(spark, output_dir, "dashboard")
    series = {
        job.__name__: job(spark, source, from_ms, to_ms)
        for job in (outgoing_bytes_per_host, connections_per_5s)
    }
    writes = (
        partial(
            _write_pair_panels, store, raw_connections(spark, source, from_ms, to_ms)
        ),
        partial(
            _write_dns_panels, store, _read_dns_lookups(spark, source, from_ms, to_ms)
        ),
        partial(_write_panels, store, series),
    )
    run_concurrently(spark, writes)
    store.commit()
    if publish_dir:
        publish_tables(
            spark, {panel: store.read(panel) for panel in PANEL_MEASURES}, publish_dir
        )

    summaries = (
        store.read(panel).select(
            lit(panel).alias("panel"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(measure)).alias("total"),
        )
        for panel, measure in PANEL_MEASURES.items()
    )
    return reduce(lambda acc, df: acc.union(df), summaries)


def interval_for(range_seconds: int) -> int:
    """Return an interval, in seconds, that keeps a chart of this time range readable."""
    if range_seconds < HOUR:
        return 60
    return 300 if range_seconds <= DAY else 900


def bytes_per_host(connections: DataFrame, interval_seconds: int) -> DataFrame:
    time_bucket = round_to_period("ts", interval_seconds).alias("time")
    by_host = connections.groupBy(time_bucket, col("id_orig_h").alias("metric"))
    return by_host.agg(lenient_sum("orig_bytes").alias("value"))


def rows_per_interval(rows: DataFrame, interval_seconds: int, *by: str) -> DataFrame:
    time_bucket = round_to_period("ts", interval_seconds).alias("time")
    return rows.groupBy(time_bucket, *by).agg(count("*").alias("value"))


def aggregate_dns_queries(lookups: DataFrame, *by: Column) -> DataFrame:
    return lookups.groupBy(*by, "query").agg(
        count("*").alias("total_count"), *first_and_last_seen(epoch_seconds("ts"))
    )


def most_requested_first(names: DataFrame) -> DataFrame:
    return names.orderBy(desc("total_count"), "query")


def top_name_counts(names: DataFrame, limit: int = TOP_NAMES) -> DataFrame:
    top_names = most_requested_first(names).limit(limit)
    return top_names.select("query", col("total_count").alias("count"))


def pair_totals() -> list[Column]:
    return [
        lenient_sum(f"{side}_bytes").alias(f"total_{side}") for side in ("orig", "resp")
    ]


def pairs_by_time(pairs: DataFrame) -> DataFrame:
    ts = epoch_seconds("ts").alias("ts")
    projected_df = pairs.select(
        ts, *_HOST_PAIR_KEY, "id_resp_p", "total_orig", "total_resp"
    )
    return projected_df.orderBy("ts", desc("total_resp"), *_HOST_PAIR_KEY)


def busiest_pairs(pairs: DataFrame, limit: int = TOP_PAIRS) -> DataFrame:
    totals = pairs.select(*_HOST_PAIR_KEY, "total_orig", "total_resp")
    return totals.orderBy(desc("total_resp"), *_HOST_PAIR_KEY).limit(limit)


def busiest_originators(pairs: DataFrame, limit: int = TOP_ORIGINATORS) -> DataFrame:
    return _top_hosts_by_bytes(pairs, F.sum("total_orig"), limit)


def _read_connections(
    spark: SparkSession, source: Source, from_ms: int, to_ms: int
) -> DataFrame:
    return read_timestamped_log(
        spark, source, "conn_log", TimeRange.from_millis(from_ms, to_ms)
    )


def _read_dns_lookups(
    spark: SparkSession, source: Source, from_ms: int, to_ms: int
) -> DataFrame:
    return read_timestamped_log(
        spark, source, "dns_log", TimeRange.from_millis(from_ms, to_ms)
    )


def _lookups_per_name(lookups: DataFrame, interval_seconds: int) -> DataFrame:
    renamed_df = lookups.withColumnRenamed("query", "metric")
    return rows_per_interval(renamed_df, interval_seconds, "metric").orderBy(
        "time", "metric"
    )


def _filter_to_top_names(lookups: DataFrame, names: DataFrame, limit: int) -> DataFrame:
    """Filter lookups to the top names.

    The names (at most `limit` rows) are broadcast to avoid shuffling the much larger `lookups`.
    """
    return lookups.join(broadcast(top_name_counts(names, limit)), "query", "left_semi")


def _top_hosts_by_bytes(rows: DataFrame, sent: Column, limit: int) -> DataFrame:
    host_totals = rows.groupBy("id_orig_h").agg(sent.alias("total_orig_bytes"))
    return host_totals.orderBy(desc("total_orig_bytes"), "id_orig_h").limit(limit)


def _write_pair_panels(store: Store, pairs: DataFrame) -> None:
    store.replace("raw_connections", pairs)
    pairs = store.read("raw_connections")
    panels = {
        "top_host_pairs": busiest_pairs(pairs),
        "top_originators": busiest_originators(pairs),
    }
    _write_panels(store, panels)


def _write_dns_panels(store: Store, lookups: DataFrame) -> None:
    by_minute = checkpoint(
        aggregate_dns_queries(lookups, round_to_period("ts", 60).alias("time"))
    )
    total = F.sum("total_count")
    names = by_minute.groupBy("query").agg(
        total.alias("total_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    top_names_by_minute = _filter_to_top_names(by_minute, names, TOP_NAMES_OVER_TIME)
    series = top_names_by_minute.selectExpr(
        "time", "query AS metric", "total_count AS value"
    )
    panels = {
        "unique_dns_queries": most_requested_first(names),
        "top_dns_queries": top_name_counts(names),
        "top_dns_queries_over_time": series.orderBy("time", "metric"),
        "dns_volume_over_time": by_minute.groupBy("time")
        .agg(total.alias("value"))
        .orderBy("time"),
    }
    _write_panels(store, panels)


def _write_panels(store: Store, panels: Mapping[str, DataFrame]) -> None:
    run_concurrently(
        store.spark, (partial(store.replace, *panel) for panel in panels.items())
    )
