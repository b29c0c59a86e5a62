"""Per-host network usage reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from wiretally.functions.events import is_from_local_host, is_plaintext
from wiretally.functions.times import connection_end, utc_day
from wiretally.functions.values import (
    byte_totals,
    count_or_zero,
    null_if_missing,
    is_set,
)
from wiretally.operators.groups import first_per_group
from wiretally.operators.intervals import (
    mark_inactivity_gaps,
    count_concurrent_intervals,
)
from wiretally.sources.tables import Source, read_timestamped_log

_HOST_DAY_KEY = ["day", "host"]


def device_daily_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate traffic, peers, top service, lookups and requests per local host and UTC day.

    Each log is pre-aggregated to one row per host and day before the joins.
    """

    def read_keyed_log(table: str, condition: Column) -> DataFrame:
        df = read_timestamped_log(spark, source, table).filter(condition)
        return df.withColumns({"day": utc_day("ts"), "host": col("id_orig_h")})

    connections = read_keyed_log("conn_log", is_from_local_host())
    traffic = connections.groupBy(_HOST_DAY_KEY).agg(
        count("*").alias("connections"),
        *byte_totals(),
        count_distinct(null_if_missing("id_resp_h")).alias("peers"),
    )
    top_services = (
        connections.filter(is_set("service"))
        .groupBy(*_HOST_DAY_KEY, "service")
        .count()
        .groupBy(_HOST_DAY_KEY)
        .agg(F.min(struct(-col("count"), "service"))["service"].alias("top_service"))
    )
    lookup_counts = (
        read_keyed_log("dns_log", is_set("id_orig_h"))
        .groupBy(_HOST_DAY_KEY)
        .agg(
            count("*").alias("dns_lookups"),
            count_if(col("rcode_name") == "NXDOMAIN").alias("failed_lookups"),
        )
    )
    request_counts = (
        read_keyed_log("http_log", is_plaintext())
        .groupBy(_HOST_DAY_KEY)
        .agg(count("*").alias("plaintext_requests"))
    )
    return (
        traffic.join(top_services, _HOST_DAY_KEY, "left")
        .join(lookup_counts, _HOST_DAY_KEY, "left")
        .join(request_counts, _HOST_DAY_KEY, "left")
        .fillna(0, ["dns_lookups", "failed_lookups", "plaintext_requests"])
    )


def device_activity_sessions(
    spark: SparkSession, source: Source, idle_seconds: int = 1800
) -> DataFrame:
    """Sessionize each local host's connections into periods of activity.

    A session ends once the host has had no open connection for more than `idle_seconds`.
    """
    periods = mark_inactivity_gaps(
        read_timestamped_log(spark, source, "conn_log").filter(is_from_local_host()),
        by=["id_orig_h"],
        silence_seconds=idle_seconds,
        start=col("ts"),
        end=connection_end(),
        totals=[
            count("*").alias("rows"),
            F.sum(count_or_zero("orig_bytes")).alias("sent"),
        ],
    )
    running_window = Window.partitionBy("id_orig_h").orderBy("start")
    session_start = F.max(when(col("after_silence"), col("start"))).over(running_window)
    return (
        periods.withColumn("session_start", session_start)
        .groupBy(col("id_orig_h").alias("host"), "session_start")
        .agg(
            F.max("end").alias("session_end"),
            F.sum("rows").alias("connections"),
            F.sum("sent").alias("sent_bytes"),
        )
    )


def peak_concurrent_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Return each originator's peak concurrent connection count and when it was first reached."""
    connections = (
        read_timestamped_log(spark, source, "conn_log")
        .select("id_orig_h", "uid", "ts", connection_end().alias("end"))
        .filter(is_set("id_orig_h") & (col("end") > col("ts")))
        .distinct()
    )
    concurrency = count_concurrent_intervals(
        connections, ["id_orig_h"], col("ts"), col("end")
    )
    return first_per_group(
        concurrency.withColumn("most_first", -col("open")),
        ["id_orig_h"],
        ["most_first", "moment"],
        count("*").alias("connections"),
    ).selectExpr(
        "id_orig_h", "-most_first AS peak_open", "moment AS peak_at", "connections"
    )
