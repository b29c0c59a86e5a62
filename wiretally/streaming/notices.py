"""Streaming jobs that generate notices and alerts."""

from __future__ import annotations

import math
import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from wiretally.functions.events import is_from_local_host, is_plaintext
from wiretally.functions.times import (
    DAY,
    MAX_EPOCH_SECONDS,
    HOUR,
    MICROS_PER_SECOND,
    period_index,
    with_valid_timestamp,
    utc_day,
)
from wiretally.functions.values import as_count, is_set
from wiretally.operators.intervals import mark_inactivity_gaps
from wiretally.operators.joins import lookup_join
from wiretally.plans.notices import (
    CONNECTION_COLUMNS,
    DEVICE_COLUMNS,
    device_notices,
    device_sightings,
    notice_entries,
    plaintext_notices,
)
from wiretally.plans.ssh import (
    BRUTE_FORCE_FAILURE_THRESHOLD,
    BRUTE_FORCE_WINDOW_SECONDS,
    login_attempts,
)
from wiretally.session import checkpoint, checkpoint_with_metrics, run_concurrently
from wiretally.storage import Store, rebalanced
from wiretally.streaming.combining import deduplicate_rows, deduplicate_by_key
from wiretally.streaming.sinks import (
    LiveTable,
    append_stream_to_table,
    write_stream_to_store,
)

_ACTIVE_HOSTS = "active_hosts"
_ANNOUNCEMENTS = "announcements"
LATE_SIGHTINGS = "late_sightings"
_EVICTION_CUTOFF_KEY = "forgotten_before_micros"

# Require this many hosts to advance event time, since any single host may have a bad timestamp.
_MIN_HOSTS_TO_ADVANCE_TIME = 2

_SEEN = "requests_and_connections"
_MATCHES = "matches"
_MATCH_SCHEMA = (
    "uid string, request_ts timestamp, method string, uri string, conn_ts timestamp, "
    "conn_state string, sent_bytes bigint, received_bytes bigint"
)


def new_devices(
    connections: DataFrame,
    output_dir: str,
    per_port: bool = True,
    forget_after_seconds: int | None = None,
) -> LiveTable:
    """Emit one notice per device, in the first micro-batch that contains it.

    Devices are keyed by originating host and source port, or by host alone if `per_port` is false.
    State is retained indefinitely by default. Set `forget_after_seconds` to bound it: a device may
    then be reported again after that interval, and rows delayed by that much are dropped.
    """
    sightings = device_sightings(connections, per_port).select(
        "device_key", "ts", "uid"
    )
    first_sightings = deduplicate_by_key(
        sightings, ["device_key"], forget_after_seconds, not per_port
    )
    return append_stream_to_table(
        device_notices(first_sightings), output_dir, "notices"
    )


def plaintext_requests(requests: DataFrame, output_dir: str) -> LiveTable:
    """Emit one notice per HTTP request to port 80."""
    return append_stream_to_table(plaintext_notices(requests), output_dir, "notices")


def notice_log(
    connections: DataFrame, requests: DataFrame, output_dir: str
) -> LiveTable:
    """Write new-device and plaintext notices to one table, with their connection details."""
    sightings = device_sightings(connections).select(*CONNECTION_COLUMNS, "proto")
    entries = notice_entries(deduplicate_by_key(sightings, DEVICE_COLUMNS), requests)
    return append_stream_to_table(entries, output_dir, "notices")


def returning_devices(
    connections: DataFrame, output_dir: str, silence_seconds: int = DAY
) -> LiveTable:
    """Report a local host when first seen, and again after a gap longer than `silence_seconds`.

    The only state is the `active_hosts` table, which holds the last-seen time of each host that has
    not timed out, so it does not grow with history. Batches are expected in event-time order. A row
    older than its host's last-seen time is not reported. A row no newer than an evicted sighting
    cannot be evaluated and is written to the `late_sightings` table.

    Bad timestamps do not suppress notices. Future-dated rows are evaluated separately, and neither
    they nor a single host with a fast clock can trigger state eviction.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        eviction_cutoff = store.notes.get(_EVICTION_CUTOFF_KEY, 0)
        is_late = unix_micros("ts") < eviction_cutoff
        sightings = batch_df.filter(~is_late).selectExpr("host", "ts", "ts")
        # Treat a known host as active from before any valid timestamp until it was last seen.
        known_hosts = store.read(
            _ACTIVE_HOSTS, "host string, last_seen timestamp"
        ).select(
            "host",
            timestamp_seconds(lit(-MAX_EPOCH_SECONDS)).alias("since"),
            "last_seen",
        )
        is_future_dated = unix_seconds("last_seen") > time.time() + silence_seconds
        intervals = known_hosts.union(sightings).withColumn("ahead", is_future_dated)
        group_keys = ["host", "ahead"]
        periods = checkpoint(
            mark_inactivity_gaps(
                intervals, group_keys, silence_seconds, col("since"), col("last_seen")
            )
        )
        hosts = periods.groupBy(group_keys).agg(F.max("end").alias("last_seen"))
        is_expired = (
            unix_micros("last_seen")
            < _get_event_time_progress(hosts) - silence_seconds * MICROS_PER_SECOND
        )
        hosts, metrics = checkpoint_with_metrics(
            hosts, horizon=F.max(when(is_expired, unix_micros("last_seen") + 1))
        )

        announcements = periods.filter(
            col("after_silence") & (unix_micros("start") >= 0)
        )
        writes = (
            partial(
                store.append,
                _ANNOUNCEMENTS,
                announcements.selectExpr("host", "start AS seen_at"),
            ),
            partial(
                store.replace, _ACTIVE_HOSTS, hosts.filter(~is_expired).drop("ahead")
            ),
            partial(store.append, LATE_SIGHTINGS, batch_df.filter(is_late)),
        )
        run_concurrently(store.spark, writes)
        store.notes[_EVICTION_CUTOFF_KEY] = max(
            eviction_cutoff, metrics["horizon"] or 0
        )

    def read_announcements(store: Store) -> DataFrame:
        return store.read(_ANNOUNCEMENTS, "host string, seen_at timestamp")

    stream_df = with_valid_timestamp(
        connections.filter(is_from_local_host())
    ).selectExpr("id_orig_h AS host", "ts")
    return write_stream_to_store(
        stream_df, output_dir, process_batch, read_announcements
    )


def _get_event_time_progress(hosts: DataFrame) -> int:
    """Return the latest event time reached by enough hosts, in epoch microseconds."""
    latest_hosts = (
        hosts.filter("NOT ahead")
        .orderBy(desc("last_seen"))
        .limit(_MIN_HOSTS_TO_ADVANCE_TIME)
    )
    return min(
        (row[0] for row in latest_hosts.select(unix_micros("last_seen")).collect()),
        default=0,
    )


def password_guessing(
    logins: DataFrame,
    output_dir: str,
    min_failures: int = BRUTE_FORCE_FAILURE_THRESHOLD,
    period_seconds: int = BRUTE_FORCE_WINDOW_SECONDS,
    slide_seconds: int = 300,
    max_delay_seconds: int | None = None,
) -> LiveTable:
    """Detect SSH brute force by counting distinct failed logins per originator and sliding window.

    An alert is raised by the batch that reaches `min_failures` and updated by later batches, with
    no limit on lateness. Set `max_delay_seconds` to bound the state by dropping later rows.
    """
    window = F.window("ts", f"{period_seconds} seconds", f"{slide_seconds} seconds")
    agg_columns = ["failures", "first_failure", "last_failure"]
    alerts = (
        deduplicate_rows(login_attempts(logins, "F"), "ts", max_delay_seconds)
        .groupBy("id_orig_h", window)
        .agg(count("*"), F.min("ts"), F.max("ts"))
        .toDF("id_orig_h", "period", *agg_columns)
        .filter(col("failures") >= min_failures)
        .select("id_orig_h", col("period.start").alias("period_start"), *agg_columns)
    )

    def merge_alerts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(
            updates, ["id_orig_h", "period_start"], "left_anti"
        ).unionByName(updates)

    def upsert_alerts(updates: DataFrame, store: Store) -> None:
        store.upsert(
            "alerts",
            updates.withColumn("day", utc_day("period_start")),
            "day",
            merge_alerts,
        )

    def read_alerts(store: Store) -> DataFrame:
        return store.read("alerts", alerts.schema).drop("day")

    return write_stream_to_store(
        alerts, output_dir, upsert_alerts, read_alerts, "update"
    )


def plaintext_with_connection(
    requests: DataFrame,
    connections: DataFrame,
    output_dir: str,
    max_age_seconds: int = HOUR,
) -> LiveTable:
    """Join each plaintext request to its connection record, regardless of arrival order.

    Rows match on uid if the connection began 0 to `max_age_seconds` before the request. Connections
    are logged only when they end, which can be arbitrarily late, so both sides are deduplicated and
    stored, partitioned by day. Each batch joins its new rows only to the partitions they can match.
    """
    requests_df = with_valid_timestamp(
        requests.filter(is_plaintext() & is_set("uid"))
    ).select("uid", "ts", lit(True).alias("is_request"), "method", "uri")
    connections_df = with_valid_timestamp(connections.filter(is_set("uid"))).select(
        "uid",
        "ts",
        lit(False).alias("is_request"),
        "conn_state",
        as_count("orig_bytes").alias("sent_bytes"),
        as_count("resp_bytes").alias("received_bytes"),
    )
    stream_df = requests_df.unionByName(
        connections_df, allowMissingColumns=True
    ).withColumn("day", period_index("ts", DAY))
    max_age_days = math.ceil(max_age_seconds / DAY)

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        new_df, metrics = checkpoint_with_metrics(
            batch_df.distinct(), days=collect_set("day")
        )
        candidate_days = {
            day + offset
            for day in metrics["days"]
            for offset in range(-max_age_days, max_age_days + 1)
        }
        existing_df = store.read(_SEEN, stream_df.schema).filter(
            col("day").isin(sorted(candidate_days))
        )
        existing_df = checkpoint(
            existing_df.join(new_df.select("uid").distinct(), "uid", "left_semi")
        )
        new_df = checkpoint(new_df.subtract(existing_df))
        matches = _join_requests_to_connections(
            new_df, new_df.union(existing_df), max_age_seconds
        ).union(_join_requests_to_connections(existing_df, new_df, max_age_seconds))
        writes = (
            partial(store.append, _MATCHES, matches),
            partial(store.append, _SEEN, rebalanced(new_df, "day"), "day"),
        )
        run_concurrently(store.spark, writes)

    return write_stream_to_store(
        stream_df,
        output_dir,
        process_batch,
        lambda store: store.read(_MATCHES, _MATCH_SCHEMA),
    )


def _join_requests_to_connections(
    requests: DataFrame, connections: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Join the request rows in `requests` to the matching connection rows in `connections`.

    Requests are repartitioned by all their columns to spread a skewed uid across tasks. The join
    key includes a time bucket `max_age_seconds` wide; a request can match its own bucket or the
    previous one.
    """
    time_bucket = period_index("ts", max_age_seconds)
    request_columns = ["request_ts", "method", "uri"]
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    requests_df = (
        requests.filter("is_request")
        .select(
            "uid",
            col("ts").alias("request_ts"),
            "method",
            "uri",
            time_bucket.alias("slot"),
        )
        .repartition(num_partitions, "uid", *request_columns)
        .withColumn("slot", explode(array(col("slot") - 1, "slot")))
    )
    connections_df = connections.filter("NOT is_request").select(
        "uid",
        time_bucket.alias("slot"),
        col("ts").alias("conn_ts"),
        "conn_state",
        "sent_bytes",
        "received_bytes",
    )
    within_max_age = (
        f"request_ts BETWEEN conn_ts AND conn_ts + INTERVAL {max_age_seconds} SECONDS"
    )
    return (
        lookup_join(
            requests_df, connections_df, ["uid", "slot"], spread_by=request_columns
        )
        .filter(within_max_age)
        .drop("slot")
    )
