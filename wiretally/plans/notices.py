"""Notice rules for newly seen devices and plaintext HTTP requests.

The rule logic is shared between batch and streaming. The jobs here replay it over stored logs;
`streaming.notices` applies it as rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    struct,
)

from wiretally.functions.events import is_plaintext
from wiretally.functions.text import dns_name
from wiretally.functions.times import DAY, as_time, period_start, with_valid_timestamp
from wiretally.functions.values import is_set, items
from wiretally.operators.asof import asof_join
from wiretally.operators.groups import first_per_group
from wiretally.sources.tables import Source, read_table, read_timestamped_log
from wiretally.storage import open_output

NOTICE_TYPE = "Notice::Info"

# Columns that describe a notice's connection, and the key columns that identify a device.
CONNECTION_COLUMNS = ("ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p")
DEVICE_COLUMNS = ("id_orig_h", "id_orig_p", "proto")


def new_device_notices(
    spark: SparkSession, source: Source, per_port: bool = True
) -> DataFrame:
    """Return one notice per device, for its earliest connection.

    A device is an originating host and source port, or the host alone if `per_port` is false.
    """
    sightings = device_sightings(read_table(spark, source, "conn_log"), per_port)
    return device_notices(first_per_group(sightings, ["device_key"], ["ts", "uid"]))


def plaintext_http_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Return one notice per HTTP request to port 80."""
    return plaintext_notices(read_table(spark, source, "http_log"))


def notice_log(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the notices from both rules to one table, each with its connection details."""
    store = open_output(spark, output_dir, "notices")
    store.replace("notices", _replay_notices_from_source(spark, source))
    store.commit()
    return store.read("notices")


def notice_digest(
    spark: SparkSession, source: Source, period_seconds: int = DAY
) -> DataFrame:
    """Aggregate notices into one row per period, rule and host for an email digest.

    Both rules fire too often to review individually. Each row has the timestamp and message of the
    host's first notice in the period, the timestamp of its last, and the notice count.
    """
    return digest(
        as_findings(_replay_notices_from_source(spark, source)), period_seconds
    )


def as_findings(notices: DataFrame) -> DataFrame:
    """Project notices onto the findings schema shared by all rules and policies."""
    return notices.selectExpr(
        "rule", "conn.ts", "conn.id_orig_h AS host", "msg AS detail"
    )


def digest(findings: DataFrame, period_seconds: int = DAY) -> DataFrame:
    """Aggregate findings by period, `rule` and `host`. Also requires `ts` and `detail` columns."""
    notices = findings.select(
        period_start("ts", period_seconds).alias("period_start"),
        "rule",
        "host",
        col("ts").alias("first_seen"),
        col("detail").alias("first_msg"),
    )
    return first_per_group(
        notices,
        ["period_start", "rule", "host"],
        ["first_seen", "first_msg"],
        F.max("first_seen").alias("last_seen"),
        count("*").alias("notices"),
    )


def notices_with_hostnames(
    spark: SparkSession, source: Source, max_age_seconds: int = DAY
) -> DataFrame:
    """Enrich the notices from both rules with the responder's hostname for easier triage.

    `resp_hostname` is the name that any host most recently resolved to that address, at most
    `max_age_seconds` earlier. Unlike a live lookup, it reflects DNS as of the time of the notice.
    """
    answers = (
        read_timestamped_log(spark, source, "dns_log")
        .filter(is_set("query"))
        .select("ts", "answers", dns_name("query").alias("resp_hostname"))
        .withColumn("id_resp_h", explode(items("answers")))
    )
    conn_columns = (
        f"conn.{column}" for column in ("ts", "uid", "id_orig_h", "id_resp_h")
    )
    notices = _replay_notices_from_source(spark, source).select(
        "rule", "msg", *conn_columns
    )
    return asof_join(notices, answers, ["id_resp_h"], "resp_hostname", max_age_seconds)


def device_sightings(connections: DataFrame, per_port: bool = True) -> DataFrame:
    """Return connections that identify a device, with a `device_key` like '10.0.0.2-51234/tcp'."""
    if per_port:
        return _with_device_key(
            with_valid_timestamp(connections.filter(is_set(*DEVICE_COLUMNS)))
        )
    hosts = with_valid_timestamp(connections.filter(is_set("id_orig_h")))
    return hosts.withColumn("device_key", col("id_orig_h"))


def device_notices(first_sightings: DataFrame) -> DataFrame:
    return _with_device_notice(first_sightings).select(
        "device_key", "note", "msg", "ts", "uid"
    )


def plaintext_notices(requests: DataFrame) -> DataFrame:
    """Build a notice per plaintext request, with a null `ts` if its timestamp is invalid."""
    return _plaintext_requests(requests).select(
        as_time("ts").alias("ts"), "uid", "id_orig_h", "id_resp_h", "note", "msg"
    )


def notice_entries(first_connections: DataFrame, requests: DataFrame) -> DataFrame:
    """Build notice log entries with columns `rule`, `note`, `msg` and `conn`.

    Covers each device's first connection and plaintext requests with a valid timestamp.
    """

    def build_entries(rule: str, notices: DataFrame) -> DataFrame:
        connection = struct(*CONNECTION_COLUMNS).alias("conn")
        return notices.select(lit(rule).alias("rule"), "note", "msg", connection)

    device_entries = build_entries(
        "new_device", _with_device_notice(_with_device_key(first_connections))
    )
    return device_entries.union(
        build_entries(
            "plaintext_http", _plaintext_requests(with_valid_timestamp(requests))
        )
    )


def replay_notices(connections: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute `notice_entries` over stored logs."""
    sightings = device_sightings(connections)
    first_connections = first_per_group(
        sightings, DEVICE_COLUMNS, ["ts", "uid", "id_resp_h", "id_resp_p"]
    )
    return notice_entries(first_connections, requests)


def _replay_notices_from_source(spark: SparkSession, source: Source) -> DataFrame:
    return replay_notices(
        *(read_table(spark, source, table) for table in ("conn_log", "http_log"))
    )


def _with_device_key(rows: DataFrame) -> DataFrame:
    key = concat("id_orig_h", lit("-"), "id_orig_p", lit("/"), "proto")
    return rows.withColumn("device_key", key)


def _with_device_notice(devices: DataFrame) -> DataFrame:
    message = concat(lit("New device seen: "), "device_key")
    return devices.withColumns({"note": lit(NOTICE_TYPE), "msg": message})


def _plaintext_requests(requests: DataFrame) -> DataFrame:
    method, uri = (coalesce(column, lit("-")) for column in ("method", "uri"))
    message = concat_ws(" ", lit("Plaintext HTTP request:"), method, uri)
    return requests.filter(is_plaintext()).withColumns(
        {"note": lit(NOTICE_TYPE), "msg": message}
    )
