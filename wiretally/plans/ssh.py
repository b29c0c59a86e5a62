"""SSH login analysis: brute-force detection, suspicious endpoints and geolocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from wiretally.functions.text import ascii_lower
from wiretally.functions.times import (
    MICROS_PER_SECOND,
    add_micros,
    with_valid_timestamp,
)
from wiretally.functions.values import is_set, items
from wiretally.operators.geolocation import with_location
from wiretally.operators.intervals import count_concurrent_intervals
from wiretally.operators.joins import lookup_join
from wiretally.sources.tables import Source, read_table

BRUTE_FORCE_FAILURE_THRESHOLD = 30
BRUTE_FORCE_WINDOW_SECONDS = 1800

# Matches hostnames whose first label indicates a DNS, mail, web or file server.
SERVER_NAME_PATTERN = r"\A(ns|dns|smtp|mail|pop|imap|www|ftp)[0-9]*\."


def ssh_password_guessing(
    spark: SparkSession,
    source: Source,
    min_failures: int = BRUTE_FORCE_FAILURE_THRESHOLD,
    within_seconds: int = BRUTE_FORCE_WINDOW_SECONDS,
) -> DataFrame:
    """Find originators with a burst of failed logins, flagging any success at or after detection.

    Each failure opens an interval of `within_seconds`. The number of intervals open at the time of
    a failure is the failure count for the sliding window ending there.
    """
    logins = read_table(spark, source, "ssh_log")
    expiry = add_micros("ts", within_seconds * MICROS_PER_SECOND)
    brute_force_hosts = (
        count_concurrent_intervals(
            login_attempts(logins, "F").distinct(), ["id_orig_h"], col("ts"), expiry
        )
        .groupBy("id_orig_h")
        .agg(
            F.min(when(col("open") >= min_failures, col("moment"))).alias(
                "detected_at"
            ),
            F.max("open").alias("peak_failures"),
            count("*").alias("total_failures"),
        )
        .filter(col("detected_at").isNotNull())
    )
    latest_successes = (
        login_attempts(logins, "T")
        .groupBy("id_orig_h")
        .agg(F.max("ts").alias("success"))
    )
    later_success = coalesce(col("success") >= col("detected_at"), lit(False))
    return brute_force_hosts.join(latest_successes, "id_orig_h", "left").select(
        *brute_force_hosts.columns, later_success.alias("later_success")
    )


def ssh_interesting_hostnames(
    spark: SparkSession, source: Source, pattern: str = SERVER_NAME_PATTERN
) -> DataFrame:
    """Find successful logins to or from hosts whose name indicates a DNS, mail, web or file server.

    Logins from such servers are rare, and few users should log in to them. `hostname` is the
    lexicographically smallest of the address's lowercased DNS names that match `pattern`.
    """
    hostnames = (
        read_table(spark, source, "dns_log")
        .withColumn("name", ascii_lower("query"))
        .filter(is_set("query") & col("name").rlike(pattern))
        .select("name", explode(items("answers")).alias("address"))
        .distinct()
        .groupBy("address")
        .agg(F.min("name").alias("hostname"), count("*").alias("name_count"))
    )
    endpoints = (
        read_table(spark, source, "ssh_log")
        .filter((col("auth_success") == "T") & is_set("uid"))
        .selectExpr("uid", "id_orig_h AS client", "id_resp_h AS server")
        .unpivot("uid", ["client", "server"], "side", "address")
    )
    matched_endpoints = lookup_join(endpoints, hostnames, "address")
    return matched_endpoints.select(
        "uid", "side", "address", "hostname", "name_count"
    ).distinct()


def ssh_geo_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Geolocate remote SSH endpoints, with login and failure counts per address and direction."""
    remote_address = when(col("direction") == "INBOUND", col("id_orig_h")).when(
        col("direction") == "OUTBOUND", col("id_resp_h")
    )
    group_keys = ["remote_address", "direction"]
    totals = (
        read_table(spark, source, "ssh_log")
        .withColumn("remote_address", remote_address)
        .filter(is_set("remote_address"))
        .groupBy(*group_keys, "uid")
        .agg(
            bool_or(col("auth_success") == "T").alias("logged_in"),
            bool_or(col("auth_success") == "F").alias("failed"),
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("connections"),
            count_if("logged_in").alias("logins"),
            count_if("failed").alias("failures"),
        )
    )
    geolocated = with_location(
        totals, "remote_address", read_table(spark, source, "geo_ranges")
    )
    return geolocated.select(
        *group_keys, "country_code", "city", "connections", "logins", "failures"
    )


def login_attempts(logins: DataFrame, outcome: str) -> DataFrame:
    """Return the originator, `uid` and timestamp of logins whose `auth_success` is `outcome`."""
    attempts = logins.filter((col("auth_success") == outcome) & is_set("id_orig_h"))
    return with_valid_timestamp(attempts).select("id_orig_h", "uid", "ts")
