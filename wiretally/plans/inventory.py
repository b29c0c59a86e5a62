"""Asset inventory of the local network: hosts, their services and downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    when,
)

from wiretally.functions.events import is_completed
from wiretally.functions.text import ascii_lower
from wiretally.functions.times import first_and_last_seen, utc_day
from wiretally.functions.values import as_count, as_port, null_if_missing, is_set, items
from wiretally.operators.groups import first_per_group
from wiretally.sources.tables import Source, read_timestamped_log


def known_hosts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the local hosts seen in a completed connection, per UTC day.

    `is_new` marks each host's earliest day.
    """
    local_endpoints = array(
        when(col("local_orig") == "T", col("id_orig_h")),
        when(col("local_resp") == "T", col("id_resp_h")),
    )
    host_days = (
        read_timestamped_log(spark, source, "conn_log")
        .filter(is_completed())
        .select("ts", explode(local_endpoints).alias("host"))
        .filter(is_set("host"))
        .groupBy(utc_day("ts").alias("day"), "host")
        .agg(*first_and_last_seen())
    )
    # Each window partition has one row per day, so high-traffic hosts do not cause skew.
    first_day = F.min("day").over(Window.partitionBy("host"))
    return host_days.withColumn("is_new", col("day") == first_day)


def known_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return the services on local hosts by port and protocol, with distinct client counts.

    A completed connection counts toward each service detected in it, or 'unknown' if there is none.
    """
    return (
        read_timestamped_log(spark, source, "conn_log")
        .filter(
            is_completed() & (col("local_resp") == "T") & is_set("id_resp_h", "proto")
        )
        .withColumn("port", as_port("id_resp_p"))
        .filter(col("port").isNotNull())
        .withColumn("service", explode_outer(items("service")))
        .fillna({"service": "unknown"})
        .groupBy(col("id_resp_h").alias("host"), "port", "proto", "service")
        .agg(
            *first_and_last_seen(),
            count_distinct(null_if_missing("id_orig_h")).alias("clients"),
        )
    )


def known_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return each downloaded file by SHA-1, with its first downloader and distinct host count.

    If a hash is later reported as malicious, this shows its entry point and how far it spread.
    """
    downloads_per_host = (
        read_timestamped_log(spark, source, "files_log")
        .filter(is_set("sha1", "id_orig_h"))
        .groupBy(
            ascii_lower("sha1").alias("sha1"), col("id_orig_h").alias("first_host")
        )
        .agg(*first_and_last_seen(), F.max(as_count("seen_bytes")).alias("size_bytes"))
    )
    return first_per_group(
        downloads_per_host,
        ["sha1"],
        ["first_seen", "first_host"],
        F.max("last_seen").alias("last_seen"),
        count("*").alias("hosts"),
        F.max("size_bytes").alias("size_bytes"),
    )
