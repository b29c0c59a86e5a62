"""Detection of file downloads that match the supplied `malware_hashes` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, sort_array

from wiretally.functions.events import is_completed
from wiretally.functions.text import ascii_lower
from wiretally.functions.values import null_if_missing, is_set
from wiretally.operators.graphs import earliest_arrivals
from wiretally.operators.joins import lookup_join
from wiretally.sources.tables import Source, read_table, read_timestamped_log

# Minimum percentage of scanners that must have flagged a file.
MIN_DETECTION_RATE = 10

# SSH and SMB ports, which malware uses for lateral movement.
LATERAL_MOVEMENT_PORTS = ("22", "445")


def malware_hash_matches(
    spark: SparkSession, source: Source, min_detection_rate: int = MIN_DETECTION_RATE
) -> DataFrame:
    """Summarize malware downloads by host and hash: transfer count, first seen time and servers."""
    return (
        _malicious_transfers(spark, source, min_detection_rate)
        .groupBy(col("id_orig_h").alias("host"), "sha1", "detection_rate")
        .agg(
            count_distinct("fuid").alias("transfers"),
            F.min("ts").alias("first_seen"),
            sort_array(collect_set(null_if_missing("id_resp_h"))).alias("sources"),
        )
    )


def malware_exposure_reach(
    spark: SparkSession,
    source: Source,
    min_detection_rate: int = MIN_DETECTION_RATE,
    ports: Sequence[str] = LATERAL_MOVEMENT_PORTS,
) -> DataFrame:
    """Return the hosts that malware could have reached, with their earliest exposure time.

    A host is exposed when it downloads known malware. A local host is also exposed when an already
    exposed host completes a connection to one of its `ports`. Exposure propagates transitively,
    with no hop limit.
    """
    seed_hosts = (
        _malicious_transfers(spark, source, min_detection_rate)
        .groupBy(col("id_orig_h").alias("node"))
        .agg(F.min("ts").alias("at"))
    )
    edges = (
        read_timestamped_log(spark, source, "conn_log")
        .filter(
            is_completed() & (col("local_resp") == "T") & col("id_resp_p").isin(*ports)
        )
        .filter(is_set("id_orig_h", "id_resp_h"))
        .selectExpr("id_orig_h AS source", "id_resp_h AS target", "ts")
    )
    return earliest_arrivals(seed_hosts, edges).selectExpr(
        "node AS host", "at AS exposed_at", "is_start AS fetched_itself"
    )


def _malicious_transfers(
    spark: SparkSession, source: Source, min_detection_rate: int
) -> DataFrame:
    malware_hashes = (
        read_table(spark, source, "malware_hashes")
        .filter(col("detection_rate") >= min_detection_rate)
        .groupBy(ascii_lower("sha1").alias("sha1"))
        .agg(F.max("detection_rate").alias("detection_rate"))
    )
    transfers = (
        read_timestamped_log(spark, source, "files_log")
        .filter(is_set("id_orig_h", "sha1"))
        .select(
            "ts", "fuid", "id_orig_h", "id_resp_h", ascii_lower("sha1").alias("sha1")
        )
    )
    return lookup_join(transfers, malware_hashes, "sha1")
