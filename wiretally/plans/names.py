"""Analyses based on DNS answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode

from wiretally.defaults import LOCAL_NETWORKS, LOCAL_ZONES
from wiretally.functions.addresses import in_networks
from wiretally.functions.text import ascii_lower, dns_name, in_zones
from wiretally.functions.times import HOUR, first_and_last_seen
from wiretally.functions.values import count_or_zero, null_if_missing, is_set, items
from wiretally.operators.asof import asof_join
from wiretally.sources.tables import Source, read_timestamped_log


def external_names_to_local(
    spark: SparkSession,
    source: Source,
    local_networks: Sequence[str] = LOCAL_NETWORKS,
    local_zones: Sequence[str] = LOCAL_ZONES,
) -> DataFrame:
    """Find names outside the local zones that resolve to addresses inside the local networks.

    Such a name can let an external web page reach local devices (DNS rebinding), or point to an
    undeclared service hosted on the local network.
    """
    return (
        read_timestamped_log(spark, source, "dns_log")
        .filter(is_set("query"))
        .withColumn("address", explode(items("answers")))
        .withColumn("name", dns_name("query"))
        .filter(in_networks("address", local_networks) & ~in_zones("name", local_zones))
        .groupBy("name", "address")
        .agg(
            *first_and_last_seen(),
            count_distinct(null_if_missing("id_orig_h")).alias("clients"),
        )
    )


def bytes_per_dns_name(
    spark: SparkSession, source: Source, max_age_seconds: int = HOUR
) -> DataFrame:
    """Aggregate traffic by DNS name, which distinguishes sites that share an IP address.

    A connection is attributed to the name its originator most recently resolved to the responder's
    address, at most `max_age_seconds` earlier. The name is null if no lookup matches.
    """
    answers = (
        read_timestamped_log(spark, source, "dns_log")
        .filter(is_set("id_orig_h", "query"))
        .select("id_orig_h", "ts", "answers", ascii_lower("query").alias("name"))
        .withColumn("id_resp_h", explode(items("answers")))
    )
    connections = (
        read_timestamped_log(spark, source, "conn_log")
        .filter(is_set("id_orig_h"))
        .withColumns(
            {
                "sent": count_or_zero("orig_bytes"),
                "received": count_or_zero("resp_bytes"),
            }
        )
        .select("id_orig_h", "id_resp_h", "ts", "sent", "received")
    )
    enriched = asof_join(
        connections, answers, ["id_orig_h", "id_resp_h"], "name", max_age_seconds
    )
    return enriched.groupBy("name").agg(
        count("*").alias("connections"),
        count_distinct("id_orig_h").alias("hosts"),
        F.sum("sent").alias("sent_bytes"),
        F.sum("received").alias("received_bytes"),
    )
