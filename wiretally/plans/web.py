"""SQL injection detection and plaintext HTTP usage reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    replace,
    try_divide,
    when,
)

from wiretally.functions.events import is_plaintext
from wiretally.functions.text import ascii_lower, site_name
from wiretally.functions.times import as_time
from wiretally.functions.values import null_if_missing, is_set
from wiretally.operators.joins import lookup_join
from wiretally.session import checkpoint
from wiretally.sources.tables import Source, read_table

# Only escapes used in injection attempts are decoded, so malformed escapes cannot cause errors.
URI_ESCAPES = {"+": " ", "%20": " ", "%27": "'", "%3d": "="}

# Regex for each SQL injection type, in order of precedence. Matched against the lowercased URI.
INJECTION_PATTERNS = {
    "union": "union +(all +)?select",
    "tautology": "' *(or|and) +[^ &=]+ *=",
    "stacked": "; *drop +table",
    "delay": r"sleep\([0-9]+\)",
}


def sql_injection_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return suspected SQL injection requests with attempt counts per attacker and victim."""
    injection_type = coalesce(
        *(
            when(col("decoded").rlike(pattern), name)
            for name, pattern in INJECTION_PATTERNS.items()
        )
    )
    attempts_df = checkpoint(
        read_table(spark, source, "http_log")
        .withColumn("decoded", _decode_uri("uri"))
        .filter(col("decoded").rlike("|".join(INJECTION_PATTERNS.values())))
        .withColumns({"ts": as_time("ts"), "kind": injection_type})
        .select("ts", "uid", "id_orig_h", "id_resp_h", "uri", "kind")
    )
    count_columns = {"id_orig_h": "attacker_requests", "id_resp_h": "victim_requests"}
    enriched_df = attempts_df
    for join_key, count_column in count_columns.items():
        counts_df = attempts_df.groupBy(join_key).agg(count("*").alias(count_column))
        enriched_df = lookup_join(enriched_df, counts_df, join_key, "left")
    return enriched_df.select(*attempts_df.columns, *count_columns.values())


def plaintext_share_by_site(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plaintext share of connections for each site accessed over plaintext HTTP."""
    plaintext_df = (
        read_table(spark, source, "http_log")
        .filter(is_plaintext() & is_set("host"))
        .groupBy(site_name("host").alias("site"))
        .agg(
            count_distinct("uid").alias("plaintext_connections"),
            count_distinct(null_if_missing("id_orig_h")).alias("plaintext_clients"),
        )
    )
    tls_df = (
        read_table(spark, source, "ssl_log")
        .filter(is_set("server_name"))
        .groupBy(site_name("server_name").alias("site"))
        .agg(count_distinct("uid").alias("tls_connections"))
    )
    total_connections = col("plaintext_connections") + col("tls_connections")
    return (
        plaintext_df.join(tls_df, "site", "left")
        .fillna({"tls_connections": 0})
        .withColumn(
            "plaintext_share", try_divide("plaintext_connections", total_connections)
        )
    )


def _decode_uri(uri: str) -> Column:
    decoded = ascii_lower(uri)
    for escape, character in URI_ESCAPES.items():
        decoded = replace(decoded, lit(escape), lit(character))
    return decoded
