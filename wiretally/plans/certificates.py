"""Reports on the certificates presented by TLS servers. Signatures are not verified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_distinct, explode, when

from wiretally.functions.times import as_time, first_and_last_seen
from wiretally.functions.values import first_item, is_set
from wiretally.operators.joins import lookup_join
from wiretally.sources.tables import Source, read_table, read_timestamped_log


def known_certificates(spark: SparkSession, source: Source) -> DataFrame:
    """List each server's certificates by subject and serial, with their session counts.

    If records for the same fingerprint conflict, every distinct subject and serial pair is listed.
    """
    certificates = (
        read_table(spark, source, "x509_log")
        .selectExpr(
            "fingerprint",
            "certificate_subject AS subject",
            "certificate_serial AS serial",
        )
        .filter(is_set("fingerprint", "subject", "serial"))
        .distinct()
    )
    return (
        lookup_join(_read_tls_sessions(spark, source), certificates, "fingerprint")
        .groupBy("host", "subject", "serial")
        .agg(*first_and_last_seen(), count_distinct("uid").alias("sessions"))
    )


def certificate_problems(spark: SparkSession, source: Source) -> DataFrame:
    """Find servers that presented an 'expired', 'not_yet_valid' or 'self_signed' certificate.

    A session is flagged if any record of its certificate shows the problem at the session's time,
    so the records are first aggregated to the strictest values per fingerprint.
    """
    is_self_signed = is_set("certificate_subject") & (
        col("certificate_subject") == col("certificate_issuer")
    )
    certificates = (
        read_table(spark, source, "x509_log")
        .filter(is_set("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.max(as_time("certificate_not_valid_before")).alias("valid_from"),
            F.min(as_time("certificate_not_valid_after")).alias("valid_until"),
            bool_or(is_self_signed).alias("self_signed"),
        )
    )
    problems = array(
        when(col("valid_until") < col("ts"), "expired"),
        when(col("valid_from") > col("ts"), "not_yet_valid"),
        when(col("self_signed"), "self_signed"),
    )
    return (
        lookup_join(_read_tls_sessions(spark, source), certificates, "fingerprint")
        .withColumn("problem", explode(problems))
        .filter(col("problem").isNotNull())
        .groupBy("host", "fingerprint", "problem")
        .agg(count_distinct("uid").alias("sessions"), F.min("ts").alias("first_seen"))
    )


def _read_tls_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Read TLS sessions with the `fingerprint` of the leaf certificate (first in the chain)."""
    return (
        read_timestamped_log(spark, source, "ssl_log")
        .filter(is_set("id_resp_h", "cert_chain_fps"))
        .select(
            "ts",
            "uid",
            col("id_resp_h").alias("host"),
            first_item("cert_chain_fps").alias("fingerprint"),
        )
    )
