"""A unified findings table for the notice rules and all detection policies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from wiretally.functions.times import as_time
from wiretally.operators.joins import lookup_join
from wiretally.plans import certificates, malware, names, notices, software, ssh, web
from wiretally.sources.tables import Source, read_table
from wiretally.storage import open_output

NOTICES, DIGEST = "notices", "digest"

# Each entry is (policy, timestamp column, host column, space-separated detail columns).
POLICIES = (
    (software.vulnerable_software, "first_seen", "host", "rule_id version"),
    (
        software.software_version_changes,
        "changed_at",
        "host",
        "name old_version new_version",
    ),
    (names.external_names_to_local, "first_seen", "address", "name"),
    (certificates.certificate_problems, "first_seen", "host", "problem fingerprint"),
    (ssh.ssh_password_guessing, "detected_at", "id_orig_h", "peak_failures"),
    (ssh.ssh_interesting_hostnames, "logged_in_at", "address", "hostname"),
    (web.sql_injection_requests, "ts", "id_orig_h", "uri"),
    (malware.malware_hash_matches, "first_seen", "host", "sha1"),
)


def policy_notice_log(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all findings from both rules and `POLICIES` as `rule`, `ts`, `host` and `detail`.

    Findings are not deduplicated or suppressed, even if the timestamp or host is null. They are
    written to `notices` and aggregated by day, rule and host in `digest`. Both tables are
    overwritten in a single commit.
    """
    logs = (read_table(spark, source, name) for name in ("conn_log", "http_log"))
    findings = [notices.as_findings(notices.replay_notices(*logs))]
    for policy, time_column, host_column, detail_columns in POLICIES:
        policy_findings = policy(spark, source)
        if time_column not in policy_findings.columns:
            policy_findings = _with_login_time(
                policy_findings, read_table(spark, source, "ssh_log"), time_column
            )
        detail = concat_ws(" ", *detail_columns.split())
        findings.append(
            policy_findings.select(
                lit(policy.__name__), time_column, host_column, detail
            )
        )

    store = open_output(spark, output_dir, "policy-notices")
    store.replace(NOTICES, reduce(lambda acc, df: acc.union(df), findings))
    store.replace(DIGEST, notices.digest(store.read(NOTICES)))
    store.commit()
    return store.read(NOTICES)


def _with_login_time(findings: DataFrame, logins: DataFrame, name: str) -> DataFrame:
    """Add column `name` with the first successful login time of each finding's connection."""
    successes = logins.filter(col("auth_success") == "T").groupBy("uid")
    return lookup_join(
        findings, successes.agg(F.min(as_time("ts")).alias(name)), "uid", "left"
    )
