"""Tests that the combined notice table matches the results of each rule's SQL query."""

from __future__ import annotations

from tests.support.compare import assert_rows_equal, run_duckdb_query
from wiretally.plans.policies import DIGEST, policy_notice_log
from wiretally.plans.statements import wrap_with_typed_logs, load_sql
from wiretally.storage import Store

LOGINS = wrap_with_typed_logs(
    "SELECT uid, make_timestamp(min(t)) AS login FROM ssh WHERE auth_success = 'T' GROUP BY uid"
)
FINDINGS = {
    "vulnerable_software": "first_seen, host, concat_ws(' ', rule_id, version)",
    "software_version_changes": "changed_at, host, concat_ws(' ', name, old_version, new_version)",
    "external_names_to_local": "first_seen, address, name",
    "certificate_problems": "first_seen, host, problem || ' ' || fingerprint",
    "ssh_password_guessing": "detected_at, id_orig_h, peak_failures::VARCHAR",
    "ssh_interesting_hostnames": f"(SELECT login FROM ({LOGINS}) WHERE uid = f.uid) AS login, "
    "address, hostname",
    "sql_injection_requests": "ts, id_orig_h, uri",
    "malware_hash_matches": "first_seen, host, sha1",
}


def test_notice_table_and_digest_include_all_findings(spark, odd_tables, tmp_path):
    queries = [
        f"SELECT '{rule}', {columns} FROM ({load_sql(rule)}) f"
        for rule, columns in FINDINGS.items()
    ]
    queries.append(
        f"SELECT rule, conn.ts, conn.id_orig_h, msg FROM ({load_sql('notice_log')})"
    )
    expected = [
        tuple(row.values())
        for query in queries
        for row in run_duckdb_query(odd_tables, query)
    ]
    assert len({rule for rule, *_ in expected}) == 10

    assert_rows_equal(policy_notice_log(spark, odd_tables, str(tmp_path)), expected)
    digest_df = Store(spark, str(tmp_path)).read(DIGEST)
    digest_keys = {(ts and ts.date(), rule, host) for rule, ts, host, _ in expected}
    assert_rows_equal(
        digest_df.selectExpr("count(*)", "sum(notices)"),
        [(len(digest_keys), len(expected))],
    )
