"""Tests that each job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_rows_equal, run_duckdb_query
from wiretally.catalog import JOBS
from wiretally.functions.times import TimeRange, midnight
from wiretally.plans.statements import has_sql_file, load_sql
from wiretally.sources.tables import Within

SQL_JOBS = [name for name in JOBS if has_sql_file(name)]

# Jobs that switch execution strategy on large inputs.
ADAPTIVE_JOBS = [
    "bytes_per_dns_name",
    "certificate_problems",
    "connection_listing",
    "file_fingerprints",
    "known_certificates",
    "local_host_groups",
    "malware_exposure_reach",
    "malware_hash_matches",
    "notices_with_hostnames",
    "peak_concurrent_connections",
    "software_version_changes",
    "sql_injection_requests",
    "ssh_geo_logins",
    "ssh_interesting_hostnames",
    "ssh_password_guessing",
    "traffic_by_country",
    "vulnerable_software",
]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, tables, name):
    expected = run_duckdb_query(tables, load_sql(name))
    assert expected
    assert_rows_equal(JOBS[name](spark, tables), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ADAPTIVE_JOBS)
def test_salting_and_group_splitting_preserve_results(spark, odd_tables, name):
    assert_rows_equal(
        JOBS[name](spark, odd_tables), run_duckdb_query(odd_tables, load_sql(name))
    )


def test_job_respects_time_range_filter(spark, sample_tables):
    one_day_source = Within(
        sample_tables, TimeRange(midnight("2025-03-04"), midnight("2025-03-05"))
    )
    query = f"{load_sql('traffic_by_country')} WHERE day = '2025-03-04'"
    expected = run_duckdb_query(sample_tables, query)
    assert expected
    assert_rows_equal(JOBS["traffic_by_country"](spark, one_day_source), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(spark, empty_tables, name):
    fixed_row_counts = {
        "dashboard_refresh": 9,
        "traffic_forecast": 48,
        "cell_quality": 46,
    }
    assert len(JOBS[name](spark, empty_tables).collect()) == fixed_row_counts.get(
        name, 0
    )
