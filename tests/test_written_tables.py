"""Tests for the output and idempotency of jobs that write tables."""

from __future__ import annotations

from tests.support.compare import assert_rows_equal, collect_dicts, run_duckdb_query
from wiretally.plans.connections import dedupe_connections, typed_conn_table
from wiretally.plans.notices import notice_log
from wiretally.plans.statements import wrap_with_typed_logs, load_sql
from wiretally.storage import Store


def query_raw_rows(tables_dir: str, condition: str) -> list[dict]:
    query = f"SELECT conn_log.* FROM conn_log, formats WHERE {condition}"
    return run_duckdb_query(tables_dir, wrap_with_typed_logs(query))


def test_typed_conn_table_partitions_by_day_and_quarantines_invalid_rows(
    spark, odd_tables, tmp_path
):
    typed_conn_table(spark, odd_tables, str(tmp_path))
    rerun_df = typed_conn_table(spark, odd_tables, str(tmp_path))
    assert_rows_equal(
        rerun_df, run_duckdb_query(odd_tables, load_sql("typed_conn_table"))
    )

    store = Store(spark, str(tmp_path))
    assert any("/day=2025-03-02/" in file for file in store.read("conn").inputFiles())
    assert_rows_equal(
        store.read("conn_quarantine"),
        query_raw_rows(odd_tables, "ts NOT SIMILAR TO seconds"),
    )


def test_second_deduplication_drops_no_rows(spark, odd_tables, tmp_path):
    dedupe_connections(spark, odd_tables, str(tmp_path))
    first_snapshot = Store(spark, str(tmp_path))
    assert_rows_equal(
        first_snapshot.read("conn_quarantine"),
        query_raw_rows(odd_tables, "uid IN (FROM missing)"),
    )

    dedupe_connections(spark, {"conn_log": first_snapshot.read("conn")}, str(tmp_path))
    expected = [
        row | {"copies": 1} for row in collect_dicts(first_snapshot.read("conn"))
    ]
    assert len(expected[0]) == 22
    assert_rows_equal(Store(spark, str(tmp_path)).read("conn"), expected)


def test_rerun_does_not_duplicate_notices(spark, odd_tables, tmp_path):
    for _ in range(2):
        notice_log(spark, odd_tables, str(tmp_path))
    expected = run_duckdb_query(odd_tables, load_sql("notice_log"))
    assert_rows_equal(Store(spark, str(tmp_path)).read("notices"), expected)
