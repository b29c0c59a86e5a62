"""Tests for incremental summary updates and the panels computed from the summaries."""

from __future__ import annotations

import pytest

from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    run_duckdb_query,
    to_utc_datetime,
)
from tests.support.made_up import START
from tests.support.raw_files import build_log_file, write_files
from wiretally.cli import main
from wiretally.functions.times import DAY, TimeRange
from wiretally.incremental.panels import panel_from_summaries
from wiretally.incremental.summaries import HOURLY_TRAFFIC
from wiretally.incremental.updates import update_all, update_summary
from wiretally.ingest import ImportOptions, compact_store, import_logs
from wiretally.plans.dashboard import unique_dns_queries
from wiretally.plans.statements import load_sql
from wiretally.sources.tables import Source, Within

PAIR_PANELS = ["top_host_pairs", "top_originators", "raw_connections"]


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def summaries_dir(tmp_path) -> str:
    return str(tmp_path / "summaries")


@pytest.fixture
def import_file(spark, tmp_path, store_dir):
    """Return a helper that imports a log file of (seconds after START, host, bytes sent) rows."""

    def write_and_import(name: str, *rows: tuple[int, str, int]) -> None:
        lines = (
            f"{START + offset} {host} {sent_bytes} T"
            for offset, host, sent_bytes in rows
        )
        text = build_log_file("ts id.orig_h orig_bytes local_orig", *lines)
        logs_dir = write_files(tmp_path / "logs", {f"2025-03-02/{name}.log": text})
        import_logs(
            spark, logs_dir, store_dir, ImportOptions(replace_changed_files=True)
        )

    return write_and_import


@pytest.mark.parametrize(
    "panel", [*PAIR_PANELS, "top_dns_queries", "unique_dns_queries"]
)
def test_panel_from_summaries_matches_reference_sql(spark, tables, panel):
    assert_rows_equal(
        panel_from_summaries(spark, tables, panel),
        run_duckdb_query(tables, load_sql(panel)),
    )


@pytest.mark.parametrize(
    "ends", [(0, DAY), (0, 31), (-31, 0), (1, 1801), (-3, 3), (-3, DAY + 1)]
)
def test_panel_from_summaries_supports_partial_day_ranges(spark, odd_tables, ends):
    from_ms, to_ms = ((START + offset) * 1000 for offset in ends)
    actual_df = panel_from_summaries(
        spark, odd_tables, "unique_dns_queries", from_ms, to_ms
    )
    assert (
        collect_dicts(actual_df)
        == collect_dicts(unique_dns_queries(spark, odd_tables, from_ms, to_ms))
        != []
    )


def test_summarised_rows_are_not_rescanned(
    spark, tmp_path, import_file, store_dir, summaries_dir
):
    def get_top_originators():
        bounds = {"from_ms": (START - 5) * 1000, "to_ms": (START + DAY + 5) * 1000}
        return panel_from_summaries(
            spark, store_dir, "top_originators", summaries_dir=summaries_dir, **bounds
        )

    import_file("conn.1", (-6, "a", 1), (-5, "a", 2), (0, "a", 4))
    assert_rows_equal(get_top_originators(), [("a", 6)])
    (summarised_file,) = (tmp_path / "store").rglob("_day=2025-03-02/*.parquet")
    summarised_file.write_text(
        "made up for the test: any job that opens this file fails"
    )
    import_file("conn.2", (9, "a", 8), (DAY + 4, "b", 16), (DAY + 5, "b", 32))
    assert_rows_equal(get_top_originators(), [("a", 14), ("b", 16)])


def test_summary_handles_compaction_file_replacement_and_source_changes(
    spark, import_file, store_dir, summaries_dir
):
    def update_and_sum_bytes(source: Source = store_dir) -> int:
        store = update_summary(spark, source, summaries_dir, HOURLY_TRAFFIC)
        return sum(row.sent_bytes for row in HOURLY_TRAFFIC.stored_in(store).collect())

    import_file("conn.1", (0, "a", 1))
    assert update_and_sum_bytes() == update_and_sum_bytes() == 1
    import_file("other", (0, "a", 1))
    assert update_and_sum_bytes() == 1
    import_file("conn.2", (1, "a", 2))
    compact_store(spark, store_dir)
    assert update_and_sum_bytes() == 3
    import_file("conn.1", (0, "a", 40))
    assert update_and_sum_bytes() == 42
    assert update_and_sum_bytes(Within(store_dir, TimeRange(START + 1, START + 2))) == 2
    assert update_and_sum_bytes() == 42


def test_update_reports_new_hosts_from_all_imports_since_last_update(
    spark, import_file, store_dir, summaries_dir
):
    import_file("conn.1", (0, "a", 1))
    assert (
        main(["update", "--database", store_dir, "--summaries-dir", summaries_dir]) == 0
    )
    import_file("conn.2", (1, "a", 1), (2, "b", 1))
    import_file("conn.3", (3, "c", 1))
    new_hosts_df = update_all(spark, store_dir, summaries_dir)
    assert_rows_equal(
        new_hosts_df,
        [("b", 3, to_utc_datetime(START + 2)), ("c", 3, to_utc_datetime(START + 3))],
    )
