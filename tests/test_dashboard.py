"""Test dashboard panel sort order, parameters and publishing."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)
from tests.support.made_up import create_log_df, write_tables
from tests.support.raw_files import build_log_file, write_files
from wiretally.ingest import import_logs
from wiretally.plans import dashboard
from wiretally.plans.custom import custom_panel
from wiretally.plans.statements import load_sql
from wiretally.storage import Store

SORT_COLUMNS = {
    "outgoing_bytes_per_host": ["time"],
    "connections_per_5s": ["time"],
    "dns_volume_over_time": ["time"],
    "top_dns_queries_over_time": ["time"],
    "all_dns_queries_over_time": ["time"],
    "top_dns_queries": ["count", "query"],
    "unique_dns_queries": ["total_count"],
    "top_host_pairs": ["total_resp", "id_orig_h", "id_resp_h"],
    "top_originators": ["total_orig_bytes", "id_orig_h"],
    "raw_connections": ["ts", "total_resp"],
    "connection_listing": ["position", "ts", "resp_bytes"],
}


@pytest.mark.parametrize(("panel", "columns"), SORT_COLUMNS.items())
def test_panel_sort_order_matches_reference_sql(spark, odd_tables, panel, columns):
    def get_sort_keys(rows: list[dict]) -> list[list]:
        return [[row[column] for column in columns] for row in rows]

    actual = collect_dicts(getattr(dashboard, panel)(spark, odd_tables))
    assert get_sort_keys(actual) == get_sort_keys(
        run_duckdb_query(odd_tables, load_sql(panel))
    )


def test_time_range_and_interval_are_configurable(spark):
    bytes_by_ts = {
        "99.999999": "1",
        "100": "2",
        "149.9": "junk",
        "150": None,
        "200": "16",
    }
    rows = [
        {"ts": ts, "orig_bytes": orig_bytes} for ts, orig_bytes in bytes_by_ts.items()
    ]
    source = {"conn_log": create_log_df(spark, "conn_log", rows, id_orig_h="-")}
    panel_df = dashboard.outgoing_bytes_per_host(
        spark, source, 100_900, 200_900, interval_seconds=100
    )
    assert collect_tuples(panel_df) == [(100, "-", 2), (200, "-", None)]


def test_null_query_counts_toward_limit_but_has_no_series(spark):
    names = [None, None, None, "b", "b", "a", "a", "c"]
    source = {
        "dns_log": create_log_df(
            spark, "dns_log", [{"query": n} for n in names], ts="0"
        )
    }
    panel_df = dashboard.top_dns_queries_over_time(spark, source, 0, 1000, limit=2)
    assert collect_tuples(panel_df) == [(0, "a", 2)]


def test_longer_ranges_use_longer_intervals():
    assert list(map(dashboard.interval_for, [3599, 3600, 86400, 86401])) == [
        60,
        300,
        300,
        900,
    ]


def test_refresh_overwrites_all_nine_panels(spark, sample_tables, odd_tables, tmp_path):
    for tables in (sample_tables, odd_tables):
        output_dirs = {"output_dir": str(tmp_path), "publish_dir": f"{tmp_path}/open"}
        summary_df = dashboard.dashboard_refresh(spark, tables, **output_dirs)
        store = Store(spark, str(tmp_path))
        expected_totals = []
        for panel, measure in dashboard.PANEL_MEASURES.items():
            expected = run_duckdb_query(tables, load_sql(panel))
            assert_rows_equal(store.read(panel), expected)
            assert len(pq.read_table(tmp_path / "open" / panel)) == len(expected)
            expected_totals.append(
                (panel, len(expected), sum(row[measure] or 0 for row in expected))
            )
        assert_rows_equal(summary_df, expected_totals)


def test_refresh_scans_dns_log_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda name: rows_read.add(1) or name).asNondeterministic()
    dns_df = create_log_df(
        spark, "dns_log", [{"query": name} for name in "aab"], ts="0"
    )
    source = {
        "dns_log": dns_df.withColumn("query", count_reads_udf("query")),
        "conn_log": create_log_df(spark, "conn_log", []),
    }
    summary_df = dashboard.dashboard_refresh(spark, source, 0, 1000)
    assert [row.total for row in summary_df.filter("panel LIKE '%dns%'").collect()] == [
        3
    ] * 4
    assert rows_read.value == 3


@pytest.mark.usefixtures("as_if_large")
def test_connection_listing_is_sorted_across_output_files(spark, odd_tables, tmp_path):
    dashboard.connection_listing(spark, odd_tables, output_dir=str(tmp_path))
    files = sorted(tmp_path.rglob("*.parquet"))
    positions = [
        n for file in files for n in pq.ParquetFile(file).read()["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == sorted(positions)


def test_custom_panel_runs_loosely_typed_sql_unmodified(spark, tmp_path):
    lines = [
        "99 a 1",
        "100.5 a 20",
        "110 a -",
        '111 "$__to" 3',
        "junk a 400",
        "200 a 5000",
    ]
    files = {"2025-03-01/meter.log": build_log_file("ts room.name watts", *lines)}
    store_dir = str(tmp_path / "store")
    import_logs(spark, write_files(tmp_path / "logs", files), store_dir)
    query = """
        -- Each room's load
        SELECT ROUND(ts / 60) * 60 AS time, room_name AS metric, SUM(watts) AS "value" FROM Meter
        WHERE ts >= $__from / 1000 AND ts < $__to / 1000 AND room_name <> '"$__to"'
        GROUP BY time, room_name;
    """
    assert_rows_equal(
        custom_panel(spark, store_dir, query, 100_900, 200_900), [(120.0, "a", 20.0)]
    )
    assert_rows_equal(
        custom_panel(spark, store_dir, "SELECT count(*) FROM meter"), [(6,)]
    )
    out_of_range_query = (
        "SELECT count(*) FROM meter WHERE ts < $__from / 1000 OR ts >= $__to / 1000"
    )
    assert_rows_equal(
        custom_panel(spark, store_dir, out_of_range_query, 100_900, 200_900), [(2,)]
    )
    ledger_df = custom_panel(
        spark, store_dir, "SELECT filepath, rows_imported FROM _processed_files"
    )
    assert_rows_equal(ledger_df, [("2025-03-01/meter.log", 6)])
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_time_macros_do_not_filter_other_parts_of_query(spark, tmp_path):
    rows = [
        {"ts": ts, "id_orig_h": h}
        for ts, h in (("5", "old"), ("150", "old"), ("150", "new"))
    ]
    tables = write_tables(tmp_path, {"conn_log": rows})
    new_hosts_query = """
        SELECT id_orig_h FROM conn WHERE ts >= $__from / 1000 AND ts < $__to / 1000
        AND id_orig_h NOT IN (SELECT id_orig_h FROM conn WHERE ts < $__from / 1000)
    """
    assert_rows_equal(
        custom_panel(spark, tables, new_hosts_query, 100_000, 200_000), [("new",)]
    )
    commented_query = "SELECT count(*) FROM conn -- not only from $__from to $__to"
    assert_rows_equal(
        custom_panel(spark, tables, commented_query, 100_000, 200_000), [(3,)]
    )
