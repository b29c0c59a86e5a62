"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_rows_equal, collect_dicts, run_duckdb_query
from tests.support.made_up import create_log_df
from wiretally.plans import estimates
from wiretally.plans.statements import wrap_with_typed_logs


def query_exact_results(tables: str, query: str) -> dict:
    """Run a query in DuckDB and return its rows keyed by the first column."""
    rows = (
        tuple(row.values())
        for row in run_duckdb_query(tables, wrap_with_typed_logs(query))
    )
    return {key: values for key, *values in rows}


def test_distinct_peer_counts_are_within_10_percent(spark, tables):
    exact = query_exact_results(
        tables,
        "SELECT id_orig_h, count(*), count(DISTINCT id_resp_h) FROM conn "
        "WHERE id_orig_h NOT IN (FROM missing) AND id_resp_h NOT IN (FROM missing) GROUP BY 1",
    )
    actual = estimates.approx_distinct_peers(spark, tables).collect()
    assert len(actual) == len(exact)
    for host, conn_count, peer_count in actual:
        assert [conn_count, peer_count] == [
            exact[host][0],
            pytest.approx(exact[host][1], 0.1, 3),
        ]


def test_transfer_quantiles_are_within_rank_error_bound(spark, tables):
    exact = query_exact_results(
        tables,
        "SELECT if(service NOT IN (FROM missing), service, 'unknown'), "
        "list_sort(list(sent + received)) FROM conn WHERE sent + received IS NOT NULL GROUP BY 1",
    )
    actual = estimates.approx_transfer_quantiles(spark, tables).collect()
    assert len(actual) == len(exact)
    for service, conn_count, *quantiles, max_size in actual:
        (sizes,) = exact[service]
        assert (conn_count, max_size) == (len(sizes), sizes[-1])
        for probability, size in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert (
                min(abs(rank - probability * conn_count) for rank in ranks)
                <= 0.005 * conn_count + 1
            )


def test_daily_and_weekly_distinct_name_counts_are_within_5_percent(spark, tables):
    exact = query_exact_results(
        tables,
        "SELECT make_timestamp(t)::DATE, list(query_lower) FROM dns "
        "WHERE t IS NOT NULL AND query NOT IN (FROM missing) GROUP BY 1",
    )
    actual = estimates.approx_distinct_names_rolling(spark, tables).collect()
    assert len(actual) == len(exact)
    for day, lookup_count, daily_distinct, weekly_distinct in actual:
        names_per_day = [
            exact.get(day - timedelta(days_back), [[]])[0] for days_back in range(7)
        ]
        assert lookup_count == len(names_per_day[0])
        assert daily_distinct == pytest.approx(len(set(names_per_day[0])), 0.05, 3)
        assert weekly_distinct == pytest.approx(
            len(set().union(*names_per_day)), 0.05, 3
        )


def test_rolling_distinct_name_counts_update_incrementally(spark, tmp_path):
    def run_batch(ts: str, *names: str, batch_no: int | None = None) -> DataFrame:
        dns_df = create_log_df(
            spark, "dns_log", [{"query": name} for name in names], ts=ts
        )
        source = {"dns_log": dns_df}
        return estimates.approx_distinct_names_rolling(
            spark, source, str(tmp_path), batch_no
        )

    run_batch("0", "a", "b")
    run_batch("86400", "x")
    reprocessed_df = run_batch("86400", "B", "c", "c")
    assert_rows_equal(
        reprocessed_df, [(date(1970, 1, 1), 2, 2, 2), (date(1970, 1, 2), 3, 3, 4)]
    )
    assert_rows_equal(run_batch("0", "a"), collect_dicts(reprocessed_df))
    for _ in range(2):
        merged_df = run_batch("0", "late", batch_no=1)
    assert_rows_equal(
        merged_df, [(date(1970, 1, 1), 3, 3, 3), (date(1970, 1, 2), 3, 3, 5)]
    )


def test_error_bounds_hold_at_high_cardinality(spark):
    row_count = 400_000
    name_expr = "IF(id % 200 = 0, 'dominant', IF(id % 400 = 1, 'minor', string(id)))"
    log_df = spark.range(row_count).selectExpr(
        "'0' AS ts",
        "'h' AS id_orig_h",
        "string(id) AS id_resp_h",
        f"{name_expr} AS query",
    )
    source = {"conn_log": log_df, "dns_log": log_df}

    assert_rows_equal(
        estimates.approx_dns_heavy_hitters(spark, source),
        [("dominant", 2000, row_count)],
    )
    (peers_row,) = collect_dicts(estimates.approx_distinct_peers(spark, source))
    assert peers_row["approx_peers"] == pytest.approx(row_count, 0.1)
    (names_row,) = collect_dicts(estimates.approx_distinct_names_rolling(spark, source))
    assert names_row["approx_names_week"] == pytest.approx(row_count - 3000 + 2, 0.05)
