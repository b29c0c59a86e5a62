"""Test tables that are updated incrementally with each batch."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_rows_equal, collect_dicts, to_utc_datetime
from tests.support.made_up import create_log_df
from wiretally.incremental.hosts import register_new_hosts, read_known_hosts
from wiretally.incremental.summaries import HOURLY_TRAFFIC, PASSIVE_DNS
from wiretally.sources.tables import read_table


@pytest.mark.parametrize(
    "summary", [HOURLY_TRAFFIC, PASSIVE_DNS], ids=lambda s: s.table
)
def test_incremental_merge_matches_full_recompute(spark, odd_tables, tmp_path, summary):
    log_df = read_table(spark, odd_tables, summary.log)
    store_dir = str(tmp_path)
    assert_rows_equal(summary.read(spark, store_dir), [])
    merge_results = [
        summary.merge(
            log_df.filter(f"pmod(hash(uid), 3) = {batch_no}"), store_dir, batch_no
        )
        for batch_no in (2, 0, 2, 1)
    ]
    assert merge_results == [True, True, False, True]
    assert_rows_equal(
        summary.read(spark, store_dir), collect_dicts(summary.summarise(log_df))
    )


def test_late_row_is_merged_into_its_event_time_hour(spark, tmp_path):
    batches = [
        [{"ts": "3599.999999", "orig_bytes": "5"}, {"ts": "90000", "resp_bytes": "7"}],
        [{"ts": "0", "orig_bytes": "x"}, {"ts": "junk", "orig_bytes": "1"}],
    ]
    for batch_no, rows in enumerate(batches):
        batch_df = create_log_df(spark, "conn_log", rows, id_orig_h="-")
        HOURLY_TRAFFIC.merge(batch_df, str(tmp_path), batch_no)
    expected = [
        (to_utc_datetime(0), "-", 2, 5, 0),
        (to_utc_datetime(90000), "-", 1, 0, 7),
    ]
    assert_rows_equal(HOURLY_TRAFFIC.read(spark, str(tmp_path)), expected)


def test_passive_dns_counts_lookup_once_per_distinct_answer(spark, tmp_path):
    batches = [
        [{"ts": "20", "query": "A.test.", "answers": "Cdn.test.,cdn.test,-"}] * 2,
        [
            {"ts": "10", "query": "a.test", "answers": "cdn.test"},
            {"ts": "5", "query": "a.test"},
        ],
    ]
    for batch_no, rows in enumerate(batches):
        PASSIVE_DNS.merge(
            create_log_df(spark, "dns_log", rows), str(tmp_path), batch_no
        )
    expected = [("a.test", "cdn.test", to_utc_datetime(10), to_utc_datetime(20), 3)]
    assert_rows_equal(PASSIVE_DNS.read(spark, str(tmp_path)), expected)


def test_host_is_reported_as_new_only_in_first_seen_run(spark, tmp_path):
    def run_batch(run_no: int, **ts_by_host: str):
        rows = [{"id_orig_h": host, "ts": ts} for host, ts in ts_by_host.items()]
        rows += [{"id_orig_h": "remote", "ts": "1", "local_orig": "F"}]
        rows += [{"id_orig_h": "-", "ts": "1"}]
        conn_df = create_log_df(spark, "conn_log", rows * 2, local_orig="T")
        return register_new_hosts(conn_df, str(tmp_path), run_no)

    assert_rows_equal(run_batch(1, a="50", b="junk"), [("a", 1, to_utc_datetime(50))])
    for _ in range(2):
        assert_rows_equal(run_batch(2, a="10", b="60"), [("b", 2, to_utc_datetime(60))])
    assert_rows_equal(
        read_known_hosts(spark, str(tmp_path)),
        [("a", 1, to_utc_datetime(50)), ("b", 2, to_utc_datetime(60))],
    )
