"""Tests for the streaming jobs. Each job is stopped and restarted between batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    read_table_rows,
    to_utc_datetime,
)
from tests.support.made_up import (
    START,
    Row,
    create_log_df,
    generate_edge_case_rows,
    format_epoch_seconds,
    write_rows,
)
from tests.support.raw_files import CONN_FIELDS, build_log_file, packed, write_files
from wiretally.functions.times import DAY, HOUR
from wiretally.plans import dashboard
from wiretally.plans.notices import (
    new_device_notices,
    notice_log,
    plaintext_http_notices,
)
from wiretally.storage import Store
from wiretally.streaming import (
    LiveTable,
    notices,
    panels,
    rejected_files,
    stream_log_files,
    stream_table,
    tables,
    watch_log_folders,
)

EDGE_CASE_ROWS = generate_edge_case_rows(seed=7)
ALL_TIME = {"from_ms": 0, "to_ms": 10**14}


class BatchFeeder:
    """Feeds batches of rows to a streaming job, restarting the job for each batch."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        job: Callable[..., LiveTable],
        *logs: str,
    ):
        self._spark = spark
        self._home = base_dir
        self._job = job
        self._logs = logs
        self._numbers = count()
        self.output_dir = base_dir / "output"
        for log in logs:
            (base_dir / log).mkdir()

    def deliver(self, *rows_per_log: list[Row]) -> DataFrame:
        for log, rows in zip(self._logs, rows_per_log):
            write_rows(self._home / log / f"{next(self._numbers)}.parquet", log, rows)
        streams = (
            stream_table(self._spark, str(self._home / log), log) for log in self._logs
        )
        live_table = self._job(*streams, str(self.output_dir))
        live_table.catch_up()
        return live_table.read()

    def deliver_odd_rows(self) -> DataFrame:
        """Feed the edge-case rows in two batches, simulating a crash so Spark replays the first."""
        rows = EDGE_CASE_ROWS[self._logs[0]]
        self.deliver(rows[::2])
        for commit_file in (self.output_dir / "progress" / "commits").iterdir():
            commit_file.unlink()
        return self.deliver(rows[1::2])


@pytest.fixture
def feed(spark, tmp_path) -> Callable[..., BatchFeeder]:
    return lambda job, *logs: BatchFeeder(spark, tmp_path, job, *logs)


def test_sink_writes_each_record_exactly_once(odd_tables, feed):
    feeder = feed(tables.connection_sink, "conn_log")
    feeder.deliver_odd_rows()
    assert_rows_equal(feeder.deliver(), read_table_rows(odd_tables, "conn_log"))


@pytest.mark.parametrize(
    ("live", "stored"),
    [
        (panels.outgoing_bytes_per_host, dashboard.outgoing_bytes_per_host),
        (panels.connection_counts, dashboard.connections_per_5s),
    ],
)
def test_streaming_panel_matches_batch(spark, odd_tables, feed, live, stored):
    expected = collect_dicts(stored(spark, odd_tables, **ALL_TIME))
    assert_rows_equal(feed(live, "conn_log").deliver_odd_rows(), expected)


def test_streaming_top_dns_queries_match_batch(spark, odd_tables, feed):
    top_queries = collect_dicts(
        dashboard.unique_dns_queries(spark, odd_tables, **ALL_TIME)
    )[:30]
    expected = [{"place": rank} | row for rank, row in enumerate(top_queries, start=1)]
    assert_rows_equal(
        feed(panels.top_dns_queries, "dns_log").deliver_odd_rows(), expected
    )


def test_streaming_plaintext_notices_match_batch(spark, odd_tables, feed):
    expected = collect_dicts(plaintext_http_notices(spark, odd_tables))
    assert_rows_equal(
        feed(notices.plaintext_requests, "http_log").deliver_odd_rows(), expected
    )


def test_new_devices_emits_one_notice_per_device(spark, odd_tables, feed):
    expected = collect_dicts(new_device_notices(spark, odd_tables).drop("ts", "uid"))
    actual_df = feed(notices.new_devices, "conn_log").deliver_odd_rows()
    assert_rows_equal(actual_df.drop("ts", "uid"), expected)


def test_late_rows_do_not_change_new_device_notice(feed):
    device = {"id_orig_h": "h", "id_orig_p": "1", "proto": "tcp"}
    feeder = feed(notices.new_devices, "conn_log")
    feeder.deliver([device | {"ts": "900000", "uid": "first"}])
    actual_df = feeder.deliver([device | {"ts": "1", "uid": "older"}])
    notice = (
        "h-1/tcp",
        "Notice::Info",
        "New device seen: h-1/tcp",
        to_utc_datetime(900000),
        "first",
    )
    assert_rows_equal(actual_df, [notice])


def test_new_devices_supports_host_key_and_state_expiry(spark, feed):
    def make_connection(host: str, port: str, offset: int) -> Row:
        return {"id_orig_h": host, "id_orig_p": port, "ts": str(START + offset)}

    batches = [
        [make_connection("h", "1", 0)],
        [make_connection("h", "2", 1), make_connection("other", "-", DAY)],
    ]
    batches.append([make_connection("h", "3", DAY)])
    job = partial(notices.new_devices, per_port=False, forget_after_seconds=60)
    *_, actual_df = map(feed(job, "conn_log").deliver, batches)
    first_seen = [
        ("h", to_utc_datetime(START)),
        ("other", to_utc_datetime(START + DAY)),
    ]
    assert_rows_equal(
        actual_df.select("device_key", "ts"),
        [*first_seen, ("h", to_utc_datetime(START + DAY))],
    )

    batch_source = {"conn_log": create_log_df(spark, "conn_log", sum(batches, []))}
    assert_rows_equal(
        new_device_notices(spark, batch_source, per_port=False).select(
            "device_key", "ts"
        ),
        first_seen,
    )


def test_streaming_notice_log_messages_match_batch(spark, odd_tables, feed):
    feeder = feed(notices.notice_log, "conn_log", "http_log")
    for batch_no in (0, 1):
        actual_df = feeder.deliver(
            EDGE_CASE_ROWS["conn_log"][batch_no::2],
            EDGE_CASE_ROWS["http_log"][batch_no::2],
        )
    # Any connection in a device's first batch may trigger its notice, so ignore `conn` for those.
    deterministic_exprs = [
        "rule",
        "note",
        "msg",
        "IF(rule = 'plaintext_http', conn, NULL) AS conn",
    ]
    expected_df = notice_log(spark, odd_tables).selectExpr(*deterministic_exprs)
    assert_rows_equal(
        actual_df.selectExpr(*deterministic_exprs), collect_dicts(expected_df)
    )


def test_host_inactive_over_a_day_is_evicted_and_reported_on_return(spark, feed):
    def make_connection(host: str, offset: float, micros: int = 0) -> Row:
        return {
            "id_orig_h": host,
            "local_orig": "T",
            "ts": format_epoch_seconds(START + offset, micros),
        }

    feeder = feed(notices.returning_devices, "conn_log")
    feeder.deliver(
        [
            make_connection("steady", 0),
            make_connection("back", 0),
            make_connection("back", 0),
            make_connection("gone", 0),
        ]
    )
    feeder.deliver(
        [
            make_connection("steady", 2 * DAY),
            make_connection("steady", DAY),
            make_connection("back", DAY, 1),
        ]
    )
    actual_df = feeder.deliver(
        [make_connection("steady", 3 * DAY), make_connection("back", 3 * DAY)]
    )

    first_seen = [(host, to_utc_datetime(START)) for host in ("steady", "back", "gone")]
    assert_rows_equal(
        actual_df,
        [
            *first_seen,
            ("back", to_utc_datetime(START + DAY + 1e-6)),
            ("back", to_utc_datetime(START + 3 * DAY)),
        ],
    )
    state_df = Store(spark, str(feeder.output_dir)).read("active_hosts")
    assert_rows_equal(state_df.select("host"), [("steady",), ("back",)])

    late_rows = [
        make_connection("back", 2.5 * DAY),
        make_connection("gone", 0),
        make_connection("unknown", 2 * DAY),
    ]
    assert_rows_equal(
        feeder.deliver(late_rows),
        [*collect_dicts(actual_df), ("unknown", to_utc_datetime(START + 2 * DAY))],
    )
    quarantined_df = Store(spark, str(feeder.output_dir)).read(notices.LATE_SIGHTINGS)
    assert_rows_equal(quarantined_df, [("gone", to_utc_datetime(START))])


def test_future_timestamps_do_not_suppress_later_notices(feed):
    def make_connections(**ts_by_host: int) -> list[Row]:
        return [
            {"id_orig_h": h, "local_orig": "T", "ts": str(ts)}
            for h, ts in ts_by_host.items()
        ]

    feeder = feed(notices.returning_devices, "conn_log")
    first_batch = make_connections(
        steady=START, wrong=START, hasty=START + 99 * DAY
    ) + make_connections(wrong=9741000000)
    feeder.deliver(first_batch)
    actual_df = feeder.deliver(
        make_connections(steady=START + 1, new=START + 1, wrong=START + 2 * DAY)
    )
    expected = first_batch + make_connections(new=START + 1, wrong=START + 2 * DAY)
    assert_rows_equal(
        actual_df,
        [(row["id_orig_h"], to_utc_datetime(int(row["ts"]))) for row in expected],
    )


def test_password_guessing_counts_late_failures_and_ignores_duplicates(feed):
    def make_failures(ids: range, offset: int) -> list[Row]:
        attempt = {"id_orig_h": "h", "auth_success": "F", "ts": str(START + offset)}
        return [attempt | {"uid": f"C{i}"} for i in ids]

    feeder = feed(notices.password_guessing, "ssh_log")
    assert_rows_equal(
        feeder.deliver(
            make_failures(range(29), 1799) * 2 + make_failures(range(1), 9 * DAY)
        ),
        [],
    )
    alert = (
        "h",
        to_utc_datetime(START),
        30,
        to_utc_datetime(START + 1),
        to_utc_datetime(START + 1799),
    )
    assert_rows_equal(
        feeder.deliver(make_failures(range(29), 1799) + make_failures(range(1), 1)),
        [alert],
    )
    alert = (
        "h",
        to_utc_datetime(START),
        32,
        to_utc_datetime(START),
        to_utc_datetime(START + 1799),
    )
    assert_rows_equal(feeder.deliver(make_failures(range(2), 0)), [alert])


def test_requests_join_connections_regardless_of_arrival_order(feed):
    def make_request(uid: str, ts: str) -> Row:
        return {"uid": uid, "ts": ts, "id_resp_p": "80", "uri": "/"}

    def make_connection(uid: str, sent_bytes: str) -> Row:
        return {"uid": uid, "ts": "1000", "orig_bytes": sent_bytes}

    feeder = feed(notices.plaintext_with_connection, "http_log", "conn_log")
    boundary_requests = [
        make_request("A", ts) for ts in ("999.999999", "1000", "4600", "4600.000001")
    ]
    assert_rows_equal(
        feeder.deliver(
            boundary_requests, [make_connection("B", "5"), make_connection("-", "1")]
        ),
        [],
    )
    later_requests = [
        make_request("B", "2000"),
        make_request("B", "2000.0"),
        make_request("-", "1000"),
        *boundary_requests,
    ]
    later_connections = [
        make_connection("A", "-"),
        make_connection("A", "x"),
        make_connection("B", "05"),
    ]
    assert_rows_equal(
        feeder.deliver(later_requests, later_connections).select(
            "uid", "request_ts", "sent_bytes"
        ),
        [
            ("A", to_utc_datetime(1000), None),
            ("A", to_utc_datetime(4600), None),
            ("B", to_utc_datetime(2000), 5),
        ],
    )


def test_dns_volume_finalizes_windows_once_and_quarantines_late_lookups(spark, feed):
    def make_lookups(*offsets: float) -> list[Row]:
        return [
            {"ts": format_epoch_seconds(START + offset), "uid": str(offset)}
            for offset in offsets
        ]

    feeder = feed(panels.dns_volume, "dns_log")
    assert_rows_equal(
        feeder.deliver(make_lookups(0, 29.9, 30, HOUR + 29) + [{"ts": "junk"}]), []
    )
    assert_rows_equal(feeder.deliver(make_lookups(1, HOUR + 31)), [(START, 3, 0, 3)])
    actual_df = feeder.deliver(make_lookups(2, 31, -600))
    assert_rows_equal(actual_df, [(START, 3, 1, 4), (START - 600, 0, 1, 1)])

    store = Store(spark, str(feeder.output_dir))
    assert_rows_equal(store.read("late_lookups").select("uid"), [("2",), ("-600",)])
    open_windows = [(START + 60, 2), (START + HOUR, 1), (START + HOUR + 60, 1)]
    assert_rows_equal(store.read("open_minutes"), open_windows)

    panels.close_dns_volume(spark, str(feeder.output_dir))
    flushed_df = feeder.deliver().filter(f"time > {START}")
    assert_rows_equal(flushed_df.select("time", "value"), open_windows)


def test_streaming_store_compacts_small_files(feed, monkeypatch):
    monkeypatch.setattr("wiretally.streaming.sinks.BATCHES_PER_COMPACTION", 2)
    feeder = feed(notices.returning_devices, "conn_log")
    for host in "ab":
        actual_df = feeder.deliver([{"id_orig_h": host, "local_orig": "T", "ts": "0"}])
    assert_rows_equal(actual_df, [("a", to_utc_datetime(0)), ("b", to_utc_datetime(0))])
    assert len(actual_df.inputFiles()) == 1


def test_file_pickup_ingests_only_first_file_version(feed):
    def make_file_version(name: str, day: int, content: bytes | None) -> Row:
        path = f"2025-3-1/{name}"
        modified_at = datetime(2025, 3, day)
        return {
            "path": path,
            "modified_at": modified_at,
            "size_bytes": 1,
            "content": content,
        }

    one_row_log = build_log_file("a", "1")
    two_row_log = build_log_file("a b", "1 2", "1 2")
    feeder = feed(tables.file_pickup, "log_archive")
    feeder.deliver(
        [
            make_file_version("x.log", 2, two_row_log),
            make_file_version("x.log", 1, one_row_log),
            make_file_version("y.log", 1, None),
        ]
    )
    later_versions = [
        make_file_version(name, 9, two_row_log)
        for name in ("x.log", "y.log", "x.2.log", "x.txt")
    ]
    actual_df = feeder.deliver(later_versions)
    assert_rows_equal(
        actual_df, [("x", date(2025, 3, 1), 2, 0, 3), ("y", date(2025, 3, 1), 0, 1, 0)]
    )


def test_file_pickup_output_is_usable_as_batch_source(spark, tmp_path):
    logs_dir = tmp_path / "sensor logs"
    output_dir = str(tmp_path / "output")
    text = build_log_file(CONN_FIELDS, "1741000000 C1 10.0.0.1 100")
    file_batches = [
        {
            "2025-03-03/conn.11:00:00-12:00:00.log.gz": packed(text),
            "current/conn.log": text,
        },
        {
            "2025-03-01/conn.late copy%.log": text,
            "2025-03-03/conn.torn.log.gz": packed(text)[:-3],
        },
        {},
    ]
    for files in file_batches:
        stream = watch_log_folders(spark, write_files(logs_dir, files))
        live_table = tables.file_pickup(stream, output_dir, str(logs_dir))
        live_table.catch_up()
    expected = [
        ("conn", date(2025, 3, 1), 1, 0, 1),
        ("conn", date(2025, 3, 3), 1, 1, 1),
    ]
    assert_rows_equal(live_table.read(), expected)
    assert_rows_equal(dashboard.top_originators(spark, output_dir), [("10.0.0.1", 200)])


def test_streaming_job_reports_rejected_files(spark, tmp_path):
    text = build_log_file("ts id.resp_p", "1741000000 80")
    output_dir = str(tmp_path / "output")
    contents = {
        "http.log": text,
        "http.torn.log.gz": packed(text)[:-3],
        "http.json.log": b"{}",
    }
    logs_dir = write_files(
        tmp_path / "logs", {f"2025-03-03/{n}": c for n, c in contents.items()}
    )
    requests_df = stream_log_files(spark, logs_dir, "http_log", output_dir)
    live_table = notices.plaintext_requests(requests_df, output_dir)
    live_table.catch_up()
    assert live_table.read().count() == 1
    assert_rows_equal(
        rejected_files(spark, output_dir).drop("error"),
        [
            ("2025-03-03/http.torn.log.gz", "unreadable"),
            ("2025-03-03/http.json.log", "no_header"),
        ],
    )


def rows_per_file(folder: Path) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")]


def test_streaming_panel_writes_incrementally(feed):
    feeder = feed(panels.outgoing_bytes_per_host, "conn_log")
    for minute in range(3):
        feeder.deliver(
            [{"ts": str(START + 60 * minute), "id_orig_h": str(n)} for n in range(10)]
        )
    assert sum(rows_per_file(feeder.output_dir / "tables")) == 30


def test_file_pickup_prunes_metadata_partitions_by_date(feed):
    def make_file_batch(day: int) -> list[Row]:
        file = {
            "path": f"2025-3-{day}/x.log",
            "content": build_log_file("a", "1"),
            "size_bytes": 1,
        }
        return [file | {"modified_at": datetime(2025, 3, day)}]

    feeder = feed(tables.file_pickup, "log_archive")
    feeder.deliver(make_file_batch(1))
    ledger_file, reports_file = feeder.output_dir.rglob(
        "folder_date=2025-03-01/*.parquet"
    )
    for file in (ledger_file, reports_file):
        file.write_text("made up for the test: any job that opens this file fails")
    actual_df = feeder.deliver(make_file_batch(2)).filter("folder_date = '2025-03-02'")
    assert_rows_equal(actual_df, [("x", date(2025, 3, 2), 1, 0, 1)])


def test_skewed_join_key_spreads_across_tasks_and_inputs_are_stored_once(feed):
    rows = [
        {"uid": "hot", "ts": str(START + offset), "id_resp_p": "80"}
        for offset in range(100)
    ]
    feeder = feed(notices.plaintext_with_connection, "http_log", "conn_log")
    assert feeder.deliver(rows * 2, rows).count() == 5050
    assert max(rows_per_file(feeder.output_dir / "tables" / "matches")) < 5050 / 2
    assert (
        sum(rows_per_file(feeder.output_dir / "tables" / "requests_and_connections"))
        == 200
    )


def test_max_delay_bounds_password_guessing_state(spark, feed):
    def make_failure_batch(host: str, offset: int) -> list[Row]:
        return [
            {
                "id_orig_h": host,
                "uid": "C",
                "auth_success": "F",
                "ts": str(START + offset),
            }
        ]

    job = partial(notices.password_guessing, min_failures=1, max_delay_seconds=HOUR)
    feeder = feed(job, "ssh_log")
    feeder.deliver(make_failure_batch("old", 0))
    feeder.deliver(make_failure_batch("new", DAY))
    alerts_df = feeder.deliver(make_failure_batch("too late", 1))
    assert_rows_equal(alerts_df.groupBy("id_orig_h").count(), [("old", 6), ("new", 6)])
    state_df = spark.read.load(str(feeder.output_dir / "progress"), "statestore")
    assert_rows_equal(state_df.select("key.id_orig_h").distinct(), [("new",)])
