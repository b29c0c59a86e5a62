"""Edge-case tests for panels and reports, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date
from hashlib import md5

from tests.support.compare import assert_rows_equal, collect_tuples, to_utc_datetime
from tests.support.made_up import rows
from wiretally.defaults import FROM_MS, TO_MS
from wiretally.functions.times import DAY, midnight
from wiretally.sources.schemas import SCHEMAS

START, END = FROM_MS // 1000, TO_MS // 1000
FIRST_DAY = date(1970, 1, 1)


def version(path: str, mtime: float, content: bytes | None = b"") -> dict:
    return {
        "path": path,
        "modified_at": to_utc_datetime(mtime),
        "size_bytes": 7,
        "content": content,
    }


def test_time_buckets_round_half_up_including_at_range_end(run):
    times = (
        START - 0.5,
        START,
        START + 2.25,
        START + 2.5,
        START + 2.5,
        END - 0.5,
        END,
        "junk",
    )
    result_df = run("connections_per_5s", conn_log=rows("ts", *map(str, times)))
    assert collect_tuples(result_df) == [(START, 2), (START + 5, 2), (END, 1)]


def test_dns_panels_do_not_normalise_query_names(run):
    lines = (
        f"{START} a",
        f"{START + 29.5} a",
        f"{START + 30} a",
        f"{START} A",
        f"{START} -",
    )
    log = [*rows("ts query", *lines, f"{END} a"), {"ts": str(START)}]
    next_bucket = START + 60
    single_query_stats = (1, float(START), float(START))
    assert collect_tuples(run("dns_volume_over_time", dns_log=log)) == [
        (START, 5),
        (next_bucket, 1),
    ]
    assert collect_tuples(run("top_dns_queries", dns_log=log)) == [
        ("a", 3),
        (None, 1),
        ("-", 1),
        ("A", 1),
    ]
    assert_rows_equal(
        run("all_dns_queries_over_time", dns_log=log),
        [(START, "-", 1), (START, "A", 1), (START, "a", 2), (next_bucket, "a", 1)],
    )
    assert_rows_equal(
        run("unique_dns_queries", dns_log=log),
        [
            ("a", 3, float(START), START + 30.0),
            (None, *single_query_stats),
            ("-", *single_query_stats),
            ("A", *single_query_stats),
        ],
    )


def test_host_pairs_are_directed_and_all_null_groups_sum_to_null(run):
    lines = (f"{START + 1} a b 80 1 10", f"{START} a b 443 x 10", f"{START} b a 22 4 -")
    log = rows("ts id_orig_h id_resp_h id_resp_p orig_bytes resp_bytes", *lines)
    log += rows("ts id_orig_h id_resp_h", f"{START} - a")
    expected_pairs = [("a", "b", 1, 20), ("b", "a", 4, 0), ("-", "a", None, None)]
    assert collect_tuples(run("top_host_pairs", conn_log=log)) == expected_pairs
    assert collect_tuples(run("top_originators", conn_log=log)) == [
        ("b", 4),
        ("a", 1),
        ("-", None),
    ]
    assert collect_tuples(run("raw_connections", conn_log=log)) == [
        (START, "a", "b", "443", 1, 20),
        (START, "b", "a", "22", 4, 0),
        (START, "-", "a", None, None, None),
    ]


def test_each_time_range_has_its_own_start_and_interval(run):
    log = rows("ts orig_bytes", f"{END - 3000} 1", f"{END - 3000.5} 10", id_orig_h="h")
    assert_rows_equal(
        run("traffic_auto_interval", conn_log=log).drop("metric"),
        [
            (3000, 60, END - 3000, 1),
            (DAY, 300, END - 3000, 11),
            (END - START, 900, END - 2700, 11),
        ],
    )


def test_session_times_out_30_minutes_after_latest_connection_end(run):
    lines = ("0 5000 1", "10 1 2", "6800 - x", "8600.000001 - 8", "8600.000001 - 8")
    log = rows("ts duration orig_bytes", *lines, id_orig_h="h", local_orig="T")
    expected = [
        ("h", to_utc_datetime(0), to_utc_datetime(6800), 3, 3),
        ("h", to_utc_datetime(8600.000001), to_utc_datetime(8600.000001), 2, 16),
    ]
    assert_rows_equal(run("device_activity_sessions", conn_log=log), expected)


def test_back_to_back_connections_are_not_concurrent(run):
    lines = ("u1 0 10", "u1 0.0 10.0", "u2 10 5", "u3 14.5 9", "u4 20 1", "u5 14.5 0")
    log = rows("uid ts duration", *lines, id_orig_h="h")
    assert_rows_equal(
        run("peak_concurrent_connections", conn_log=log),
        [("h", 2, to_utc_datetime(14.5), 4)],
    )


def test_daily_profile_requires_a_same_day_connection(run):
    lines = ("1 a ssl 5 T", "2 - dns,ssl x T", "3 a - 1 T", "4 b ssl 100 F")
    result_df = run(
        "device_daily_profile",
        conn_log=rows(
            "ts id_resp_h service orig_bytes local_orig", *lines, id_orig_h="h"
        ),
        dns_log=rows(
            "ts rcode_name", "1 NXDOMAIN", "2 nxdomain", "86400 NXDOMAIN", id_orig_h="h"
        ),
        http_log=rows("id_resp_p", "80", "80", "080", ts="1", id_orig_h="h"),
    )
    assert_rows_equal(result_df, [(FIRST_DAY, "h", 3, 6, 0, 1, "dns,ssl", 2, 1, 2)])


def test_protocol_details_count_distinct_rows(run):
    result_df = run(
        "connection_protocol_details",
        conn_log=rows("uid ts", "u 10", "u 9", "v junk", "- 1"),
        dns_log=rows("uid query", "u B", "u B", "u b", "u -", "other c"),
        http_log=rows("uid host", "u É"),
        ssl_log=rows("uid server_name", "u a"),
        ssh_log=rows("uid", "v", "v"),
        files_log=[],
    )
    expected = [
        ("u", to_utc_datetime(9), 3, 1, 1, 0, 0, ["a", "b", "É"]),
        ("v", None, 0, 0, 0, 1, 0, []),
    ]
    assert_rows_equal(result_df, expected)


def test_deduplication_keeps_most_complete_row_without_merging(run):
    log = rows("uid ts service orig_bytes", "u 9 - 1", "u 10 ssl -", "- 1 ssl 1")
    log += rows("uid ts", "u 0", "u 0")
    result_df = run("dedupe_connections", conn_log=log).select(
        "ts", "service", "orig_bytes", "copies"
    )
    assert_rows_equal(result_df, [("10", "ssl", "-", 4)])


def test_invalid_values_are_cast_to_null(run):
    lines = ("1.5 065535 -,ssl,ssl T", "1. 65536 - t")
    result_df = run(
        "typed_conn_table", conn_log=rows("ts id_resp_p service local_orig", *lines)
    )
    assert_rows_equal(
        result_df.select("quarantined", "ts", "id_resp_p", "services", "local_orig"),
        [
            (False, to_utc_datetime(1.5), 65535, ["ssl", "ssl"], True),
            (True, None, None, [], None),
        ],
    )


def test_cell_quality_counts_valid_missing_and_invalid_values(run):
    log = [*rows("id_resp_p", "80", "65536", "x", "-", "(empty)"), {}]
    result_df = run("cell_quality", **dict.fromkeys(SCHEMAS, []) | {"conn_log": log})
    ports_df = result_df.filter("log_type = 'conn' AND column_name = 'id_resp_p'")
    assert_rows_equal(ports_df, [("conn", "id_resp_p", "port", 1, 3, 2, "65536")])


def test_host_groups_treat_edges_as_undirected(run):
    lines = ("9 b SF", "c b SF", "c 10 SF", "c x S0", "x x SF", "x - SF")
    log = rows("id_orig_h id_resp_h conn_state", *lines, local_orig="T", local_resp="T")
    expected = [(host, "10", 4) for host in ("9", "10", "b", "c")]
    assert_rows_equal(run("local_host_groups", conn_log=log), expected)


def test_logging_gap_must_exceed_30_minutes(run):
    connections = rows("ts", "0", "1800", "3600.000001", "3600.000001", "junk")
    lookups = rows("ts", "2000", str(3 * DAY))
    assert_rows_equal(
        run("logging_gaps", conn_log=connections, dns_log=lookups, http_log=[]),
        [
            ("conn", to_utc_datetime(1800), to_utc_datetime(3600.000001), 1800),
            ("dns", to_utc_datetime(2000), to_utc_datetime(3 * DAY), 257_200),
        ],
    )


def test_site_normalisation_strips_port_then_one_trailing_dot(run):
    lines = (
        "u1 a A.test.:80 80",
        "u1 a a.test 80",
        "u2 - a.test 80",
        "u3 b a.test 8080",
    )
    requests = rows("uid id_orig_h host id_resp_p", *lines)
    sessions = rows(
        "uid server_name", "t1 a.test.", "t1 a.test", "t2 a.test..", "t3 b.test"
    )
    result_df = run("plaintext_share_by_site", http_log=requests, ssl_log=sessions)
    assert_rows_equal(result_df, [("a.test", 2, 1, 1, 2 / 3)])


def test_country_comes_from_narrowest_ip_range_even_when_null(run):
    columns = ("range_id", "first_ip", "last_ip", "country_code")
    ranges = [
        dict(zip(columns, r))
        for r in ((2, 0, 99, "B"), (1, 0, 99, "A"), (3, 5, 5, None))
    ]
    lines = ("0.0.0.99 1", "0.0.0.99 1", "0.0.0.5 10", "0.0.0.100 100", "::1 x")
    log = rows("id_resp_h orig_bytes", *lines, ts="1", local_orig="T", local_resp="F")
    expected = [(FIRST_DAY, "A", 2, 1, 2, 0), (FIRST_DAY, None, 3, 3, 110, 0)]
    assert_rows_equal(
        run("traffic_by_country", conn_log=log, geo_ranges=ranges), expected
    )


def test_known_files_are_grouped_by_case_insensitive_hash(run):
    lines = (
        "5 b AB 9",
        "5 a ab 10",
        "7 a aB x",
        "junk c ab 99",
        "1 - ab 99",
        "1 a - 99",
    )
    result_df = run(
        "known_files", files_log=rows("ts id_orig_h sha1 seen_bytes", *lines)
    )
    assert_rows_equal(
        result_df, [("ab", to_utc_datetime(5), "a", to_utc_datetime(7), 2, 10)]
    )


def test_notices_are_aggregated_daily_and_get_hostnames_within_a_day_of_lookup(run):
    lines = (
        "9 /b 80",
        "10 /a 80",
        f"{DAY + 10} /c 80",
        f"{DAY + 10.5} /d 80",
        "1 /e 080",
    )
    tables = {
        "conn_log": [],
        "http_log": rows(
            "ts uri id_resp_p", *lines, uid="u", id_orig_h="h", id_resp_h="r"
        ),
        "dns_log": rows(
            "query", "b.test", "A.test.", ts="10", id_orig_h="h", answers="r"
        ),
    }
    assert_rows_equal(
        run("notice_digest", **tables).select(
            "period_start", "first_msg", "last_seen", "notices"
        ),
        [
            (
                to_utc_datetime(0),
                "Plaintext HTTP request: - /b",
                to_utc_datetime(10),
                2,
            ),
            (
                to_utc_datetime(DAY),
                "Plaintext HTTP request: - /c",
                to_utc_datetime(DAY + 10.5),
                2,
            ),
        ],
    )
    hostnames_df = (
        run("notices_with_hostnames", **tables).orderBy("ts").select("resp_hostname")
    )
    assert collect_tuples(hostnames_df) == [(None,), ("a.test",), ("a.test",), (None,)]


def test_same_date_in_different_formats_counts_as_separate_folders(run):
    day = date(2025, 3, 5)
    expected = [
        ("2025-3-5/Capture-Loss.1.log.gz", "log_file", day, 1, "capture_loss", True),
        ("2025-03-05/old/conn.log", "nested", day, 2, None, None),
        ("2025-03-05/conn.LOG", "not_a_log", day, 2, None, None),
        ("2025-02-30/conn.log", "no_date_folder", None, None, None, None),
    ]
    archive = [version(path, mtime) for path, *_ in expected for mtime in (1, 2)]
    assert_rows_equal(run("discover_log_files", log_archive=archive), expected)


def test_unreadable_file_is_fingerprinted_by_metadata(run):
    archive = [
        version("f", 1),
        version("f", 2),
        version("f", 3.25, None),
        version("f", 4, None),
    ]
    result_df = run("file_fingerprints", log_archive=archive).orderBy("modified_at")
    assert collect_tuples(result_df.drop("path", "modified_at")) == [
        (md5(b"").hexdigest(), False, "new"),
        (md5(b"").hexdigest(), False, "same"),
        (md5(b"f:3.25:7").hexdigest(), True, "changed"),
        (md5(b"f:4.0:7").hexdigest(), True, "changed"),
    ]


def test_file_is_late_from_midnight_after_its_folder_date(run):
    cutoff = midnight("2025-03-06")
    archive = [
        version("2025-03-05/conn.1.log", mtime) for mtime in (cutoff - 1, cutoff)
    ]
    archive += [
        version("2025-03-05/conn.2.log", cutoff),
        version("other/conn.log", cutoff),
    ]
    result_df = run("late_file_arrivals", log_archive=archive)
    assert_rows_equal(result_df, [("conn", 0, 1, 0, 7), ("conn", 1, 1, 1, 14)])
