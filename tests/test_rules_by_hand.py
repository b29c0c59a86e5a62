"""Edge-case tests for detection rules, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date

from tests.support.compare import assert_rows_equal, to_utc_datetime
from tests.support.made_up import rows
from wiretally.defaults import FROM_MS
from wiretally.functions.times import DAY


def test_known_hosts_are_local_endpoints_of_completed_connections(run):
    columns = "ts id_orig_h id_resp_h local_orig local_resp conn_state"
    log = rows(
        columns, "5 a b T F SF", "86399 a - T T SF", "86400 c a F T SF", "1 d d T T S0"
    )
    day1, day2 = date(1970, 1, 1), date(1970, 1, 2)
    expected = [
        (day1, "a", to_utc_datetime(5), to_utc_datetime(86399), True),
        (day2, "a", to_utc_datetime(DAY), to_utc_datetime(DAY), False),
    ]
    assert_rows_equal(run("known_hosts", conn_log=log), expected)


def test_known_services_are_deduplicated(run):
    lines = ("1 a 080 ssl,ssl", "2 - 80 ssl", "3 a 80 -", "4 a 65536 ssl")
    common_fields = {
        "id_resp_h": "s",
        "proto": "tcp",
        "conn_state": "SF",
        "local_resp": "T",
    }
    log = rows("ts id_orig_h id_resp_p service", *lines, **common_fields)
    result_df = run("known_services", conn_log=log).drop("host", "proto")
    assert_rows_equal(
        result_df,
        [
            (80, "ssl", to_utc_datetime(1), to_utc_datetime(2), 1),
            (80, "unknown", to_utc_datetime(3), to_utc_datetime(3), 1),
        ],
    )


def test_conflicting_certificate_records_are_all_included(run):
    sessions = ("9 u1 f,x", "10 u2 -,f", "20 u2 f", "21 u3 f", "5 u4 x,f")
    fields = "subject serial issuer not_valid_before not_valid_after".split()
    columns = " ".join(f"certificate_{field}" for field in fields)
    tables = {
        "ssl_log": rows("ts uid cert_chain_fps", *sessions, id_resp_h="s"),
        "x509_log": rows(
            columns, "A 1 CA 10 20", "B 2 B - -", "- 3 - - -", fingerprint="f"
        ),
    }
    expected = [
        ("s", "A", "1", to_utc_datetime(9), to_utc_datetime(21), 3),
        ("s", "B", "2", to_utc_datetime(9), to_utc_datetime(21), 3),
    ]
    assert_rows_equal(run("known_certificates", **tables), expected)
    assert_rows_equal(
        run("certificate_problems", **tables).drop("host", "fingerprint"),
        [
            ("not_yet_valid", 1, to_utc_datetime(9)),
            ("expired", 1, to_utc_datetime(21)),
            ("self_signed", 3, to_utc_datetime(9)),
        ],
    )


def test_password_guessing_window_excludes_failures_exactly_30_minutes_apart(run):
    lines = [
        f"0 {host} u{attempt} F" for host in ("slow", "quick") for attempt in range(29)
    ]
    lines += ["1800 slow last F", "1799.999999 quick last F", "1799.999999 quick in T"]
    log = rows("ts id_orig_h uid auth_success", *lines * 2)
    expected = [("quick", to_utc_datetime(1799.999999), 30, 30, True)]
    assert_rows_equal(run("ssh_password_guessing", ssh_log=log), expected)


def test_interesting_hostname_requires_full_match_on_first_label(run):
    lookups = rows(
        "query answers", "WWW2.x a", "mail.x a,a", "mailx.x b", "ftp b", "x.www.x b"
    )
    logins = rows(
        "uid id_orig_h id_resp_h auth_success", "u1 b a T", "u2 a a F", "- a a T"
    )
    result_df = run("ssh_interesting_hostnames", dns_log=lookups, ssh_log=logins)
    assert_rows_equal(result_df, [("u1", "server", "a", "mail.x", 2)])


def test_login_geolocation_uses_narrowest_nested_ip_range(run):
    columns = ("range_id", "first_ip", "last_ip", "country_code")
    ranges = [
        dict(zip(columns, r))
        for r in ((1, 0, 99, "W"), (3, 5, 9, "B"), (2, 9, 13, "A"))
    ]
    lines = [f"u 0.0.0.{n} x INBOUND T" for n in (5, 9, 99, 100)] + [
        "u 0.0.0.5 x INBOUND F"
    ]
    logins = rows("uid id_orig_h id_resp_h direction auth_success", *lines, "u a b - T")
    result_df = run("ssh_geo_logins", ssh_log=logins, geo_ranges=ranges)
    assert_rows_equal(
        result_df.select("remote_address", "country_code", "connections", "failures"),
        [
            ("0.0.0.5", "B", 1, 1),
            ("0.0.0.9", "A", 1, 0),
            ("0.0.0.99", "W", 1, 0),
            ("0.0.0.100", None, 1, 0),
        ],
    )


def test_sql_injection_uses_first_matching_pattern_and_decodes_uri_once(run):
    lines = ("a v /sleep(1)+UNION%20select", "a w /%27+or+1%3D1", "b v /%2527+or+1=1")
    result_df = run(
        "sql_injection_requests", http_log=rows("id_orig_h id_resp_h uri", *lines)
    )
    counts_df = result_df.select("kind", "attacker_requests", "victim_requests")
    assert_rows_equal(counts_df, [("union", 2, 1), ("tautology", 2, 1)])


def test_external_names_respect_dns_zone_and_subnet_boundaries(run):
    answers = "172.31.255.255,172.32.0.0,010.0.0.1,FD00::1"
    log = rows(
        "query", "X.plan.test.", "nas.LAN.test", ts="1", id_orig_h="c", answers=answers
    )
    result_df = run("external_names_to_local", dns_log=log).select("name", "address")
    assert_rows_equal(
        result_df, [("x.plan.test", "172.31.255.255"), ("x.plan.test", "FD00::1")]
    )


def test_malware_requires_min_detection_rate_and_spreads_only_forward_in_time(run):
    rates = (("AB", 9), ("ab", 10), ("cd", 9), ("cd", None))
    hops = ("5 a same", "6 a b", "7 b c", "6 c early", "8 c a")
    ssh_fields = {"conn_state": "SF", "local_resp": "T", "id_resp_p": "22"}
    tables = {
        "malware_hashes": [
            {"sha1": sha1, "detection_rate": rate} for sha1, rate in rates
        ],
        "files_log": rows(
            "ts fuid id_orig_h id_resp_h sha1", "5 f a - aB", "1 g z s cd"
        ),
        "conn_log": rows("ts id_orig_h id_resp_h", *hops, **ssh_fields),
    }
    assert_rows_equal(
        run("malware_hash_matches", **tables),
        [("a", "ab", 10, 1, to_utc_datetime(5), [])],
    )
    exposed_hosts = [
        ("a", to_utc_datetime(5), True),
        ("b", to_utc_datetime(6), False),
        ("c", to_utc_datetime(7), False),
    ]
    assert_rows_equal(run("malware_exposure_reach", **tables), exposed_hosts)


def test_scan_detection_requires_20_targets_in_a_15_minute_window(run):
    lines = [f"899 {host} t {port}" for host in "ab" for port in range(19)]
    lines += ["0 a other 0", "900 b other 0", "1 b t 01"]
    log = rows(
        "ts id_orig_h id_resp_h id_resp_p", *lines, proto="tcp", conn_state="REJ"
    )
    assert_rows_equal(
        run("tcp_scan_detection", conn_log=log),
        [("a", to_utc_datetime(0), 20, 2, 19, "port_scan")],
    )


def test_beacon_detection_allows_up_to_10_percent_jitter(run):
    times = [0, 100, 200, 300, 400, 500, 600, 690, 1000, 2000]
    lines = [f"{ts} a" for ts in (*times, 2110)] + [
        f"{ts} b" for ts in (*times, "2110.000001")
    ]
    common_fields = {
        "id_resp_h": "r",
        "id_resp_p": "443",
        "local_orig": "T",
        "local_resp": "F",
    }
    result_df = run(
        "beacon_candidates", conn_log=rows("ts id_orig_h", *lines, **common_fields)
    )
    assert_rows_equal(result_df, [("a", "r", "443", 11, 100.0, 0.8)])


def test_upload_spike_must_exceed_five_times_trailing_week_median(run):
    bytes_by_day = {0: 9000, 1: 10, 2: 20, 3: 40, 7: 30}
    lines = [
        f"{day * DAY} {host} {bytes_sent}"
        for day, bytes_sent in bytes_by_day.items()
        for host in "ab"
    ]
    lines += [f"{8 * DAY} a 126", f"{8 * DAY} b 125"]
    result_df = run(
        "upload_spikes",
        conn_log=rows("ts id_orig_h orig_bytes", *lines, local_orig="T"),
    )
    assert_rows_equal(result_df, [("a", date(1970, 1, 9), 126, 25.0, 4)])


def test_bandwidth_prorates_bytes_across_buckets_in_range(run):
    start = FROM_MS // 1000
    lines = (
        f"{start - 450} 1800 400 x",
        f"{start + 900} - 7 1",
        f"{start + 1800} 0 0 0",
    )
    result_df = run(
        "bandwidth_over_time",
        conn_log=rows("ts duration orig_bytes resp_bytes", *lines),
    )
    assert_rows_equal(result_df, [(start, 200.0, 0.0), (start + 900, 107.0, 1.0)])


def test_connections_are_attributed_to_dns_lookup_for_exactly_one_hour(run):
    lookups = rows(
        "ts id_orig_h query", "100 h B", "100 h a", "150 other c", answers="r"
    )
    lines = ("99.999999 1", "100 10", "3700 100", "3700.000001 1000")
    connections = rows("ts orig_bytes", *lines, id_orig_h="h", id_resp_h="r")
    result_df = run("bytes_per_dns_name", dns_log=lookups, conn_log=connections)
    assert_rows_equal(result_df, [("a", 2, 1, 110, 0), (None, 2, 1, 1001, 0)])
