"""Hand-computed tests for software versions in logs and banners. Hosts and vulnerabilities are synthetic."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_rows_equal, to_utc_datetime
from tests.support.made_up import create_log_df
from wiretally.plans import software

FIREFOX = "Mozilla/5.0 (X11; Linux x86_64; rv:128.0) Gecko/20100101 Firefox/128.0"
CHROME = (
    "Mozilla/5.0 (Linux; Android 14 (Pixel 8)) AppleWebKit/537.36 (KHTML, like Gecko) "
    "Chrome/120.0.6099.144 Mobile Safari/537.36"
)


def version(major: int, minor: int | None = None, minor2: int | None = None) -> dict:
    return {"major": major, "minor": minor, "minor2": minor2}


@pytest.fixture
def source(spark) -> dict:
    def build_software_row(ts: int, version_str: str) -> dict:
        parts = zip(
            ("version_major", "version_minor", "version_minor2"), version_str.split(".")
        )
        return {"ts": str(ts), "name": "OpenSsh", **dict(parts)}

    observations = [
        build_software_row(1, "8.10"),
        build_software_row(2, "9.x"),
        build_software_row(2, "8.9.1"),
        build_software_row(3, "-"),
    ]
    logins = [{"ts": str(4 + n), "client": f"SSH-2.0-OpenSSH_9.3p{n}"} for n in (1, 2)]
    requests = [
        {"user_agent": agent} for agent in (FIREFOX, CHROME, "No version (a/1)")
    ]
    requests.append({"user_agent": "Remote/1", "id_orig_h": "203.0.113.7"})
    rules = [
        {"rule_id": 1, "name": "openssh", "max_version": version(8)},
        {"rule_id": 2, "name": "OPENSSH", "min_version": version(8, 10)},
        {"rule_id": 3, "name": "Chrome", "max_version": version(120, 0, 6099)},
        {"rule_id": 4, "name": "Firefox", "max_version": version(127)},
    ]
    host = "10.0.0.9"
    common_fields = {"host": host, "software_type": "SSH::CLIENT"}
    return {
        "software_log": create_log_df(
            spark, "software_log", observations * 2, **common_fields
        ),
        "ssh_log": create_log_df(spark, "ssh_log", logins, id_orig_h=host),
        "http_log": create_log_df(spark, "http_log", requests, id_orig_h=host, ts="7"),
        "vulnerable_versions": create_log_df(spark, "vulnerable_versions", rules),
    }


def test_extracts_full_version_of_each_product_outside_parentheses(spark, source):
    assert_rows_equal(
        software.software_from_banners(spark, source).select("name", "version"),
        [
            ("OpenSSH", "9.3p1"),
            ("OpenSSH", "9.3p2"),
            ("Mozilla", "5.0"),
            ("Gecko", "20100101"),
            ("Firefox", "128.0"),
            ("AppleWebKit", "537.36"),
            ("Chrome", "120.0.6099.144"),
            ("Mobile Safari", "537.36"),
        ],
    )


def test_timestamp_ties_are_ordered_by_ascending_version(spark, source):
    assert_rows_equal(
        software.software_version_changes(spark, source).drop(
            "host", "software_type", "name"
        ),
        [
            (to_utc_datetime(2), "8.10.0", "8.9.1", True),
            (to_utc_datetime(2), "8.9.1", "9.0.0", False),
        ],
    )


def test_vulnerability_rules_treat_null_bounds_as_unbounded_and_match_banners(
    spark, source
):
    vulnerable_df = software.vulnerable_software(spark, source, with_banners=True)
    log_matches = [(1, "8.9.1"), (1, "8.10.0"), (2, "8.10.0"), (2, "9.0.0")]
    assert_rows_equal(
        vulnerable_df.select("rule_id", "version"),
        [*log_matches, (2, "9.3.0"), (3, "120.0.6099")],
    )


def test_patch_status_combines_logs_and_banners(spark, source):
    status_df = software.software_patch_status(spark, source).drop(
        "host", "software_type"
    )
    assert dict(status_df.dtypes)["past_flaws"] == "array<bigint>"
    assert_rows_equal(
        status_df.filter("name IN ('openssh', 'chrome', 'gecko')"),
        [
            ("openssh", "9.3.0", to_utc_datetime(6), 3, 1, [2], [1], True),
            ("chrome", "120.0.6099", to_utc_datetime(7), 0, 0, [3], [], True),
            ("gecko", "20100101.0.0", to_utc_datetime(7), 0, 0, [], [], True),
        ],
    )
