"""Test the column functions that parse and normalise individual values."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable
from random import Random

import pytest
from pyspark.sql import Column

from tests.support.compare import collect_tuples
from tests.support.made_up import INVALID_COUNTS, INVALID_TIMESTAMPS, MISSING_VALUES
from wiretally.functions import addresses, text, times, values
from wiretally.session import create_small_df


@pytest.fixture
def check(spark) -> Callable[[Callable[[str], Column], dict], None]:
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_outputs(column_fn: Callable[[str], Column], expected: dict) -> None:
        input_df = create_small_df(spark, [(cell,) for cell in expected], "cell string")
        assert (
            dict(
                collect_tuples(
                    input_df.select("cell", column_fn("cell").alias("value"))
                )
            )
            == expected
        )

    return assert_outputs


def test_as_count_accepts_only_digits(check):
    check(
        values.as_count,
        dict.fromkeys(INVALID_COUNTS) | {"007": 7, "9" * 15: 10**15 - 1},
    )


def test_as_port_rejects_values_above_65535(check):
    check(
        values.as_port,
        {"0": 0, "065535": 65535, "65536": None, "4294967376": None, "-": None},
    )


def test_is_set_is_false_only_for_missing_value_markers(check):
    check(
        values.is_set,
        dict.fromkeys(MISSING_VALUES, False) | dict.fromkeys([" ", "--", "0"], True),
    )


def test_items_preserves_order_and_duplicates_and_drops_missing_values(check):
    check(
        values.items,
        dict.fromkeys(MISSING_VALUES, []) | {"b,-,,a,b, ": ["b", "a", "b", " "]},
    )


def test_timestamps_have_microsecond_precision(check):
    valid = {"0": 0, "0.000001": 1, "1.5": 1_500_000, "9999999999.999999": 10**16 - 1}
    check(times.as_micros, dict.fromkeys(INVALID_TIMESTAMPS) | valid)


def test_round_to_period_rounds_half_up(check):
    expected = {
        "0": 0,
        "2.499999": 0,
        "2.5": 5,
        "7.499999": 5,
        "9999999997.499999": 9999999995,
    }
    check(lambda column: times.round_to_period(times.as_time(column), 5), expected)


@pytest.mark.parametrize("start", [0, 12, 10**9, 1741000000])
@pytest.mark.parametrize("end", [13, 1741000001, 10**11])
def test_time_range_compares_timestamps_numerically(spark, start, end):
    valid = [
        "0",
        "12",
        "0000000012.5",
        "174100000",
        "999999999.999999",
        "1000000000",
        "9999999999",
    ]
    valid += [
        "1740999999.999999",
        "1741000000",
        "1741000000.999999",
        "1741000001",
        "1741000001.0",
    ]
    input_df = create_small_df(
        spark, [(ts,) for ts in valid + INVALID_TIMESTAMPS], "ts string"
    )
    time_range = times.TimeRange.from_millis(start * 1000 + 999, end * 1000 + 999)
    selected = [row.ts for row in time_range.select(input_df).collect()]
    assert selected == [ts for ts in valid if start <= int(ts.split(".")[0]) < end]


def test_dns_name_lowercases_only_ascii_letters(check):
    check(text.dns_name, {"WWW.ÉİK.Test.": "www.Éİk.test", "a..": "a.", "a.\n": "a.\n"})


def test_site_name_strips_port_then_trailing_dot(check):
    check(
        text.site_name,
        {"A.test.:80": "a.test", "a:80.": "a:80", "a:": "a:", "a:1:2": "a:1"},
    )


def test_zones_match_whole_labels(check):
    expected = {
        "lan.test": True,
        "a.lan.test": True,
        "plan.test": False,
        "lanxtest": False,
    }
    check(lambda column: text.in_zones(column, ["LAN.test."]), expected)


def test_ipv4_number_accepts_only_canonical_addresses(check):
    valid = {"0.0.1.2": 258, "255.255.255.255": 2**32 - 1}
    invalid = ["1.2.3", "1.2.3.4.5", "01.2.3.4", "1.2.3.256", "::1", "1.2.3.4\n", None]
    check(addresses.ipv4_number, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("prefix_length", [0, 3, 8, 12, 23, 24, 29, 32])
def test_in_networks_respects_network_boundaries(check, prefix_length):
    network = ipaddress.IPv4Network(("100.77.131.45", prefix_length), strict=False)
    first = int(network[0])
    last = int(network[-1])
    rng = Random(prefix_length)
    numbers = [
        first - 1,
        first,
        last,
        last + 1,
        *(rng.randint(first, last) for _ in range(20)),
    ]
    sample_ips = [ipaddress.IPv4Address(number % 2**32) for number in numbers]
    expected = {str(ip): ip in network for ip in sample_ips}
    expected |= {
        "FD00::1": True,
        "fd001::": False,
        "100.77.131.045": False,
        None: False,
    }
    check(
        lambda column: addresses.in_networks(column, [str(network), "fd00:"]), expected
    )
