"""IP address parsing and network membership checks."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def ipv4_number(address: str) -> Column:
    """Convert a dotted IPv4 address to an integer, or null if invalid (including leading zeros)."""
    octets = (
        substring_index(substring_index(address, ".", n), ".", -1) for n in range(1, 5)
    )
    octet_values = (octet.try_cast("smallint").cast("bigint") for octet in octets)
    return when(
        col(address).rlike(_IPV4), reduce(lambda acc, x: acc * 256 + x, octet_values)
    )


def in_networks(address: str, networks: Iterable[str]) -> Column:
    """Return whether the address belongs to any of the networks. The result is never null.

    Each network is an IPv4 CIDR block such as `10.0.0.0/8` or an IPv6 string prefix such as
    `fd00:`. They are combined into one regex, which rejects most addresses on the first digit.
    """
    pattern = "|".join(map(_build_network_pattern, networks))
    is_match = col(address).rlike(rf"(?i)\A({pattern})") if pattern else lit(False)
    return coalesce(is_match, lit(False))


def _build_network_pattern(network: str) -> str:
    if network.endswith(":"):
        return re.escape(network)
    block = ipaddress.IPv4Network(network)
    octet_patterns = (
        (
            _OCTET
            if last - first == 255
            else f"({'|'.join(map(str, range(first, last + 1)))})"
        )
        for first, last in zip(block[0].packed, block[-1].packed, strict=True)
    )
    return r"\.".join(octet_patterns) + r"\z"
