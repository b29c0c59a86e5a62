"""Column expressions for normalising and matching hostnames and DNS names."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, regexp_replace, translate, when


def ascii_lower(value: Column | str) -> Column:
    """Lowercase ASCII letters only, matching how network protocols compare names.

    Most names are already lowercase, and checking that is several times cheaper than `translate`.
    """
    column = _to_column(value)
    lowercased = translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return when(lower(column) == column, column).otherwise(lowercased)


def dns_name(value: Column | str) -> Column:
    """Normalise a DNS name by lowercasing it and stripping one trailing root dot."""
    name = ascii_lower(value)
    return when(
        _to_column(value).endswith("."), regexp_replace(name, r"\.\z", "")
    ).otherwise(name)


def site_name(value: Column | str) -> Column:
    """Normalise an HTTP Host header or TLS server name to a DNS name, stripping any port."""
    return regexp_replace(ascii_lower(value), r"\.?(:[0-9]+)?\z", "")


def in_zones(name_col: str, zones: Iterable[str]) -> Column:
    """Return whether a normalised name equals or is a subdomain of any of the DNS zones."""
    pattern = "|".join(re.escape(zone.lower().removesuffix(".")) for zone in zones)
    return col(name_col).rlike(rf"(\A|\.)({pattern})\z") if pattern else lit(False)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
