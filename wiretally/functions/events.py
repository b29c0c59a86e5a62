"""Filter predicates on log rows, shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wiretally.functions.values import is_set


def is_from_local_host() -> Column:
    """Match connections originating from a local host with a known address."""
    return expr("local_orig = 'T'") & is_set("id_orig_h")


def is_outbound() -> Column:
    """Match connections from a local host to a remote host."""
    return expr("local_orig = 'T' AND local_resp = 'F'")


def is_completed() -> Column:
    """Match connections that were established and terminated normally."""
    return expr("conn_state = 'SF'")


def is_plaintext() -> Column:
    """Match HTTP requests sent to the standard plaintext port (80)."""
    return expr("id_resp_p = '80'")
