"""Detect local hosts that were not seen in any previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wiretally.functions.events import is_from_local_host
from wiretally.functions.times import with_valid_timestamp
from wiretally.storage import Store, apply_once

KNOWN_HOSTS = "known_hosts"
_SCHEMA = "host string, run_no int, first_seen timestamp"


def register_new_hosts(
    connections: DataFrame, store_dir: str, run_no: int
) -> DataFrame:
    """Append new local originators in `connections` to the known hosts table and return them.

    Idempotent: repeating a run appends nothing and returns the same hosts.
    """

    def append_new_hosts(store: Store) -> None:
        batch_hosts_df = (
            with_valid_timestamp(connections.filter(is_from_local_host()))
            .groupBy(col("id_orig_h").alias("host"))
            .agg(lit(run_no).alias("run_no"), F.min("ts").alias("first_seen"))
        )
        known_hosts_df = store.read(KNOWN_HOSTS, _SCHEMA)
        store.append(
            KNOWN_HOSTS, batch_hosts_df.join(known_hosts_df, "host", "left_anti")
        )

    store = Store(connections.sparkSession, store_dir)
    apply_once(store, run_no, append_new_hosts)
    return store.read(KNOWN_HOSTS).filter(col("run_no") == run_no)


def read_known_hosts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each known host, the run that registered it and its earliest timestamp in that run."""
    return Store(spark, store_dir).read(KNOWN_HOSTS, _SCHEMA)
