"""Summary tables that are maintained incrementally by merging in each new batch of log rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    struct,
    transform,
    unix_date,
)

from wiretally.functions.text import dns_name
from wiretally.functions.times import (
    HOUR,
    WEEK,
    TimeRange,
    first_and_last_seen,
    period_start,
    period_index,
    with_valid_timestamp,
    utc_day,
)
from wiretally.functions.values import byte_totals, is_set, items
from wiretally.plans import dashboard
from wiretally.session import create_small_df
from wiretally.sources.schemas import SCHEMAS
from wiretally.storage import Store, apply_once, rebalanced

_PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class Summary:
    """A summary of a log table with mergeable aggregates, so batches can be applied in any order.

    table: the table name in the store.
    log: the source log table.
    summarise: aggregates a single batch.
    totals: the merge function for each aggregate column; all other columns form the grouping key.
    partition: the partition expression for an aggregated batch. A batch rewrites only the
        partitions it has rows for, so its cost does not grow with the table's history.
    key_fixes_partition: if false, a key may span several partitions and is merged on read.
    """

    table: str
    log: str
    summarise: Callable[[DataFrame], DataFrame]
    totals: Mapping[str, Callable[[str], Column]]
    partition: Callable[[], Column]
    key_fixes_partition: bool = True

    def merge(self, batch_df: DataFrame, store_dir: str, batch_no: int) -> bool:
        """Merge a batch of log rows. If `batch_no` was already merged, skip it and return False."""
        store = Store(batch_df.sparkSession, store_dir)
        return apply_once(store, batch_no, partial(self.upsert, batch_df))

    def upsert(self, batch_df: DataFrame, store: Store) -> None:
        updates_df = self.summarise(batch_df).withColumn(
            _PARTITION_COLUMN, self.partition()
        )
        store.upsert(self.table, updates_df, _PARTITION_COLUMN, self._merged)

    def append(self, batch_df: DataFrame, store: Store) -> None:
        """Append a batch's aggregates without merging. Only valid for merge-on-read summaries."""
        totals_df = self.summarise(batch_df).withColumn(
            _PARTITION_COLUMN, self.partition()
        )
        store.append(
            self.table, rebalanced(totals_df, _PARTITION_COLUMN), _PARTITION_COLUMN
        )

    def rebuild(self, logs_df: DataFrame, store: Store) -> None:
        store.forget(self.table)
        self.upsert(logs_df, store)

    def read(self, spark: SparkSession, store_dir: str) -> DataFrame:
        """Return the summary of all merged batches, or an empty DataFrame if there are none."""
        return self.stored_in(Store(spark, store_dir))

    def stored_in(self, store: Store, time_range: TimeRange | None = None) -> DataFrame:
        """Read the stored summary. If it is partitioned by day, `time_range` prunes partitions."""
        if self.table not in store:
            return self.summarise(create_small_df(store.spark, [], SCHEMAS[self.log]))
        df = store.read(self.table)
        if time_range:
            df = df.filter(unix_date(_PARTITION_COLUMN).between(*time_range.days))
        df = df.drop(_PARTITION_COLUMN)
        return df if self.key_fixes_partition else self.combined(df)

    def combined(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per grouping key."""
        key_columns = [column for column in df.columns if column not in self.totals]
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.totals.items()
        )
        return df.groupBy(key_columns).agg(*agg_exprs)

    def _merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return self.combined(existing_df.unionByName(updates_df))


def _aggregate_hourly_traffic(connections: DataFrame) -> DataFrame:
    grouped = with_valid_timestamp(connections).groupBy(
        period_start("ts", HOUR).alias("hour_start"), "id_orig_h"
    )
    return grouped.agg(count("*").alias("connections"), *byte_totals())


def _aggregate_daily_pairs(connections: DataFrame) -> DataFrame:
    grouped = with_valid_timestamp(connections).groupBy(
        utc_day("ts").alias("day"), "id_orig_h", "id_resp_h"
    )
    return grouped.agg(
        F.min(struct("ts", "id_resp_p")).alias("first"), *dashboard.pair_totals()
    )


def _aggregate_daily_names(lookups: DataFrame) -> DataFrame:
    return dashboard.aggregate_dns_queries(
        with_valid_timestamp(lookups), utc_day("ts").alias("day")
    )


def _aggregate_passive_dns(lookups: DataFrame) -> DataFrame:
    answers = array_distinct(transform(items("answers"), dns_name))
    return (
        with_valid_timestamp(lookups.filter(is_set("query")))
        .select("ts", dns_name("query").alias("name"), explode(answers).alias("answer"))
        .groupBy("name", "answer")
        .agg(*first_and_last_seen(), count("*").alias("lookups"))
    )


# Connections and bytes per hour and originator. Late-arriving rows count toward their event hour.
HOURLY_TRAFFIC = Summary(
    table="hourly_traffic",
    log="conn_log",
    summarise=_aggregate_hourly_traffic,
    totals={"connections": F.sum, "sent_bytes": F.sum, "received_bytes": F.sum},
    partition=lambda: utc_day("hour_start"),
)

# Every observed DNS name and answer pair, for finding which names resolved to an address and when.
# Partitioned by week rather than name: a batch spans the full range of names but only a few weeks.
PASSIVE_DNS = Summary(
    table="passive_dns",
    log="dns_log",
    summarise=_aggregate_passive_dns,
    totals={"first_seen": F.min, "last_seen": F.max, "lookups": F.sum},
    partition=lambda: period_index("first_seen", WEEK),
    key_fixes_partition=False,
)

# Aggregates per UTC day that back the dashboard's table panels.
DAILY_PAIRS = Summary(
    table="daily_pairs",
    log="conn_log",
    summarise=_aggregate_daily_pairs,
    totals={"first": F.min, "total_orig": F.sum, "total_resp": F.sum},
    partition=lambda: col("day"),
)
DAILY_NAMES = Summary(
    table="daily_names",
    log="dns_log",
    summarise=_aggregate_daily_names,
    totals={"total_count": F.sum, "first_seen": F.min, "last_seen": F.max},
    partition=lambda: col("day"),
)

SUMMARIES = (HOURLY_TRAFFIC, PASSIVE_DNS, DAILY_PAIRS, DAILY_NAMES)
