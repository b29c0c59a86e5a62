"""Window functions over ordered groups of any size.

A standard window sorts each group in one task, which is fine for all but skewed groups. Those are
range-partitioned by group and sort order into evenly sized partitions, regardless of their time
distribution. The window runs within each partition, and a split group's aggregate from earlier
partitions is carried into later ones. At most one group is split at each boundary, so the carried
state is bounded by the partition count, which is capped by `spark.sql.shuffle.partitions`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wiretally.operators.joins import find_hot_keys
from wiretally.session import checkpoint, create_small_df

_MIN_PARTITIONS = 8

_PARTITION_COLUMN = "_piece"
_HASH_COLUMN = "_hash"
_GROUP_COLUMN = "_group"
_CARRY_COLUMN = "_carry"


class Aggregator(NamedTuple):
    """An aggregate function paired with a function that combines two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]


SUM = Aggregator(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)


def with_running_aggregate(
    rows: DataFrame,
    output_col: str,
    aggregator: Aggregator,
    value_col: Column | str,
    by: Sequence[str],
    order: Sequence[str],
    include_current: bool = True,
) -> DataFrame:
    """Add a running aggregate of `value_col` within each group. Ties are ordered arbitrarily."""
    # Spark sorts by a leading hash much faster than by IP addresses, which share long prefixes.
    hashed = rows.withColumn(_HASH_COLUMN, xxhash64(*by))

    def apply_window(df: DataFrame, *keys: str) -> DataFrame:
        window = _cumulative_window(
            Window.partitionBy(_HASH_COLUMN, *keys).orderBy(*order), include_current
        )
        return df.withColumn(output_col, aggregator.aggregate(value_col).over(window))

    def merge_carry(df: DataFrame) -> DataFrame:
        return df.select(
            *rows.columns,
            aggregator.combine(output_col, _CARRY_COLUMN).alias(output_col),
        )

    def aggregate_unskewed(df: DataFrame) -> DataFrame:
        return merge_carry(
            apply_window(df, *by).withColumn(
                _CARRY_COLUMN, when(lit(False), col(output_col))
            )
        )

    hot_keys = find_hot_keys(hashed, [_HASH_COLUMN])
    if not hot_keys.totals["keys"]:
        return aggregate_unskewed(hashed)
    hot_hashes = broadcast(hot_keys.rows.select("_key.*"))
    partitions = _RangePartitions(
        hashed.join(hot_hashes, _HASH_COLUMN, "left_semi"), [_HASH_COLUMN, *order]
    )
    skewed = apply_window(partitions.one_per_task(), _PARTITION_COLUMN, *by)
    skewed = partitions.with_carry(
        skewed, aggregator, value_col, by, range_key=col(_HASH_COLUMN)
    )
    return aggregate_unskewed(hashed.join(hot_hashes, _HASH_COLUMN, "left_anti")).union(
        merge_carry(skewed)
    )


def with_previous(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the last non-null `value_col` preceding each row in its group.

    Rows that tie on `order` must have the same `value_col`.
    """
    ordered_value = when(
        col(value_col).isNotNull(), struct(*order, col(value_col).alias("_value"))
    )
    latest = with_running_aggregate(
        rows, output_col, MAX, ordered_value, by, order, include_current=False
    )
    return latest.withColumn(output_col, col(output_col)["_value"])


def with_rank(rows: DataFrame, output_col: str, order: Sequence[str]) -> DataFrame:
    """Add a global rank (1 plus the number of strictly preceding rows) and sort by `order`."""
    partitions = _RangePartitions(rows, order)
    window = Window.partitionBy(_PARTITION_COLUMN).orderBy(*order)
    result = partitions.one_per_task().withColumn(output_col, F.rank().over(window))
    ties_in_earlier_partitions = zeroifnull(_CARRY_COLUMN)
    rank = col("_offset") + col(output_col) - ties_in_earlier_partitions
    return (
        partitions.with_carry(result, SUM, lit(1), order, range_key=struct(*order))
        .join(broadcast(partitions.offsets()), _PARTITION_COLUMN, "left")
        .select(*rows.columns, rank.alias(output_col))
    )


def _cumulative_window(window: WindowSpec, include_current: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)


def _partition_count(rows: DataFrame) -> int:
    """Choose one partition per core or input file, capped by `spark.sql.shuffle.partitions`.

    Without an explicit count, Spark would coalesce partitions by compressed size, merging large
    runs of identical rows and reintroducing the skew.
    """
    spark = rows.sparkSession
    target_count = max(
        _MIN_PARTITIONS, spark.sparkContext.defaultParallelism, len(rows.inputFiles())
    )
    return min(target_count, int(spark.conf.get("spark.sql.shuffle.partitions")))


class _RangePartitions:
    """Rows in numbered range partitions, checkpointed to keep the sampled boundaries stable."""

    def __init__(self, rows: DataFrame, order: Sequence[str]) -> None:
        self._count = _partition_count(rows)
        # Use the input partition id as a tiebreaker, so even runs of identical rows can be split.
        self._rows = checkpoint(
            rows.withColumn(_PARTITION_COLUMN, spark_partition_id())
            .repartitionByRange(self._count, *order, _PARTITION_COLUMN)
            .withColumn(_PARTITION_COLUMN, spark_partition_id())
        )

    def one_per_task(self) -> DataFrame:
        return self._rows.repartitionById(self._count, col(_PARTITION_COLUMN))

    def with_carry(
        self,
        rows: DataFrame,
        aggregator: Aggregator,
        value_col: Column | str,
        by: Sequence[str],
        range_key: Column,
    ) -> DataFrame:
        """Add the aggregate of `value_col` over the same group's rows in earlier partitions.

        `range_key` is the group key used for range partitioning. Only the group with the smallest
        key in a partition can have started in an earlier partition.
        """
        keyed = self._rows.withColumns({_GROUP_COLUMN: struct(*by), "_key": range_key})
        first_keys = (
            keyed.groupBy(_PARTITION_COLUMN)
            .agg(F.min("_key").alias("_key"))
            .select("_key")
        )
        preceding = _cumulative_window(
            Window.partitionBy(_GROUP_COLUMN).orderBy(_PARTITION_COLUMN),
            include_current=False,
        )
        carry_df = (
            keyed.join(broadcast(first_keys), "_key", "left_semi")
            .groupBy(_GROUP_COLUMN, _PARTITION_COLUMN)
            .agg(aggregator.aggregate(value_col).alias(_CARRY_COLUMN))
            .withColumn(
                _CARRY_COLUMN, aggregator.aggregate(_CARRY_COLUMN).over(preceding)
            )
        )
        with_group_key = rows.withColumn(_GROUP_COLUMN, struct(*by))
        return with_group_key.join(
            broadcast(carry_df), [_PARTITION_COLUMN, _GROUP_COLUMN], "left"
        )

    def offsets(self) -> DataFrame:
        """Return each partition's offset: the number of rows in all preceding partitions."""
        sizes = dict(self._rows.groupBy(_PARTITION_COLUMN).count().collect())
        row_offsets = accumulate(
            (sizes.get(i, 0) for i in range(self._count - 1)), initial=0
        )
        schema = f"{_PARTITION_COLUMN} int, _offset bigint"
        return create_small_df(self._rows.sparkSession, enumerate(row_offsets), schema)
