"""Split a corpus into shards of equal byte size using a k-d tree over its metadata.

Each tree node covers a contiguous range of shards and is identified by the first one. A node is
split at the weighted median of its widest dimension, so each shard covers a compact bounding box
of the metadata.

Within a node, rows are ordered by an integer sort key that packs, from the high bits down, the
coordinate, the group hash and the row hash. The median is found by iteratively refining histograms
of that key. The search neither sorts nor shuffles the rows, processes all nodes of a level in each
pass, and splits a heavily skewed value like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from wiretally.llm.tasks import named
from wiretally.session import checkpoint_with_metrics, create_small_df

# The tree has at most one row per shard, so this limit bounds its collect and broadcast size.
MAX_SHARDS = 500_000

_COORDINATE_BITS = 16
_GROUP_BITS = 24
_ROW_BITS = 22
_TIEBREAK_BITS = _GROUP_BITS + _ROW_BITS
_HISTOGRAM_BITS = 12
_ROWS_PER_RUN = 200_000
_SPLIT_SCHEMA = "node int, axis int, low double, high double"


class _SplitRange(NamedTuple):
    """The key range containing a node's split point.

    `wanted` is the number of bytes in the range that belong to the left of the split.
    """

    node: int
    first: int
    last: int
    wanted: int

    @property
    def is_one_group(self) -> bool:
        return self.first >> _ROW_BITS == self.last >> _ROW_BITS

    @property
    def shift(self) -> int:
        """The number of low bits the next histogram ignores.

        Bins never split a group while the range spans more than one.
        """
        differing_bits = (self.first ^ self.last).bit_length()
        return max(
            differing_bits - _HISTOGRAM_BITS, 0 if self.is_one_group else _ROW_BITS
        )


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within that shard, both zero-based.

    Pass either `target_bytes` per shard or the number of `shards`. Each shard's total `size`
    deviates from the mean by at most the size of the largest row. This bound is exact when the
    shard count is a power of two and approximate otherwise. Slots are ordered by a hash of the id,
    so each shard is in pseudorandom order. The result is independent of the input partitioning.
    The input is scanned three times.

    `dimensions` lists the metadata columns. Numeric and temporal values keep their order, other
    values are hashed, and each dimension's width is normalised by its width over the whole table.
    Rows with equal metadata and the same `group` are co-located unless that would unbalance the
    shards.

    A size that is null or below 1 is treated as 1. Null and non-finite metadata sort first. Ties
    are broken by id, including null ids, and duplicate rows get adjacent slots in the same shard.
    Existing `shard` and `slot` columns are replaced. Empty input produces empty output.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    group = named(id_column) if group is None else group
    assigned_df = df.select(
        struct(*map(named, passthrough_columns)).alias("row"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        array(*(_coordinate(df, name) for name in dimensions), lit(0.0)).alias("place"),
        xxhash64(group).alias("group_hash"),
        xxhash64(named(id_column), group, size).alias("row_hash"),
    )
    # All rows start at the root. A literal 0 would be constant-folded, eliminating the join key.
    assigned_df = assigned_df.withColumn("node", least("size", lit(0)).cast("int"))
    points_df, metrics = checkpoint_with_metrics(
        assigned_df.drop("row"),
        rows=count("*"),
        size=F.sum("size"),
        largest=F.max("size"),
    )
    shards = shards or max(math.ceil((metrics["size"] or 0) / target_bytes), 1)
    if shards > MAX_SHARDS:
        raise ValueError(
            f"that makes {shards} shards; at most {MAX_SHARDS} are possible"
        )

    for splits_df in _build_partition_tree(
        points_df, len(dimensions) or 1, shards, (metrics["largest"] or 0) // 2
    ):
        assigned_df = _descend(assigned_df, splits_df)
    slotted_df = _with_slots(assigned_df, metrics["rows"], shards)
    return slotted_df.select("row.*", col("node").alias("shard"), "slot")


def write_shards(assigned_df: DataFrame, output_path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def _coordinate(df: DataFrame, column_name: str) -> Column:
    value = named(column_name)
    data_type = df.select(value).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        value = unix_micros(value.cast("timestamp"))
    elif not isinstance(data_type, NumericType):
        value = when(value.isNotNull(), xxhash64(value))
    # Halve the value so the difference between two coordinates cannot overflow to infinity.
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double") / 2)


def _key() -> Column:
    fraction = try_divide(get("place", "axis") - col("low"), col("high") - col("low"))
    coordinate = coalesce(1 + floor(fraction * (2**_COORDINATE_BITS - 2)), lit(0))
    return (
        shiftleft(coordinate, _TIEBREAK_BITS)
        + shiftleft(shiftrightunsigned("group_hash", 64 - _GROUP_BITS), _ROW_BITS)
        + pmod("row_hash", 1 << _ROW_BITS)
    )


def _descend(points_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    child = when(_key() >= col("cut"), col("right")).otherwise(col("node"))
    reassigned_df = points_df.join(broadcast(splits_df), "node", "left").withColumn(
        "node", child
    )
    return reassigned_df.select(points_df.columns)


def _build_partition_tree(
    points_df: DataFrame, num_axes: int, shards: int, tolerance: int
) -> list[DataFrame]:
    """Return one DataFrame of node splits per tree level.

    A split may deviate from its target by up to `tolerance` bytes to keep a group together.
    """
    spark, levels = points_df.sparkSession, []
    shard_counts, root_widths = {0: shards}, None
    mins, maxes = (
        array(*(agg(col("place")[i]) for i in range(num_axes)))
        for agg in (F.min, F.max)
    )
    while max(shard_counts.values(), default=1) > 1:
        node_stats = points_df.groupBy("node").agg(F.sum("size"), mins, maxes).collect()
        splits, ranges, child_shard_counts = {}, [], {}
        for node, size, low, high in node_stats:
            widths = [(hi or 0.0) - (lo or 0.0) for lo, hi in zip(low, high)]
            root_widths = root_widths or widths
            if left_shards := shard_counts.get(node, 1) // 2:
                axis = max(
                    range(num_axes),
                    key=lambda i: widths[i] and widths[i] / root_widths[i],
                )
                splits[node] = (node, axis, low[axis], high[axis], node + left_shards)
                ranges.append(
                    _SplitRange(
                        node, 0, 2**62 - 1, size * left_shards // shard_counts[node]
                    )
                )
                child_shard_counts |= {
                    node: left_shards,
                    node + left_shards: shard_counts[node] - left_shards,
                }

        axes_df = create_small_df(spark, splits.values(), f"{_SPLIT_SCHEMA}, right int")
        keyed_df = points_df.join(broadcast(axes_df), "node").withColumn("key", _key())
        split_rows = [
            (*splits[node], key)
            for node, key in _find_weighted_splits(keyed_df, ranges, tolerance).items()
        ]
        levels.append(
            create_small_df(
                spark, split_rows, f"{_SPLIT_SCHEMA}, right int, cut bigint"
            )
        )
        points_df = _descend(points_df, levels[-1])
        shard_counts = child_shard_counts
    return levels


def _find_weighted_splits(
    keyed_df: DataFrame, ranges: list[_SplitRange], tolerance: int
) -> dict[int, int]:
    """Find each node's split key, so that the rows before it best match the target byte size."""
    split_keys = {}
    cumulative_window = Window.partitionBy("node").orderBy("first")
    key_bounds = (F.min("key").alias("first"), F.max("key").alias("last"))
    while ranges:
        ranges_df = create_small_df(
            keyed_df.sparkSession,
            [(*split_range, split_range.shift) for split_range in ranges],
            "node int, first bigint, last bigint, wanted bigint, shift int",
        )
        bins_df = (
            keyed_df.join(broadcast(ranges_df), "node")
            .filter("key BETWEEN first AND last")
            .groupBy("node", "wanted", expr("shiftright(key, shift)"))
            .agg(*key_bounds, F.sum("size").alias("size"))
            .withColumn(
                "wanted",
                col("wanted") - F.sum("size").over(cumulative_window) + col("size"),
            )
            .filter("0 <= wanted AND wanted < size")
        )
        ranges = []
        for *fields, size in bins_df.select(*_SplitRange._fields, "size").collect():
            bin_range = _SplitRange(*fields)
            deviation = min(bin_range.wanted, size - bin_range.wanted)
            if (
                bin_range.first == bin_range.last
                or bin_range.is_one_group
                and deviation <= tolerance
            ):
                split_keys[bin_range.node] = (
                    bin_range.first
                    if deviation == bin_range.wanted
                    else bin_range.last + 1
                )
            else:
                ranges.append(bin_range)
    return split_keys


def _with_slots(df: DataFrame, row_count: int, shards: int) -> DataFrame:
    """Number each shard's rows in bounded hash buckets, so no task processes a whole shard."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_shard = (
        max(row_count // _ROWS_PER_RUN, 8 * num_partitions) // shards + 1
    )
    df = df.withColumn(
        "run", shiftright("row_hash", 64 - buckets_per_shard.bit_length())
    )
    offset = F.sum("count").over(Window.partitionBy("node").orderBy("run")) - col(
        "count"
    )
    offsets_df = (
        df.groupBy("node", "run").count().select("node", "run", offset.alias("start"))
    )
    row_index = (
        row_number().over(Window.partitionBy("node", "run").orderBy("row_hash")) - 1
    )
    return df.join(offsets_df, ["node", "run"]).withColumn(
        "slot", col("start") + row_index
    )
