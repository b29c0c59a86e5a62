"""Lookup joins that handle skewed join keys.

The lookup table's size is measured first. A small lookup is broadcast to avoid shuffling the large
side. Otherwise both sides are shuffled, and each hot key is salted in proportion to its row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType, TimestampType

from wiretally.session import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 100_000
MAX_SALTS = 10_000

# Cap the number of salted keys to bound the size of the hot key table. Any other key holds at most
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table. `size` is an upper bound on its JSON size in bytes."""

    rows: DataFrame
    size: int
    totals: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def measure(cls, rows: DataFrame, /, **totals: Column) -> Lookup:
        """Checkpoint `rows`, computing their size and the named aggregates in the same pass."""
        rows, metrics = checkpoint_with_metrics(
            rows, _size=F.sum(json_size("*")), **totals
        )
        return cls(rows, metrics.pop("_size") or 0, metrics)

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def renamed(self, **new_names: str) -> Lookup:
        columns = (new_names.get(name, name) for name in self.rows.columns)
        return replace(self, rows=self.rows.toDF(*columns))


def json_size(*columns: str) -> Column:
    return octet_length(to_json(struct(*columns)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key; `how` is inner, left, semi or anti.

    Hot keys are salted by input partition id and the `spread_by` columns, which default to the
    first non-key integer or timestamp column because it is cheap to read.
    Filter `rows` beforehand: a lookup too large to broadcast triggers an eager count of their keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    sized_lookup = lookup if isinstance(lookup, Lookup) else Lookup.measure(lookup)
    if sized_lookup.is_small:
        return rows.join(broadcast(sized_lookup.rows), keys, how)
    return _SaltedRows.split(rows, keys, spread_by).join(sized_lookup.rows, how)


class RepeatedJoin:
    """Context manager for running `lookup_join` on the same rows with successive lookups.

    The rows are checkpointed once. The first time a lookup is too large to broadcast, they are
    salted, repartitioned by key and cached, so later joins shuffle only the lookup.
    """

    def __init__(self, rows: DataFrame, on: str) -> None:
        self._rows, self._on = checkpoint(rows), on
        self._salted: _SaltedRows | None = None

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *_: object) -> None:
        if self._salted:
            self._salted.rows.unpersist()

    def join(self, lookup: Lookup, how: str = "inner") -> DataFrame:
        if lookup.is_small:
            return lookup_join(self._rows, lookup, self._on, how)
        if not self._salted:
            salted = _SaltedRows.split(self._rows, [self._on])
            repartitioned = salted.rows.repartition(self._on, "_salt")
            self._salted = replace(salted, rows=repartitioned.persist())
        return self._salted.join(lookup.rows, how)


@dataclass(frozen=True)
class _SaltedRows:
    rows: DataFrame
    on: list[str]
    hot_keys: DataFrame

    @classmethod
    def split(
        cls, rows: DataFrame, on: list[str], spread_by: Sequence[str] = ()
    ) -> _SaltedRows:
        hot_keys = find_hot_keys(rows, on).rows
        # Unlike a random salt, this hash is deterministic across task retries. It can separate
        # even exact duplicates, and still lets Spark prune the columns it does not reference.
        salt_hash = xxhash64(
            spark_partition_id(), *(spread_by or _narrow_columns(rows, on)[:1])
        )
        salted = _with_salts(rows, on, hot_keys).withColumn(
            "_salt", pmod(salt_hash, col("_salts")).cast("int")
        )
        return cls(salted.drop("_salts"), on, hot_keys)

    def join(self, lookup: DataFrame, how: str) -> DataFrame:
        """Join to `lookup`, replicating each lookup row once per salt of its key."""
        replicated = _with_salts(lookup, self.on, self.hot_keys).withColumn(
            "_salt", explode(sequence(lit(0), col("_salts") - 1))
        )
        # Force a sort-merge join: the lookup is too large to broadcast, whatever Spark estimates.
        salted_lookup = replicated.drop("_salts").hint("merge")
        return self.rows.join(salted_lookup, [*self.on, "_salt"], how).drop("_salt")


def _narrow_columns(rows: DataFrame, on: Sequence[str]) -> list[str]:
    fields = (
        f for f in rows.schema if isinstance(f.dataType, (IntegralType, TimestampType))
    )
    return ["`" + f.name.replace("`", "``") + "`" for f in fields if f.name not in on]


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> Lookup:
    """Return each `_key` with too many rows for one task, along with its salt count (`_salts`).

    The number of hot keys is available as `totals["keys"]`.
    """
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    return Lookup.measure(
        rows.groupBy(*on)
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(struct(*on).alias("_key"), num_salts.alias("_salts")),
        keys=count("*"),
    )


def _with_salts(rows: DataFrame, on: list[str], hot_keys: DataFrame) -> DataFrame:
    """Add each key's salt count. Keys are compared as structs, so hot null keys are salted too."""
    keyed = rows.withColumn("_key", struct(*on))
    return (
        keyed.join(broadcast(hot_keys), "_key", "left")
        .drop("_key")
        .fillna({"_salts": 1})
    )
