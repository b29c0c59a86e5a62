"""Shared helpers for processing a column in Arrow batches and building row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretally.llm.words import counts_to_offsets

# Small enough for the arrays derived from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An object built lazily, once per Python worker, from broadcast plain data of bounded size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ) -> None:
        self._build = factory
        self._held = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        state = self._held.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def map_column(
    df: DataFrame,
    column: str,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    added: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `batch_fn` to `column` and append its outputs to the `keep` columns (default: all).

    `batch_fn` receives slices of about `SLICE_BYTES`, although a larger value is never split. It
    must return one array per field of the DDL schema `added`. Output columns replace existing
    columns with the same name.
    """
    added_schema = StructType.fromDDL(added)
    column_names = [name.lower() for name in df.columns]
    requested_indices = (
        range(len(column_names))
        if keep is None
        else [_column_index(column_names, name) for name in keep]
    )
    keep_indices = [
        i for i in requested_indices if column_names[i] not in added_schema.names
    ]
    source_index = _column_index(column_names, column)
    input_indices = list(dict.fromkeys([*keep_indices, source_index]))
    input_df = df.toDF(*(f"_{i}" for i in range(len(column_names)))).select(
        [f"_{i}" for i in input_indices]
    )
    schema = StructType(
        [*(input_df.schema[f"_{i}"] for i in keep_indices), *added_schema]
    )
    arrow_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(
                batch, _estimate_byte_sizes(batch[f"_{source_index}"]), SLICE_BYTES
            ):
                outputs = map(
                    _to_arrow_array, batch_fn(chunk[f"_{source_index}"]), arrow_types
                )
                yield pa.record_batch(
                    [*(chunk[f"_{i}"] for i in keep_indices), *outputs], schema.names
                )

    return input_df.mapInArrow(process_batches, schema).toDF(
        *(df.columns[i] for i in keep_indices), *added_schema.names
    )


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`, excluding their last row."""
    slice_ids = counts_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch[start:end]


def _column_index(names: list[str], name: str) -> int:
    if name.lower() not in names:
        raise ValueError(f"no column {name!r} among {names}")
    return names.index(name.lower())


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_struct(values.type):
        return sum(map(_estimate_byte_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        offsets = counts_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        return np.diff(
            counts_to_offsets(_estimate_byte_sizes(values.flatten()))[offsets]
        )
    if pa.types.is_primitive(values.type) or pa.types.is_null(values.type):
        return np.full(len(values), 4)
    return pc.binary_length(values).fill_null(0).to_numpy()


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents despite null or duplicate ids. Nulls sort last."""
    return struct(
        named(id_column).isNull().alias("anon"),
        named(id_column).alias("id"),
        xxhash64(named(text_column)).alias("hash"),
    )


def keyed_rows(docs_df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each document's `key` and full `row`, nested in a struct to avoid name collisions."""
    return docs_df.select(document_key(id_column, text_column), struct("*")).toDF(
        "key", "row"
    )
