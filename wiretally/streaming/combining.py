"""Map-side deduplication of a stream before a stateful operator shuffles it.

Spark combines rows on the map side only for aggregations. Its other stateful operators would send
all rows for a hot key to the single task that holds that key's state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    forget_after_seconds: int | None = None,
    map_side_dedup: bool = False,
) -> DataFrame:
    """Keep one row per key, from the first micro-batch that contains the key.

    State for a key is kept indefinitely, or for at least `forget_after_seconds` of event time (`ts`).
    `map_side_dedup` sends every row through Python, so it only helps if most keys repeat in a batch.
    """
    input_df = (
        _deduplicate_within_arrow_batches(df, list(keys)) if map_side_dedup else df
    )
    if forget_after_seconds is None:
        return input_df.dropDuplicates(list(keys))
    watermarked_df = input_df.withWatermark("ts", f"{forget_after_seconds} seconds")
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys))


def deduplicate_rows(
    df: DataFrame, time_col: str, max_delay_seconds: int | None
) -> DataFrame:
    """Keep each distinct row once, from the first micro-batch that contains it.

    Without `max_delay_seconds`, state is kept indefinitely. With it, `time_col` is watermarked by
    that delay: Spark may drop late rows, and this and downstream operators evict expired state.
    """
    input_df = _deduplicate_within_arrow_batches(df, df.columns)
    if max_delay_seconds is not None:
        input_df = input_df.withWatermark(time_col, f"{max_delay_seconds} seconds")
    return input_df.dropDuplicates()


def _deduplicate_within_arrow_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
