"""Exactly-once streaming sinks for Parquet tables and stores."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wiretally.session import setting
from wiretally.storage import Store, apply_once

# Every batch adds directories to its store. Periodic compaction keeps reads cheap.
BATCHES_PER_COMPACTION = 1000

_CHECKPOINT_DIR = "progress"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LiveTable:
    """A streaming job that is ready to start, with a `read` callable for its current output.

    The first start permanently fixes the number of state partitions to `num_partitions`, which
    defaults to the session's shuffle partitions. Each partition costs a task and a file in every
    batch, regardless of batch size.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, trigger_interval: str = "1 minute", num_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, running at most one micro-batch per `trigger_interval`."""
        return self._start(
            self.writer.trigger(processingTime=trigger_interval), num_partitions
        )

    def catch_up(self, num_partitions: int | None = None) -> None:
        """Process all available input and return. Intended for scheduled runs."""
        self._start(
            self.writer.trigger(availableNow=True), num_partitions
        ).awaitTermination()

    def _start(
        self, writer: DataStreamWriter, num_partitions: int | None
    ) -> StreamingQuery:
        """Start the query, then restore the session config, which the query copies on startup."""
        with setting(
            self.spark,
            _SHUFFLE_PARTITIONS_CONF,
            num_partitions or self.spark.conf.get(_SHUFFLE_PARTITIONS_CONF),
        ):
            return writer.start()


def append_stream_to_table(
    stream_df: DataFrame,
    output_dir: str,
    table_name: str,
    partition_by: str | None = None,
) -> LiveTable:
    """Append `stream_df` to the Parquet table `<output_dir>/<table_name>`.

    Spark's file sink records each batch's files in a metadata log, and readers see only those.
    """
    spark = stream_df.sparkSession
    table_path = f"{output_dir}/{table_name}"
    writer = (
        _create_stream_writer(stream_df, output_dir)
        .format("parquet")
        .option("path", table_path)
    )
    return LiveTable(
        spark,
        writer.partitionBy(partition_by) if partition_by else writer,
        lambda: spark.read.schema(stream_df.schema).parquet(table_path),
    )


def write_stream_to_store(
    stream_df: DataFrame,
    output_dir: str,
    write_fn: Callable[[DataFrame, Store], None],
    read_fn: Callable[[Store], DataFrame],
    output_mode: str = "append",
) -> LiveTable:
    """Write each micro-batch to the store at `output_dir` using `write_fn`, in a single commit."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_and_compact(store: Store) -> None:
            write_fn(batch_df, store)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                store.compact_all()

        if not apply_once(
            Store(batch_df.sparkSession, output_dir), batch_id, write_and_compact
        ):
            # A batch replayed after a crash must still be evaluated to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        _create_stream_writer(stream_df, output_dir)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    return LiveTable(
        stream_df.sparkSession,
        writer,
        lambda: read_fn(Store(stream_df.sparkSession, output_dir)),
    )


def _create_stream_writer(stream_df: DataFrame, output_dir: str) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/{_CHECKPOINT_DIR}"
    )
