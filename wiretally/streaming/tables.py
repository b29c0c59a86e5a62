"""Streaming ingestion of connection records and raw files into the log tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from wiretally.functions.times import as_time, utc_day
from wiretally.ingest.loader import IMPORTED, load_files
from wiretally.ingest.options import ImportOptions
from wiretally.sources.archive import earliest_versions
from wiretally.sources.imported import ROW_DAY_COLUMN, ImportedLogs
from wiretally.sources.paths import filter_log_files
from wiretally.storage import Store
from wiretally.streaming.sinks import (
    LiveTable,
    append_stream_to_table,
    write_stream_to_store,
)


def connection_sink(connections: DataFrame, output_dir: str) -> LiveTable:
    """Append every connection record, unchanged, to the `conn` table, partitioned by UTC day."""
    connections_with_day = connections.withColumn(
        ROW_DAY_COLUMN, utc_day(as_time("ts"))
    )
    table = append_stream_to_table(
        connections_with_day, output_dir, "conn", partition_by=ROW_DAY_COLUMN
    )
    return replace(table, read=lambda: table.read().drop(ROW_DAY_COLUMN))


def file_pickup(
    files: DataFrame, output_dir: str, logs_dir: str | None = None
) -> LiveTable:
    """Load each log file into its table when it first appears, adding new columns to the schema.

    `files` is either a stream of archive rows, which include file content, or the output of
    `watch_log_folders` for `logs_dir`. Later versions of a path are ignored, even if the first
    failed to load; the scheduled import handles modified files. Each batch reads the ledger and
    file reports only for the dates it contains.

    The output store has the same layout as the importer's, so any batch job can use it as a source.
    Reading the `LiveTable` returns counts of loaded files, failed files and loaded rows per log
    type and folder date.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        log_files = filter_log_files(batch_df)
        dates = [
            row.folder_date
            for row in log_files.select("folder_date").distinct().collect()
        ]
        processed_paths = ImportedLogs(store).file_reports(dates).select("path")
        new_files = earliest_versions(log_files).join(
            processed_paths, "path", "left_anti"
        )
        options = ImportOptions(add_new_columns=True)
        load_files(store, new_files, dates, logs_dir, options, run_no=store.version + 1)

    def read_load_stats(store: Store) -> DataFrame:
        reports = ImportedLogs(store).file_reports()
        return reports.groupBy("log_type", "folder_date").agg(
            count_if(col("status") == IMPORTED).alias("files_loaded"),
            count_if(col("status") != IMPORTED).alias("files_failed"),
            F.sum("rows_imported").alias("rows_loaded"),
        )

    return write_stream_to_store(files, output_dir, process_batch, read_load_stats)
