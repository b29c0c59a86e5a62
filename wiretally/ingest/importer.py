"""Orchestrate an import run: load a sensor's date folders into tables and commit them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wiretally.ingest.loader import Load, load_files
from wiretally.ingest.options import ImportConfig, ImportOptions
from wiretally.ingest.runs import RunTotals, exclusive_run
from wiretally.sources.folders import DateFolder, find_date_folders, list_log_files
from wiretally.sources.imported import (
    FILE_REPORTS_TABLE,
    LOG_TABLE_SUFFIX,
    ROW_DAY_COLUMN,
    ImportedLogs,
)
from wiretally.storage import rebalanced

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportRun:
    """A completed run's totals, scanned folders, per-file statuses and resulting logs."""

    totals: RunTotals
    folders: Sequence[DateFolder]
    files: DataFrame
    logs: ImportedLogs


def import_logs(
    spark: SparkSession,
    logs_dir: str,
    store_dir: str,
    options: ImportOptions | None = None,
    before_commit: Callable[[Load], None] | None = None,
) -> ImportRun:
    """Load new and changed log files from `logs_dir` into the store at `store_dir`.

    Folders are processed newest first, in batches of dates. Each batch's rows and ledger entries
    are committed atomically, so a run can be interrupted at any point and safely restarted.
    An invalid file is reported and retried on the next run; it never fails the current run. The
    same applies to a file that is modified or deleted while being read.

    `before_commit` is called for each batch after its rows are written but before they are visible
    to readers. If it raises, the run aborts without committing that batch.

    Raises `NoLogFolders` if there are no date folders, and `RunInProgress` if a run is active.
    """
    options = options or ImportOptions()
    with exclusive_run(spark, store_dir) as totals:
        logs = ImportedLogs.open(spark, store_dir)
        totals.rows_stored = logs.rows_stored
        base, folders = find_date_folders(spark, logs_dir, options.days)
        report_dfs = []
        for batch in _batch_folders_by_date(folders, options.dates_per_commit):
            files = list_log_files(spark, base, batch)
            dates = [folder.date for folder in batch]
            result = load_files(logs.store, files, dates, base, options, totals.run_no)
            if before_commit:
                before_commit(result)
            if result.has_written or not logs.store.version:
                logs.store.commit()
            totals.files_processed += result.files_processed
            totals.files_skipped += result.files_skipped
            totals.rows_imported += result.rows_imported
            totals.rows_stored = logs.rows_stored
            report_dfs.append(result.files)
            _log_batch_result(batch, result)
    return ImportRun(
        totals, folders, reduce(lambda acc, df: acc.union(df), report_dfs), logs
    )


def run_configured_import(spark: SparkSession, config: ImportConfig) -> ImportRun:
    """Run a scheduled import using the settings from a JSON configuration."""
    return import_logs(
        spark, config.logs_directory, config.database_path, config.options
    )


def compact_store(spark: SparkSession, store_dir: str) -> None:
    """Compact the small files left by repeated runs and drop rows from superseded file versions.

    Readers see the same rows before and after. Only tables with replaced rows are fully rewritten.
    If another job commits concurrently, the later commit fails with `CommitConflict`.
    """
    logs = ImportedLogs.open(spark, store_dir)
    if not logs.store.version:
        raise FileNotFoundError(f"no store at {store_dir}")
    for log_type in logs.types_with_replaced_rows:
        df = rebalanced(logs.table(log_type), ROW_DAY_COLUMN)
        logs.store.replace(log_type + LOG_TABLE_SUFFIX, df, partition_by=ROW_DAY_COLUMN)
    logs.store.notes.pop("types_with_replaced_rows", None)
    logs.store.compact_all()
    logs.store.commit()


def _batch_folders_by_date(
    folders: Sequence[DateFolder], dates_per_batch: int
) -> Iterator[list[DateFolder]]:
    """Yield folder batches. Same-date folders share a batch, as their files are sorted together."""
    dates = list(dict.fromkeys(folder.date for folder in folders))
    for offset in range(0, len(dates), dates_per_batch):
        batch_dates = set(dates[offset : offset + dates_per_batch])
        yield [folder for folder in folders if folder.date in batch_dates]


def _log_batch_result(batch: Sequence[DateFolder], result: Load) -> None:
    date_range = f"{batch[-1].name} to {batch[0].name}"
    log.info(
        "%s: %d rows from %d files",
        date_range,
        result.rows_imported,
        result.files_processed,
    )
    if result.files_failed:
        log.warning(
            "%s: %d bad files, see the table %s",
            date_range,
            result.files_failed,
            FILE_REPORTS_TABLE,
        )
