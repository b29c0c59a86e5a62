"""Load a batch of log files into a store, writing their rows, ledger entries and file reports.

Files are read twice. The first pass only hashes and validates them, so truncated or unrecognised
files are detected before any of their rows are written. The second pass loads the accepted files
directly into their tables. Only the file list and the text of files too large for one task are
shuffled. A file that changes between passes is reported, and the second pass is retried without it.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    count_if,
    expr,
    from_json,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    substring_index,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from wiretally.functions.times import as_time, utc_day
from wiretally.ingest.options import ImportOptions
from wiretally.session import checkpoint, checkpoint_with_metrics, run_concurrently
from wiretally.sources import reader
from wiretally.sources.imported import (
    COMMIT_COLUMN,
    FILE_DAY_COLUMN,
    FILE_REPORTS_TABLE,
    LEDGER_TABLE,
    LOG_TABLE_SUFFIX,
    ROW_DAY_COLUMN,
    ImportedLogs,
    stored_name,
)
from wiretally.sources.logfiles import inspect_files, map_files, read_rows
from wiretally.sources.paths import FOLDER_DATE_EXPR
from wiretally.storage import Store, rebalanced

IMPORTED = "imported"
UNCHANGED = "unchanged"
CHANGED_WHILE_READ = "changed_while_read"

# Minimum and maximum on-disk bytes per task. The cost estimate adds a fixed overhead for opening
# a file and applies a minimum cost per row, regardless of the compression ratio.
MIN_TASK_BYTES = 4 << 20
MAX_TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 16 << 10
_ROW_COST_BYTES = 32

_METADATA_BY_DATE_KEY = "bookkeeping_by_date"

# Matches files with a new modification time but unchanged content.
_TOUCHED_CONDITION = "unchanged AND modified_at <> entry.modified_at"


@dataclass(frozen=True)
class Load:
    """The result of a load: per-file `status` and `rows_imported`, plus overall totals."""

    files: DataFrame
    has_written: bool
    files_failed: int
    files_processed: int
    files_skipped: int
    rows_imported: int


@dataclass(frozen=True)
class _TypeTotals:
    """File counts by outcome and sizes of the accepted files, for one log type."""

    log_type: str
    files: int
    attempted: int
    touched: int
    accepted: int
    processed: int
    rows: int
    reloaded: int
    earlier_rows: int
    cost: int
    largest: int


@dataclass(frozen=True)
class _Shares:
    """Target on-disk bytes per core and per task for a load."""

    per_core: int
    per_task: int

    @classmethod
    def of(cls, spark: SparkSession, total_cost: int) -> _Shares:
        """Compute budgets that allow at least two tasks per core, to mitigate skew."""
        per_core = max(
            2 * MIN_TASK_BYTES, total_cost // spark.sparkContext.defaultParallelism
        )
        return cls(per_core, min(MAX_TASK_BYTES, per_core // 2))

    def tasks(self, cost: int) -> int:
        return max(1, math.ceil(cost / self.per_task))


def load_files(
    store: Store,
    files: DataFrame,
    dates: Sequence[date],
    base: str | None,
    options: ImportOptions,
    run_no: int,
) -> Load:
    """Write new and changed `files` to `store`. The caller is responsible for committing.

    `files` has one row per path, as returned by `sources.paths.filter_log_files`. Paths are
    relative to `base`; if `base` is None, each row must include the file's `content`. `dates` are
    the files' folder dates, and only those ledger partitions are read or written.
    """
    logs = ImportedLogs(store)
    _partition_legacy_metadata(logs)
    inspected = _inspect_changed_files(
        _join_ledger_entries(files, logs.ledger(dates)), base, options
    )
    while True:
        try:
            return _write_inspected_files(logs, inspected, base, options, run_no)
        except PythonException as error:
            if reader.FileChanged.__name__ not in str(error):
                raise
            inspected, changed_count = _flag_changed_files(inspected, base)
            if not changed_count:
                raise
            store.discard()


def _partition_legacy_metadata(logs: ImportedLogs) -> None:
    """Migrate the unpartitioned ledger and file reports of older releases to date partitions."""
    if FILE_REPORTS_TABLE in logs.store and not logs.store.notes.get(
        _METADATA_BY_DATE_KEY
    ):
        ledger = logs.ledger().withColumn("folder", substring_index("filepath", "/", 1))
        dated_ledger_df = ledger.withColumn(
            FILE_DAY_COLUMN, expr(FOLDER_DATE_EXPR)
        ).drop("folder")
        for name, df in (
            (LEDGER_TABLE, dated_ledger_df),
            (FILE_REPORTS_TABLE, logs.file_reports()),
        ):
            logs.store.replace(name, rebalanced(df, FILE_DAY_COLUMN), FILE_DAY_COLUMN)
        logs.store.notes[_METADATA_BY_DATE_KEY] = True
        logs.store.commit()


def _flag_changed_files(
    inspected: DataFrame, base: str | None
) -> tuple[DataFrame, int]:
    """Set `problem` on files changed since inspection. Return all files and the number changed."""
    is_pending = F.col("problem").isNull() & ~F.col("unchanged")
    parallelism = inspected.sparkSession.sparkContext.defaultParallelism
    pending_df = inspected.filter(is_pending).repartition(parallelism)
    rechecked_df = map_files(
        pending_df, base, reader.recheck, inspected.columns, "has_changed boolean"
    )
    flagged_df = rechecked_df.withColumn(
        "problem", when(F.col("has_changed"), CHANGED_WHILE_READ)
    )
    files, metrics = checkpoint_with_metrics(
        flagged_df.unionByName(inspected.filter(~is_pending), allowMissingColumns=True),
        changed=count_if("has_changed"),
    )
    return files.drop("has_changed"), metrics["changed"]


def _write_inspected_files(
    logs: ImportedLogs,
    inspected: DataFrame,
    base: str | None,
    options: ImportOptions,
    run_no: int,
) -> Load:
    store = logs.store
    columns = _resolve_table_columns(inspected, logs.columns, options.add_new_columns)
    status_df = _judge(inspected, columns).withColumn("run_no", lit(run_no))
    type_totals = _aggregate_totals_by_type(status_df)
    should_update_mtimes = options.trust_size_and_time and any(
        totals.touched for totals in type_totals
    )
    result = Load(
        files=_build_file_reports(status_df),
        has_written=should_update_mtimes
        or any(totals.attempted for totals in type_totals),
        files_failed=sum(totals.attempted - totals.accepted for totals in type_totals),
        files_processed=sum(totals.processed for totals in type_totals),
        files_skipped=sum(totals.files - totals.processed for totals in type_totals),
        rows_imported=sum(totals.rows for totals in type_totals),
    )

    accepted = status_df.filter(F.col("status") == IMPORTED)
    budgets = _Shares.of(store.spark, sum(totals.cost for totals in type_totals))
    append = partial(_append_rows, store, accepted, base, options, budgets)
    writes = [
        partial(append, t, columns[t.log_type]) for t in type_totals if t.accepted
    ]
    if should_update_mtimes or any(totals.accepted for totals in type_totals):
        entries = _build_ledger_entries(
            accepted, store.version + 1, options.replace_changed_files
        )
        if should_update_mtimes:
            entries = entries.unionByName(_refresh_touched_entries(status_df))
        any_path_known = should_update_mtimes or any(
            totals.reloaded for totals in type_totals
        )
        writes.append(partial(_record, logs, entries, any_path_known))
    if any(totals.attempted for totals in type_totals):
        reports_df = rebalanced(
            result.files.filter(F.col("status") != UNCHANGED), FILE_DAY_COLUMN
        )
        writes.append(
            partial(store.append, FILE_REPORTS_TABLE, reports_df, FILE_DAY_COLUMN)
        )
    run_concurrently(store.spark, writes)

    replaced_totals = [
        t for t in type_totals if t.earlier_rows and options.replace_changed_files
    ]
    store.notes.update(
        {_METADATA_BY_DATE_KEY: True},
        columns=columns,
        types_with_replaced_rows=sorted(
            {totals.log_type for totals in replaced_totals}.union(
                logs.types_with_replaced_rows
            )
        ),
        rows_stored=logs.rows_stored
        + result.rows_imported
        - sum(t.earlier_rows for t in replaced_totals),
    )
    return result


def _join_ledger_entries(files: DataFrame, ledger: DataFrame) -> DataFrame:
    entries = ledger.selectExpr("filepath AS path", "struct(*) AS entry")
    return files.join(entries, "path", "left")


def _inspect_changed_files(
    files: DataFrame, base: str | None, options: ImportOptions
) -> DataFrame:
    """Inspect the files that may differ from their ledger entry, and mark the rest `unchanged`."""
    same_size = F.col("size_bytes") == F.col("entry.size_bytes")
    same_mtime = F.col("modified_at") == F.col("entry.modified_at")
    is_unchanged = coalesce(
        same_size & same_mtime & lit(options.trust_size_and_time), lit(False)
    )
    cost = when(is_unchanged, 0).otherwise(zeroifnull("size_bytes") + _OPEN_COST_BYTES)
    listing_df, metrics = checkpoint_with_metrics(
        files.withColumns({"unchanged": is_unchanged, "cost": cost}), cost=F.sum("cost")
    )
    total_cost = metrics["cost"] or 0
    pending_df = (
        listing_df.filter(~F.col("unchanged"))
        .withColumn("expected_hash", when(same_size, F.col("entry.file_hash")))
        .repartition(
            _Shares.of(files.sparkSession, total_cost).tasks(total_cost), "path"
        )
    )
    inspected = inspect_files(
        pending_df, listing_df.columns, base, options.quoted_cells
    ).withColumn(
        "unchanged",
        coalesce(F.col("file_hash") == F.col("entry.file_hash"), lit(False)),
    )
    # Rebalance and checkpoint: inspection leaves many tiny partitions that every later step reads.
    all_files_df = inspected.unionByName(
        listing_df.filter("unchanged"), allowMissingColumns=True
    )
    return checkpoint(rebalanced(all_files_df))


def _resolve_table_columns(
    inspected: DataFrame, existing_columns: dict[str, list[str]], add_new_columns: bool
) -> dict[str, list[str]]:
    """Return each table's columns after this load, ordering files by newest folder, then path."""
    first_occurrences = (
        inspected.filter(F.col("problem").isNull() & ~F.col("unchanged"))
        .select(
            "log_type",
            "folder_date",
            "path",
            posexplode("columns").alias("place", "name"),
        )
        .groupBy("log_type", "name")
        .agg(
            F.min(struct(-unix_date("folder_date"), "path", "place")).alias("first_use")
        )
        .collect()
    )
    occurrences_by_type = defaultdict(list)
    for row in sorted(first_occurrences, key=lambda row: row.first_use):
        occurrences_by_type[row.log_type].append(row)

    columns = dict(existing_columns)
    for log_type, occurrences in occurrences_by_type.items():
        known_columns = columns.get(log_type, [])
        if add_new_columns:
            columns[log_type] = known_columns + [
                col.name for col in occurrences if col.name not in known_columns
            ]
        elif not known_columns:
            first_file = occurrences[0].first_use.path
            columns[log_type] = [
                col.name for col in occurrences if col.first_use.path == first_file
            ]
    return columns


def _judge(inspected: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """Compute each file's `status`, `rows_imported` and estimated load `cost`."""
    columns_by_type = from_json(lit(json.dumps(columns)), "map<string, array<string>>")
    unknown_columns = array_except(
        "columns", try_element_at(columns_by_type, F.col("log_type"))
    )
    status = (
        when(F.col("unchanged"), UNCHANGED)
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .when((F.col("data_rows") > 0) & (size(unknown_columns) > 0), "unknown_columns")
        .otherwise(IMPORTED)
    )
    rows_imported = when(F.col("status") == IMPORTED, F.col("data_rows")).otherwise(0)
    return (
        inspected.withColumn("status", status)
        .withColumn("rows_imported", rows_imported)
        .withColumn("cost", greatest("cost", F.col("rows_imported") * _ROW_COST_BYTES))
    )


def _aggregate_totals_by_type(status_df: DataFrame) -> list[_TypeTotals]:
    """Return totals per log type, sorted by descending cost."""
    accepted_filter = f"FILTER (WHERE status = '{IMPORTED}')"
    agg_exprs = (
        "count(*) AS files",
        "count_if(NOT unchanged) AS attempted",
        f"count_if({_TOUCHED_CONDITION}) AS touched",
        f"count(*) {accepted_filter} AS accepted",
        "count_if(rows_imported > 0) AS processed",
        "sum(rows_imported) AS rows",
        f"count(entry) {accepted_filter} AS reloaded",
        f"zeroifnull(sum(entry.rows_stored) {accepted_filter}) AS earlier_rows",
        f"zeroifnull(sum(cost) {accepted_filter}) AS cost",
        f"zeroifnull(max(cost) {accepted_filter}) AS largest",
    )
    rows = status_df.groupBy("log_type").agg(*map(expr, agg_exprs)).collect()
    return sorted(
        (_TypeTotals(**row.asDict()) for row in rows),
        key=lambda t: t.cost,
        reverse=True,
    )


def _append_rows(
    store: Store,
    accepted: DataFrame,
    base: str | None,
    options: ImportOptions,
    shares: _Shares,
    totals: _TypeTotals,
    columns: list[str],
) -> None:
    """Append the rows from one log type's accepted files to its table.

    Files are range-partitioned by path, so each task reads files that are close in time and writes
    to few day partitions. A file that exceeds the per-core budget would cause a straggler, so its
    text is distributed across all tasks.
    """
    num_tasks = shares.tasks(totals.cost)
    is_oversized = F.col("cost") > shares.per_core
    column_mapping = {column: stored_name(column) for column in columns}

    def read_matching_files(condition: Column, num_partitions: int | None) -> DataFrame:
        files = accepted.filter((F.col("log_type") == totals.log_type) & condition)
        sorted_df = files.repartitionByRange(num_tasks, "path").sortWithinPartitions(
            "path"
        )
        return read_rows(
            sorted_df, column_mapping, base, options.quoted_cells, num_partitions
        )

    df = read_matching_files(~is_oversized, num_partitions=None)
    if totals.largest > shares.per_core:
        df = df.union(read_matching_files(is_oversized, num_partitions=num_tasks))
    day = utc_day(as_time("ts")) if "ts" in columns else lit(None).cast("date")
    output_df = df.drop("_row_no").withColumns(
        {COMMIT_COLUMN: lit(store.version + 1), ROW_DAY_COLUMN: day}
    )

    observation = Observation()
    observed_df = output_df.observe(observation, expr("count(*) AS rows"))
    store.append(
        totals.log_type + LOG_TABLE_SUFFIX, observed_df, partition_by=ROW_DAY_COLUMN
    )
    if observation.get["rows"] != totals.rows:
        raise RuntimeError(
            f"wrote {observation.get['rows']} {totals.log_type} rows of {totals.rows}"
        )


def _build_ledger_entries(
    accepted: DataFrame, commit_version: int, replace_rows: bool
) -> DataFrame:
    replace_condition = f"{replace_rows} AND entry.rows_stored > 0"
    return accepted.selectExpr(
        "path AS filepath",
        "log_type",
        "file_hash",
        "rows_imported",
        "run_no",
        "current_timestamp() AS processed_at",
        "size_bytes",
        "modified_at",
        "zeroifnull(entry.loads) + 1 AS loads",
        f"rows_imported + if({replace_condition}, 0, zeroifnull(entry.rows_stored)) AS rows_stored",
        f"if({replace_condition}, {commit_version}, entry.replaced_before) AS replaced_before",
        FILE_DAY_COLUMN,
    )


def _refresh_touched_entries(status_df: DataFrame) -> DataFrame:
    """Update `modified_at` in touched files' ledger entries so later runs do not rehash them."""
    entry = F.col("entry").withField("modified_at", F.col("modified_at"))
    return (
        status_df.filter(_TOUCHED_CONDITION)
        .select(entry.alias("entry"))
        .select("entry.*")
    )


def _record(logs: ImportedLogs, entries: DataFrame, any_path_known: bool) -> None:
    """Upsert ledger entries by path. Most runs add only new paths and append without a rewrite."""

    def merge_entries(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(
            updates_df.select("filepath"), "filepath", "left_anti"
        ).unionByName(updates_df)

    if any_path_known:
        logs.store.upsert(LEDGER_TABLE, entries, FILE_DAY_COLUMN, merge_entries)
    else:
        logs.store.append(
            LEDGER_TABLE, rebalanced(entries, FILE_DAY_COLUMN), FILE_DAY_COLUMN
        )


def _build_file_reports(status_df: DataFrame) -> DataFrame:
    file_hash = when(F.col("status") == IMPORTED, F.col("file_hash")).alias("file_hash")
    file_columns = ["path", "folder", "folder_date", "log_type"]
    return status_df.select(
        *file_columns, "status", file_hash, "rows_imported", "error", "run_no"
    )
