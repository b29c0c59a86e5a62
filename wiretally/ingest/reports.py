"""Reports on an import run and on the reader-visible state of a store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from wiretally.ingest.importer import ImportRun
from wiretally.ingest.loader import IMPORTED
from wiretally.session import create_small_df
from wiretally.sources.imported import SOURCE_PATH_COLUMN, ImportedLogs, stored_name

# SQL predicates for the four completeness categories, keyed by output column name.
_COMPLETENESS_CONDITIONS = {
    "null_rows": "IS NULL",
    "empty_rows": "= ''",
    "unset_rows": "= '-'",
    "value_rows": "NOT IN ('', '-')",
}


def get_file_outcomes(run: ImportRun) -> DataFrame:
    """Return the import outcome of each log file in a run.

    `status` is 'imported', 'unchanged', or the reason the file was not loaded: 'unreadable',
    'no_header', 'clashing_columns', 'unknown_columns' or 'changed_while_read'. Only imported files
    have a `file_hash`.
    """
    return run.files.select("path", "log_type", "status", "file_hash", "rows_imported")


def get_folder_totals(run: ImportRun) -> DataFrame:
    """Count processed files, skipped files and imported rows per folder, plus a 'total' row.

    A file counts as processed if it added at least one row, and as skipped otherwise.
    """
    folder_names = [(folder.name,) for folder in run.folders]
    folders_df = create_small_df(run.files.sparkSession, folder_names, "folder string")
    return (
        run.files.select("folder", "rows_imported")
        .unionByName(folders_df, allowMissingColumns=True)
        .rollup("folder")
        .agg(
            count_if(col("rows_imported") > 0).alias("files_processed"),
            count_if(col("rows_imported") == 0).alias("files_skipped"),
            zeroifnull(F.sum("rows_imported")).alias("rows_imported"),
        )
        .fillna({"folder": "total"})
    )


def get_failing_files(logs: ImportedLogs) -> DataFrame:
    """Return the files whose latest import attempt failed, with the reason and run number."""
    latest_attempt = F.max(struct("run_no", "status", "error")).alias("last")
    latest_attempts_df = logs.file_reports().groupBy("path").agg(latest_attempt)
    return latest_attempts_df.select("path", "last.*").filter(col("status") != IMPORTED)


def summarise_tables(logs: ImportedLogs) -> DataFrame:
    """Return the columns, file count and row count of each log type's table."""
    schema = "log_type string, table_columns array<string>"
    tables_df = create_small_df(logs.store.spark, list(logs.columns.items()), schema)
    return (
        _union_ledger_and_rows(logs)
        .groupBy("log_type")
        .agg(
            count("filepath").alias("files_loaded"),
            count(SOURCE_PATH_COLUMN).alias("table_rows"),
        )
        .join(tables_df, "log_type")
        .select("log_type", "table_columns", "files_loaded", "table_rows")
    )


def reconcile_row_counts(logs: ImportedLogs) -> DataFrame:
    """Compare the ledger's row count with the reader-visible row count for each log type.

    The counts differ only if rows have expired or the store's folders were modified externally.
    `distinct_times` counts distinct `ts` strings and indicates how much duplication a table has.
    """
    return (
        _union_ledger_and_rows(logs, "ts")
        .groupBy("log_type")
        .agg(
            count("filepath").alias("ledger_files"),
            F.sum("rows_stored").alias("ledger_rows"),
            count(SOURCE_PATH_COLUMN).alias("table_rows"),
            count_distinct("ts").alias("distinct_times"),
        )
    )


def get_ledger_with_row_counts(logs: ImportedLogs) -> DataFrame:
    """Return the ledger with each path's `rows_stored` recomputed from its table."""
    row_counts_df = (
        logs.all_rows().groupBy(col(SOURCE_PATH_COLUMN).alias("filepath")).count()
    )
    return (
        logs.ledger()
        .join(row_counts_df, "filepath", "left")
        .withColumn("rows_stored", zeroifnull("count"))
        .drop("count")
    )


def profile_column_completeness(logs: ImportedLogs) -> DataFrame:
    """Count the null, empty, unset and populated values in each column of each table."""

    def profile_table(log_type: str) -> DataFrame:
        columns = logs.columns[log_type]
        counts_sql = ", ".join(map(_build_completeness_expr, columns))
        return (
            logs.table(log_type)
            .selectExpr(f"array({counts_sql}) AS fills")
            .select(posexplode("fills").alias("place", "fill"))
            .select(lit(log_type), get(lit(columns), "place"), "fill.*")
        )

    schema = "log_type string, column_name string, " + ", ".join(
        f"{name} bigint" for name in _COMPLETENESS_CONDITIONS
    )
    empty_df = create_small_df(logs.store.spark, [], schema)
    return reduce(
        lambda acc, df: acc.union(df), map(profile_table, logs.columns), empty_df
    )


def _build_completeness_expr(column: str) -> str:
    counts = (
        f"count_if(`{stored_name(column)}` {condition}) AS {name}"
        for name, condition in _COMPLETENESS_CONDITIONS.items()
    )
    return f"struct({', '.join(counts)})"


def _union_ledger_and_rows(logs: ImportedLogs, *columns: str) -> DataFrame:
    """Union ledger entries (non-null `filepath`) with table rows (non-null source path)."""
    ledger_df = logs.ledger().select("log_type", "filepath", "rows_stored")
    return ledger_df.unionByName(logs.all_rows(*columns), allowMissingColumns=True)
