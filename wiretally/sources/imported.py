"""Read the importer's output: a string-typed table per log type, the ledger and file reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date, zeroifnull

from wiretally.functions.times import TimeRange
from wiretally.operators.joins import lookup_join
from wiretally.storage import Store

LOG_TABLE_SUFFIX = "_log"
LEDGER_TABLE = "ledger"
FILE_REPORTS_TABLE = "file_reports"

# Each row records its source file and commit for lineage. Tables are partitioned by the
# row's UTC event date, which is null if its timestamp is invalid.
SOURCE_PATH_COLUMN = "_source_path"
COMMIT_COLUMN = "_commit"
ROW_DAY_COLUMN = "_day"

# The ledger and the file reports are partitioned by the date of each file's folder.
FILE_DAY_COLUMN = "folder_date"

# One row per path, describing its latest load. `loads` is the load count, `rows_stored` is the
# expected number of visible rows, and rows committed before `replaced_before` are hidden.
LEDGER_SCHEMA = (
    "filepath string, log_type string, file_hash string, rows_imported bigint, run_no int, "
    "processed_at timestamp, size_bytes bigint, modified_at timestamp, loads bigint, "
    "rows_stored bigint, replaced_before int, folder_date date"
)

# One row per attempt to load a file, successful or not.
FILE_REPORT_SCHEMA = (
    "path string, folder string, folder_date date, log_type string, status string, "
    "file_hash string, rows_imported bigint, error string, run_no int"
)


def stored_name(column: str) -> str:
    """Return the storage name for a header column. Ordinary names are unchanged.

    Other names are percent-encoded to prevent collisions with the importer's metadata columns, or
    between names that differ only in the case of a non-ASCII letter, which Spark treats as equal.
    """
    encoded = quote(column, safe="")
    return f"%5F{encoded[1:]}" if encoded.startswith("_") else encoded or "%"


def filter_day_partitions(df: DataFrame, period: TimeRange | None) -> DataFrame:
    """Prune a stored log to the day partitions that overlap `period`."""
    return df.filter(unix_date(ROW_DAY_COLUMN).between(*period.days)) if period else df


class ImportedLogs:
    """A snapshot of a store's logs, as of the commit at which the store was opened."""

    def __init__(self, store: Store) -> None:
        self.store = store

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> ImportedLogs:
        return cls(Store(spark, store_dir))

    @property
    def exists(self) -> bool:
        """Whether any import has been committed to this store."""
        return "columns" in self.store.notes

    @property
    def columns(self) -> dict[str, list[str]]:
        """Column names by log type, in the order first seen in file headers."""
        return self.store.notes.get("columns", {})

    @property
    def rows_stored(self) -> int:
        return self.store.notes.get("rows_stored", 0)

    @property
    def types_with_replaced_rows(self) -> list[str]:
        return self.store.notes.get("types_with_replaced_rows", [])

    def ledger(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return ledger entries, optionally filtered by folder date."""
        return _filter_by_dates(self.store.read(LEDGER_TABLE, LEDGER_SCHEMA), dates)

    def file_reports(self, dates: Sequence[date] | None = None) -> DataFrame:
        return _filter_by_dates(
            self.store.read(FILE_REPORTS_TABLE, FILE_REPORT_SCHEMA), dates
        )

    def table(
        self, log_type: str, after: int = 0, period: TimeRange | None = None
    ) -> DataFrame:
        """Return a log type's rows, optionally only those with a commit number above `after`.

        If the log has `ts`, `period` is applied at the scan, before replaced rows are filtered out.
        """
        df = self._stored(log_type, after)
        if period and "ts" in df.columns:
            df = period.select(filter_day_partitions(df, period))
        return self._without_replaced(df, [log_type])

    def has_replaced_rows(self, log_type: str, after: int) -> bool:
        """Return whether a modified file's rows were replaced in a commit later than `after`."""
        is_replaced = (col("log_type") == log_type) & (col("replaced_before") > after)
        return not self.ledger().filter(is_replaced).isEmpty()

    def all_rows(self, *columns: str) -> DataFrame:
        """Union all log tables, with `log_type`, `_source_path` and `columns` (null if missing)."""

        def project(log_type: str) -> DataFrame:
            table_columns = self.columns.get(log_type, [])
            column_exprs = (
                c if c in table_columns else f"CAST(NULL AS STRING) AS {c}"
                for c in columns
            )
            df = self._stored(log_type).selectExpr(
                SOURCE_PATH_COLUMN, COMMIT_COLUMN, *column_exprs
            )
            return df.withColumn("log_type", lit(log_type))

        union_df = reduce(
            lambda acc, df: acc.union(df), map(project, self.columns or [""])
        )
        return self._without_replaced(union_df, self.columns)

    def _stored(self, log_type: str, after: int = 0) -> DataFrame:
        metadata_schema = (
            f"{SOURCE_PATH_COLUMN} string, {COMMIT_COLUMN} int, {ROW_DAY_COLUMN} date"
        )
        df = self.store.read(log_type + LOG_TABLE_SUFFIX, metadata_schema, after)
        # Also filter rows by commit, since compaction moves old rows into new directories.
        return df.filter(col(COMMIT_COLUMN) > after) if after else df

    def _without_replaced(self, df: DataFrame, log_types: Iterable[str]) -> DataFrame:
        """Filter out replaced rows. Skips the join if there are none or compaction removed them."""
        affected_types = sorted(
            set(log_types).intersection(self.types_with_replaced_rows)
        )
        if not affected_types:
            return df
        replaced_files_df = (
            self.ledger()
            .filter(
                col("log_type").isin(affected_types)
                & col("replaced_before").isNotNull()
            )
            .select(
                col("filepath").alias(SOURCE_PATH_COLUMN),
                col("replaced_before").alias("_from"),
            )
        )
        return (
            lookup_join(df, replaced_files_df, SOURCE_PATH_COLUMN, "left")
            .filter(col(COMMIT_COLUMN) >= zeroifnull("_from"))
            .drop("_from")
        )


def _filter_by_dates(files_df: DataFrame, dates: Sequence[date] | None) -> DataFrame:
    return (
        files_df
        if dates is None
        else files_df.filter(col(FILE_DAY_COLUMN).isin(list(map(str, dates))))
    )
