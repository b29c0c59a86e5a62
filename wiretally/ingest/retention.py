"""Time-based row retention for an import store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from wiretally.functions.times import DAY, as_time
from wiretally.session import run_concurrently, create_small_df
from wiretally.sources.imported import (
    LOG_TABLE_SUFFIX,
    ROW_DAY_COLUMN,
    SOURCE_PATH_COLUMN,
    ImportedLogs,
)
from wiretally.sources.paths import FOLDER_DATE_EXPR


def expire_rows(
    spark: SparkSession, store_dir: str, keep_seconds: int, now: int
) -> DataFrame:
    """Delete rows older than the cutoff, `now - keep_seconds` in epoch seconds, from all log tables.

    Rows without a valid timestamp fall back to the start of their folder's date. Only the cutoff
    day's partition and the rows without a timestamp are rewritten. Afterwards, no table file
    contains expired rows, and `Store.unused_folders` lists the old folders that can be deleted to
    reclaim space. The ledger and table schemas are preserved, so later imports still skip
    unchanged files.

    Returns `rows_expired`, the remaining `rows_stored` and their `oldest_time`, and `ledger_files`
    for each `log_type`. The operation is idempotent.
    """
    if keep_seconds < 0:
        raise ValueError("keep_seconds must not be negative")
    logs = ImportedLogs.open(spark, store_dir)
    cutoff = now - keep_seconds
    if not logs.exists:
        raise FileNotFoundError(f"nothing was ever imported to {store_dir}")
    expired_counts: dict[str, int] = {}
    run_concurrently(
        spark,
        (
            partial(_expire_table_rows, logs, log_type, cutoff, expired_counts)
            for log_type in logs.columns
        ),
    )
    if expired_counts:
        logs.store.notes["rows_stored"] = logs.rows_stored - sum(
            expired_counts.values()
        )
        logs.store.commit()

    count_rows = [
        (log_type, expired_counts.get(log_type, 0)) for log_type in logs.columns
    ]
    return (
        create_small_df(spark, count_rows, "log_type string, expired bigint")
        .unionByName(
            _with_retention_time(logs.all_rows("ts")), allowMissingColumns=True
        )
        .unionByName(
            logs.ledger().select("log_type", "filepath"), allowMissingColumns=True
        )
        .groupBy("log_type")
        .agg(
            F.sum("expired").alias("rows_expired"),
            count(SOURCE_PATH_COLUMN).alias("rows_stored"),
            F.min("_time").alias("oldest_time"),
            count("filepath").alias("ledger_files"),
        )
    )


def _expire_table_rows(
    logs: ImportedLogs, log_type: str, limit: int, expired: dict[str, int]
) -> None:
    """Delete any expired rows from one table and record the reader-visible count in `expired`."""
    table_name = log_type + LOG_TABLE_SUFFIX
    day = col(ROW_DAY_COLUMN)
    if table_name not in logs.store:
        return
    may_expire = day.isNull() | (unix_date(day) <= limit // DAY)
    is_expired = unix_seconds("_time") < limit
    candidates_df = _with_retention_time(logs.store.read(table_name).filter(may_expire))
    expired_by_day = dict(
        candidates_df.groupBy(day).agg(count_if(is_expired)).collect()
    )
    if not any(expired_by_day.values()):
        return
    expired[log_type] = sum(expired_by_day.values())
    if log_type in logs.types_with_replaced_rows:
        expired[log_type] = (
            _with_retention_time(logs.table(log_type))
            .filter(may_expire & is_expired)
            .count()
        )
    may_be_retained = day.isNull() | (unix_date(day) == limit // DAY)
    logs.store.replace_partitions(
        table_name,
        expired_by_day,
        candidates_df.filter(may_be_retained & ~is_expired).drop("_time"),
    )


def _with_retention_time(df: DataFrame) -> DataFrame:
    folder_date = expr(
        FOLDER_DATE_EXPR.replace(
            "folder", f"substring_index({SOURCE_PATH_COLUMN}, '/', 1)"
        )
    )
    start_of_day = timestamp_seconds(unix_date(folder_date).cast("bigint") * DAY)
    event_time_cols = [as_time("ts")] if "ts" in df.columns else []
    return df.withColumn("_time", coalesce(*event_time_cols, start_of_day))
