"""Row recovery for raw files that the import cannot read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode_outer,
    map_filter,
    map_keys,
    posexplode,
    row_number,
    sort_array,
)

from wiretally.session import checkpoint, run_concurrently
from wiretally.sources import damaged
from wiretally.sources.archive import latest_versions
from wiretally.sources.imported import (
    LOG_TABLE_SUFFIX,
    SOURCE_PATH_COLUMN,
    ImportedLogs,
    stored_name,
)
from wiretally.sources.logfiles import inspect_files, map_files
from wiretally.sources.paths import filter_log_files
from wiretally.sources.tables import Source, read_table
from wiretally.storage import Store, open_output

UNRECOVERED_TABLE = "unrecovered_files"

# JSON can have any number of keys. The most frequent become columns; the rest go in `_other_cells`.
MAX_COLUMNS = 500

_BLOCKS_SCHEMA = (
    "format string, first_row_no bigint, rows array<map<string, string>>, reason string"
)
_DISPLAY_COLUMNS = ("ts", "uid", "id_orig_h", "id_resp_h")


def salvage_unreadable_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Recover rows from truncated or misnamed gzip, text with invalid UTF-8, and JSON Lines.

    Processes log files whose latest version is unreadable or has no header. Complete lines are
    recovered from gzip that is truncated but otherwise intact, and invalid UTF-8 lines are dropped.
    The rest is parsed using the header or, without one, as one JSON object per line.

    Writes a `<log type>_log` table per log type with all columns, and `unrecovered_files` with the
    `reason` a file yielded no rows, overwriting the previous run's tables. Returns each row's file
    path, `row_no` within the file, `format`, and timestamp and connection fields.
    """
    files = latest_versions(filter_log_files(read_table(spark, source, "log_archive")))
    inspected = inspect_files(
        files.filter("content IS NOT NULL"), ["path", "log_type", "content"]
    )
    rejected = inspected.filter("problem IN ('unreadable', 'no_header')")
    blocks = checkpoint(
        map_files(rejected, None, damaged.salvage, ["path", "log_type"], _BLOCKS_SCHEMA)
    )
    rows = blocks.select("*", posexplode("rows").alias("place", "cells")).selectExpr(
        "path", "first_row_no + place AS row_no", "log_type", "format", "cells"
    )

    store = open_output(spark, output_dir, "salvaged")
    if ImportedLogs(store).exists:
        raise ValueError(
            f"{output_dir} holds imported logs, which salvaged ones must not replace"
        )
    for name in store.notes.get("salvaged_tables", []):
        store.forget(name)
    columns = _columns_by_type(rows)
    unrecovered = blocks.filter("reason IS NOT NULL").select(
        "path", "log_type", "reason"
    )
    write_tasks = [
        partial(_write_table, store, rows, *table_spec)
        for table_spec in columns.items()
    ]
    run_concurrently(
        spark, [*write_tasks, partial(store.replace, UNRECOVERED_TABLE, unrecovered)]
    )
    store.notes["salvaged_tables"] = [
        log_type + LOG_TABLE_SUFFIX for log_type in columns
    ]
    store.commit()
    return rows.withColumns(
        {name: col("cells")[name] for name in _DISPLAY_COLUMNS}
    ).drop("cells")


def _columns_by_type(rows: DataFrame) -> dict[str, list[str]]:
    frequency_window = Window.partitionBy("log_type").orderBy(desc("count"), "name")
    return dict(
        rows.select("log_type", explode_outer(map_keys("cells")).alias("name"))
        .groupBy("log_type", "name")
        .count()
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= MAX_COLUMNS)
        .groupBy("log_type")
        .agg(sort_array(collect_list("name")))
        .collect()
    )


def _write_table(
    store: Store, rows: DataFrame, log_type: str, columns: list[str]
) -> None:
    table = rows.filter(col("log_type") == log_type).select(
        col("path").alias(SOURCE_PATH_COLUMN),
        col("row_no").alias("_row_no"),
        *(col("cells")[name].alias(stored_name(name)) for name in columns),
        map_filter("cells", lambda name, _: ~name.isin(columns)).alias("_other_cells"),
    )
    store.replace(log_type + LOG_TABLE_SUFFIX, table)
