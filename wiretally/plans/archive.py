"""Audits of raw log files before they are imported.

The jobs read `log_archive`, which has one row per version of each file under a sensor's base
directory and is populated by `sources.archive.pack_log_folder`. Unless noted otherwise, jobs use
the latest version of each path. A file is valid if it is readable and has a header with no
duplicate column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    get,
    lit,
    md5,
    regexp_replace,
    sign,
    size,
    sort_array,
    split,
    struct,
    unix_micros,
    when,
)

from wiretally.functions.times import MICROS_PER_SECOND, utc_day
from wiretally.operators.joins import lookup_join
from wiretally.operators.ordered import with_previous
from wiretally.session import checkpoint, create_small_df
from wiretally.sources.archive import valid_log_files
from wiretally.sources.logfiles import IS_DATA_LINE, read_lines, read_rows
from wiretally.sources.paths import LOG_FILE, with_path_metadata, filter_log_files
from wiretally.sources.tables import Source, read_table
from wiretally.storage import open_output

_LINE_TOTALS = {
    "blank": "blank_lines",
    "comment": "comment_lines",
    "short": "short_rows",
    "long": "long_rows",
    "exact": "exact_rows",
}


def discover_log_files(spark: SparkSession, source: Source) -> DataFrame:
    """Report which files an import would include or skip, based only on their paths.

    `verdict` is 'log_file', 'not_a_log', 'nested' or 'no_date_folder'. `folder_rank` ranks the date
    folders from newest to oldest, so an import of N days covers ranks 1 to N.
    """
    archive = read_table(spark, source, "log_archive")
    dated_files = with_path_metadata(archive).filter(col("folder_date").isNotNull())
    # Safe to collect: each date has at most four folder name formats.
    folders = sorted(
        dated_files.select("folder_date", "folder").distinct().collect(), reverse=True
    )
    ranked_folders = ((row.folder, rank) for rank, row in enumerate(folders, start=1))
    ranks_df = create_small_df(spark, ranked_folders, "folder string, folder_rank int")
    is_compressed = when(col("verdict") == LOG_FILE, col("path").endswith(".gz"))
    return (
        with_path_metadata(archive.select("path").distinct())
        .join(broadcast(ranks_df), "folder", "left")
        .withColumn("compressed", is_compressed)
        .select(
            "path", "verdict", "folder_date", "folder_rank", "log_type", "compressed"
        )
    )


def file_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the MD5 of each file version and classify it as 'new', 'same' or 'changed'.

    Unreadable versions get a `fallback` fingerprint from their path, modification time and size.
    """
    seconds = (
        unix_micros("modified_at").cast("decimal(19,0)") / MICROS_PER_SECOND
    ).cast("decimal(19,6)")
    trimmed_seconds = regexp_replace(seconds.cast("string"), r"0{1,5}\z", "")
    fallback_key = concat_ws(":", "path", trimmed_seconds, "size_bytes")
    # Checkpoint so that downstream sampling and sorting do not rehash the file contents.
    versions = checkpoint(
        read_table(spark, source, "log_archive").select(
            "path",
            "modified_at",
            md5(coalesce("content", fallback_key.cast("binary"))).alias("fingerprint"),
            col("content").isNull().alias("fallback"),
        )
    )
    change_type = (
        when(col("before").isNull(), "new")
        .when(col("before") == col("fingerprint"), "same")
        .otherwise("changed")
    )
    lagged_df = with_previous(
        versions, "before", "fingerprint", by=["path"], order=["modified_at"]
    )
    return lagged_df.select(*versions.columns, change_type.alias("change"))


def late_file_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Count new and updated log files by how many days after their folder date they arrived.

    An import of the latest N folders misses files that arrive roughly N or more days late. The
    result shows, per log type, how much data a given `days_back` would miss.
    """
    days_late = datediff(utc_day("modified_at"), "folder_date").alias("days_late")
    # The window has one row per file and day, no matter how often the file is rewritten.
    is_new = col("days_late") == F.min("days_late").over(Window.partitionBy("path"))
    return (
        filter_log_files(read_table(spark, source, "log_archive"))
        .groupBy("log_type", "path", days_late)
        .agg(count("*").alias("versions"), F.sum("size_bytes").alias("size_bytes"))
        .withColumn("is_new", is_new)
        .groupBy("log_type", "days_late")
        .agg(
            count_if("is_new").alias("new_files"),
            (F.sum("versions") - count_if("is_new")).alias("later_versions"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def duplicate_log_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find valid files whose uncompressed text duplicates an earlier file at another path.

    The ledger is keyed by path, so an import loads the `surplus_rows` of each duplicate again.
    """
    archive = read_table(spark, source, "log_archive")
    files = checkpoint(
        valid_log_files(archive, ["path", "modified_at"], hash_text=True)
        .filter(col("data_rows") > 0)
        .select("path", "modified_at", "text_hash", "data_rows")
    )
    duplicate_groups = (
        files.groupBy("text_hash")
        .agg(
            F.min(struct("modified_at", "path"))["path"].alias("original_path"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return (
        lookup_join(files, duplicate_groups, "text_hash")
        .filter(col("path") != col("original_path"))
        .select(
            "path",
            "original_path",
            "group_size",
            col("data_rows").alias("surplus_rows"),
        )
    )


def header_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report schema drift by comparing each log type's column layouts with its most common one."""
    layouts = checkpoint(
        valid_log_files(
            read_table(spark, source, "log_archive"), ["log_type", "folder_date"]
        )
        .groupBy("log_type", array_join("columns", ",").alias("layout"))
        .agg(
            count("*").alias("file_count"),
            F.min("folder_date").alias("first_date"),
            F.max("folder_date").alias("last_date"),
            F.min("columns").alias("columns"),
        )
    )
    most_common = F.min(struct(-col("file_count"), "layout", "columns")).alias("usual")
    return lookup_join(
        layouts, layouts.groupBy("log_type").agg(most_common), "log_type"
    ).select(
        *("log_type", "layout", "file_count", "first_date", "last_date"),
        (col("layout") == col("usual.layout")).alias("is_usual"),
        sort_array(array_except("columns", "usual.columns")).alias("added_columns"),
        sort_array(array_except("usual.columns", "columns")).alias("dropped_columns"),
    )


def ragged_line_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count the lines in each valid file that an import drops, pads, truncates or loads as is.

    Lines with too few or too many fields are written unchanged to the `ragged_lines` table.
    """
    files = valid_log_files(
        read_table(spark, source, "log_archive"), ["path", "content"]
    )
    file_keys = ["path", "lines_before_header"]
    is_ragged = col("kind").isin("short", "long")
    ragged_cols = (
        when(is_ragged, col(column)).alias(column) for column in ("line_no", "line")
    )
    # Compute both outputs in one scan: ragged lines keep their own rows, the rest are aggregated.
    line_counts = checkpoint(
        read_lines(files.withColumn("width", size("columns")), [*file_keys, "width"])
        .withColumn("kind", _classify_line())
        .groupBy(*file_keys, "kind", *ragged_cols)
        .count()
    )

    store = open_output(spark, output_dir, "line-audit")
    ragged_lines = line_counts.filter(is_ragged).select(
        "path", "line_no", "kind", "line"
    )
    store.replace("ragged_lines", ragged_lines)
    store.commit()

    agg_exprs = (
        F.sum(when(col("kind") == kind, col("count")).otherwise(0)).alias(output_col)
        for kind, output_col in _LINE_TOTALS.items()
    )
    return line_counts.groupBy(*file_keys).agg(*agg_exprs)


def parse_quoted_cells(
    spark: SparkSession,
    source: Source,
    log_type: str = "http",
    columns: Sequence[str] = ("uid", "uri", "user_agent", "status_code"),
) -> DataFrame:
    """Parse one log type as an import with `quoted_cells` would, numbering the rows per file.

    This mode uses CSV-style quoting: a field that starts with a double quote extends to the closing
    quote and may contain tabs and newlines.
    """
    files = valid_log_files(
        read_table(spark, source, "log_archive"), ["path", "content"], log_type
    )
    parsed_df = read_rows(
        files, {column: column for column in columns}, quoted_cells=True
    )
    return parsed_df.withColumnsRenamed({"_source_path": "path", "_row_no": "row_no"})


def _classify_line() -> Column:
    line = col("line")
    width_cmp = sign(size(split(line, "\t")) - col("width")).cast("int")
    return (
        when(expr(IS_DATA_LINE), get(lit(["short", "exact", "long"]), width_cmp + 1))
        .when(line == "", "blank")
        .when(line.isNotNull(), "comment")
    )
