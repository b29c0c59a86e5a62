"""Streaming sources for log rows and raw log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from wiretally.session import create_small_df
from wiretally.sources.imported import LOG_TABLE_SUFFIX
from wiretally.sources.logfiles import read_log
from wiretally.sources.paths import filter_log_files
from wiretally.sources.schemas import SCHEMAS
from wiretally.storage.folder import HadoopFolder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark ignores files a week older than the newest, which would skip late-arriving ones.
_UNLIMITED_FILE_AGE = "36500d"

_REJECTED_FILES_TABLE = "rejected_files"
_REJECTED_FILES_SCHEMA = "path string, problem string, error string"


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from files under `input_dir`, using the declared schema of `table_name`.

    Set `max_files_per_batch` to split a backlog across several micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(input_dir, file_format, maxFileAge=_UNLIMITED_FILE_AGE)


def watch_log_folders(
    spark: SparkSession, logs_dir: str, glob_pattern: str = "*.log*"
) -> DataFrame:
    """Stream the relative `path`, `modified_at` and `size_bytes` of each new file in `logs_dir`.

    Only files matching `glob_pattern` are listed, and their contents are not read. Spark reports
    each path once and skips empty files, so files should be moved into place once complete, as
    log rotation does.
    """
    base_path = HadoopFolder(spark, logs_dir).location
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.load(
        base_path,
        "binaryFile",
        pathGlobFilter=glob_pattern,
        maxFileAge=_UNLIMITED_FILE_AGE,
    ).select(
        substr("path", lit(len(base_path) + 2)).alias("path"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size_bytes"),
    )


def stream_log_files(
    spark: SparkSession, logs_dir: str, table_name: str, output_dir: str
) -> DataFrame:
    """Stream the rows of `table_name` directly from valid raw log files in `logs_dir`.

    Invalid files of that log type are reported in the job's `output_dir`; see `rejected_files`.
    """
    log_type = table_name.removesuffix(LOG_TABLE_SUFFIX)
    case_insensitive_glob = "".join(
        f"[{c}{c.upper()}]" if c.isalnum() else "?" for c in log_type
    )
    files = filter_log_files(
        watch_log_folders(spark, logs_dir, f"{case_insensitive_glob}.*"), log_type
    )
    base_path, output_path = (
        HadoopFolder(spark, folder).location for folder in (logs_dir, output_dir)
    )
    return read_log(
        files,
        SCHEMAS[table_name],
        base_path,
        reports_dir=f"{output_path}/{_REJECTED_FILES_TABLE}",
    )


def rejected_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the `path`, `problem` and `error` of each raw file rejected by a streaming job.

    A stream processes each path once. To reprocess a corrected file, deliver it under a new name.
    """
    if not HadoopFolder(spark, output_dir).exists(_REJECTED_FILES_TABLE):
        return create_small_df(spark, [], _REJECTED_FILES_SCHEMA)
    return spark.read.json(
        f"{output_dir}/{_REJECTED_FILES_TABLE}", _REJECTED_FILES_SCHEMA
    )
