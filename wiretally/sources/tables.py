"""Resolve and read a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wiretally.functions.times import TimeRange, with_valid_timestamp
from wiretally.sources.archive import latest_versions
from wiretally.sources.imported import (
    LOG_TABLE_SUFFIX,
    ROW_DAY_COLUMN,
    ImportedLogs,
    filter_day_partitions,
)
from wiretally.sources.logfiles import read_log
from wiretally.sources.paths import filter_log_files
from wiretally.sources.schemas import SCHEMAS
from wiretally.storage.folder import HadoopFolder


@dataclass(frozen=True)
class Within:
    """A source whose logs are filtered to one period, so any job can run on a time range."""

    source: Source
    period: TimeRange


Source = str | Mapping[str, DataFrame] | Within


def read_table(
    spark: SparkSession, source: Source, name: str, period: TimeRange | None = None
) -> DataFrame:
    """Read the named table with exactly its declared columns, filling missing ones with null.

    `source` is a mapping of table names to DataFrames, or a folder containing `<name>.parquet`.
    A log not stored that way is read from the first of these found in the folder:

    - a store populated by the importer, where a log type never imported reads as empty,
    - the table written by that log's streaming sink,
    - the raw files in `log_archive.parquet`.

    `period` only enables partition pruning for logs partitioned by day. It is not a row filter.
    """
    schema = SCHEMAS[name]
    is_log = name.endswith(LOG_TABLE_SUFFIX)
    if isinstance(source, Within):
        df = read_table(spark, source.source, name, source.period)
        return source.period.select(df) if is_log else df
    if isinstance(source, Mapping):
        return conform_to_schema(source[name], schema)

    folder = HadoopFolder(spark, source)
    log_type = name.removesuffix(LOG_TABLE_SUFFIX)
    if not is_log or folder.exists(f"{name}.parquet"):
        return spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
    if (logs := ImportedLogs.open(spark, source)).exists:
        return conform_to_schema(logs.table(log_type, period=period), schema)
    if folder.exists(f"{log_type}/_spark_metadata"):
        partitioned_schema = StructType([*schema]).add(ROW_DAY_COLUMN, "date")
        df = spark.read.schema(partitioned_schema).parquet(f"{source}/{log_type}")
        return conform_to_schema(filter_day_partitions(df, period), schema)
    if folder.exists("log_archive.parquet"):
        files_df = filter_log_files(read_table(spark, source, "log_archive"), log_type)
        return read_log(latest_versions(files_df), schema)
    raise FileNotFoundError(f"no table {name!r} in {source}")


def read_timestamped_log(
    spark: SparkSession, source: Source, name: str, period: TimeRange | None = None
) -> DataFrame:
    """Read log rows with a valid `ts`, parsed as a timestamp and filtered to `period` if given."""
    df = read_table(spark, source, name, period)
    return with_valid_timestamp(period.select(df) if period else df)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, filling those missing from `df` with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{field.name}`"
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            )
            for field in schema
        )
    )
