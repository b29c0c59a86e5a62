"""Read and write the archive table, which stores raw files as one row per file version."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    expr,
    pmod,
    xxhash64,
    zeroifnull,
)

from wiretally.operators.joins import Lookup, lookup_join
from wiretally.session import checkpoint_with_metrics
from wiretally.sources import reader
from wiretally.sources.folders import to_absolute_path, list_all_files
from wiretally.sources.logfiles import inspect_files, map_files
from wiretally.sources.paths import filter_log_files
from wiretally.sources.schemas import SCHEMAS
from wiretally.storage.folder import HadoopFolder

_PACKED_BYTES_PER_TASK = 64 << 20
_FILTER_WORDS = 1 << 21


def pack_log_folder(spark: SparkSession, logs_dir: str, tables_dir: str) -> int:
    """Add the files below `logs_dir` to `<tables_dir>/log_archive.parquet`; returns how many.

    A file that is there with the same modification time is not opened again, so calling this on a
    schedule builds up the history of every file. A row can hold at most 2 GB.
    """
    base = to_absolute_path(logs_dir)
    archive_path = f"{tables_dir}/log_archive.parquet"
    if not reader.FileOpener(base).is_folder():
        raise FileNotFoundError(f"no folder {logs_dir}")
    files_df = list_all_files(spark, base)
    if HadoopFolder(spark, archive_path).exists():
        archive_df = spark.read.schema(SCHEMAS["log_archive"]).parquet(archive_path)
        files_df = files_df.join(archive_df, ["path", "modified_at"], "left_anti")
    files_df, metrics = checkpoint_with_metrics(
        files_df, files=count("*"), size=F.sum("size_bytes")
    )
    if metrics["files"]:
        num_partitions = math.ceil((metrics["size"] + 1) / _PACKED_BYTES_PER_TASK)
        sorted_df = files_df.repartitionByRange(
            num_partitions, "path"
        ).sortWithinPartitions("path")
        versions_df = map_files(
            sorted_df, base, reader.read_content, files_df.columns, "content binary"
        )
        versions_df.write.parquet(archive_path, mode="append")
    return metrics["files"]


def latest_versions(archive_df: DataFrame) -> DataFrame:
    return _select_version(archive_df, "max")


def earliest_versions(archive_df: DataFrame) -> DataFrame:
    return _select_version(archive_df, "min")


def _select_version(archive_df: DataFrame, agg_name: str) -> DataFrame:
    """Select each file's version by `modified_at`, avoiding a shuffle of single-version files."""
    version_lookup = Lookup.measure(
        archive_df.groupBy("path")
        .agg(
            call_function(agg_name, "modified_at").alias("_chosen"),
            count("*").alias("_versions"),
        )
        .filter(col("_versions") > 1)
        .drop("_versions")
    )

    def filter_selected_versions(versions_df: DataFrame) -> DataFrame:
        return (
            lookup_join(versions_df, version_lookup, "path", "left")
            .filter(col("_chosen").isNull() | (col("_chosen") == col("modified_at")))
            .select(archive_df.columns)
        )

    if version_lookup.is_small:
        return filter_selected_versions(archive_df)
    # The lookup is too large to broadcast, so broadcast a fixed-size Bloom filter of its paths.
    word_index = pmod(xxhash64("path"), _FILTER_WORDS).alias("_word")
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, pmod(hash(path, {salt}), 64))" for salt in range(3))
    )
    bloom_filter_df = version_lookup.rows.groupBy(word_index).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed_df = archive_df.select("*", word_index).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    maybe_multi_version = zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    single_version_df = probed_df.filter(~maybe_multi_version).select(
        archive_df.columns
    )
    return single_version_df.union(
        filter_selected_versions(probed_df.filter(maybe_multi_version))
    )


def valid_log_files(
    archive_df: DataFrame,
    keep_columns: Sequence[str],
    log_type: str | None = None,
    hash_text: bool = False,
) -> DataFrame:
    """Inspect the latest version of each log file and return those that can be loaded."""
    files_df = latest_versions(filter_log_files(archive_df, log_type))
    if is_underpartitioned(archive_df):
        files_df = files_df.hint("rebalance")
    return inspect_files(files_df, keep_columns, hash_text=hash_text).filter(
        "problem IS NULL"
    )


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the scan has too few non-empty partitions for the available cores.

    Spark cannot split a Parquet row group, and some tools write a whole table as one row group.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < parallelism:
        return False
    return df.selectExpr("spark_partition_id()").distinct().count() < parallelism / 2
