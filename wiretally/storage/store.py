"""A group of Parquet tables that are committed together atomically.

Spark writes every change to a new folder, and a numbered commit lists the active folders:

    <store>/tables/ledger/_write=w3f2a.../part-00000.parquet
    <store>/tables/conn_log/_write=w9c41.../_day=2025-03-01/part-00000.parquet
    <store>/commits/00000007/commit.json

Nothing is overwritten or deleted. A failed job leaves folders that no commit references, so its
rerun starts from the last committed state, and readers never see a partially written table.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from wiretally.session import (
    checkpoint_with_metrics,
    run_concurrently,
    scratch_folder,
    create_small_df,
)
from wiretally.storage.folder import HadoopFolder

_COMMIT_DIR_TEMPLATE = "commits/{:08d}"
_COMMIT_FILE = "commit.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


class CommitConflict(RuntimeError):
    """Raised when another writer committed to the store after this one opened it."""


class Store:
    """A snapshot of the latest commit at open time, plus the writes made through this instance.

    `notes` is a small JSON object committed with the tables, which jobs use to track progress.
    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._root = HadoopFolder(spark, location)
        self.version = self._root.last_number(_COMMIT_DIR_TEMPLATE)
        commit = self._commit(self.version)
        self._tables: dict[str, dict[str, Any]] = commit["tables"]
        self.notes: dict[str, Any] = commit["notes"]

    @property
    def location(self) -> str:
        return self._root.location

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self, name: str, schema: StructType | str | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the table, optionally only the rows written after commit `after_version`.

        If `schema` is given, a table that does not exist yet reads as empty.
        """
        if name in self:
            prior_folders = (
                self._commit(after_version)["tables"].get(name, {}).get("folders", [])
            )
            prior_writes = {folder.partition("/")[0] for folder in prior_folders}
            folders = [
                f
                for f in self._folders(name)
                if f.partition("/")[0] not in prior_writes
            ]
            return self._read_folders(name, folders)
        if schema is None:
            raise KeyError(f"no table {name!r} in {self.location}")
        return create_small_df(self.spark, [], schema)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows. The table adopts their schema, and new columns are null in existing rows."""
        self._write(name, rows, partition_by, kept=self._folders(name))

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        self._write(name, rows, partition_by, kept=[])

    def forget(self, name: str) -> None:
        """Drop the table from the next commit without deleting its folders."""
        self._tables.pop(name, None)

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        partition_by: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by `updates_df` with `merge(existing rows, updates_df)`.

        Other partitions are neither read nor written. `partition_by` must be a non-null date or
        numeric column.
        """
        retained = self._partition_folders(name)
        if retained:
            updates_df, metrics = checkpoint_with_metrics(
                updates_df, touched=collect_set(partition_by)
            )
            suffixes = tuple(f"/{partition_by}={value}" for value in metrics["touched"])
            affected = [folder for folder in retained if folder.endswith(suffixes)]
            retained = [folder for folder in retained if not folder.endswith(suffixes)]
            if affected:
                updates_df = merge(self._read_folders(name, affected), updates_df)
        self._write(name, rebalanced(updates_df, partition_by), partition_by, retained)

    def replace_partitions(
        self, name: str, values: Iterable[object], rows: DataFrame
    ) -> None:
        """Replace the partitions listed in `values` with `rows`, dropping any with no new rows."""
        partition_by = self._tables[name]["partition_by"]
        suffixes = tuple(
            f"/{partition_by}={_NULL_PARTITION if v is None else v}" for v in values
        )
        retained = [
            folder
            for folder in self._partition_folders(name)
            if not folder.endswith(suffixes)
        ]
        self._write(name, rebalanced(rows, partition_by), partition_by, retained)

    def compact(self, name: str) -> None:
        """Compact partitions that span multiple writes into fewer files."""
        partition_by = self._tables[name]["partition_by"]
        folders = self._partition_folders(name) if partition_by else self._folders(name)
        write_counts = Counter(folder.partition("/")[2] for folder in folders)
        retained = [
            folder for folder in folders if write_counts[folder.partition("/")[2]] == 1
        ]
        if fragmented := sorted(set(folders).difference(retained)):
            df = rebalanced(self._read_folders(name, fragmented), partition_by)
            self._write(name, df, partition_by, retained)

    def compact_all(self) -> None:
        run_concurrently(
            self.spark, (partial(self.compact, name) for name in self.table_names)
        )

    def commit(self) -> None:
        """Atomically make all writes since the last commit visible to readers."""
        payload = json.dumps(
            {"tables": self._tables, "notes": self.notes}, sort_keys=True
        )
        if not self._root.claim(
            _COMMIT_DIR_TEMPLATE.format(self.version + 1), _COMMIT_FILE, payload
        ):
            raise CommitConflict(
                f"another job has committed to {self.location} meanwhile"
            )
        self.version += 1

    def discard(self) -> None:
        """Roll back uncommitted writes without deleting their folders."""
        self._tables = self._commit(self.version)["tables"]

    def unused_folders(self) -> list[str]:
        """List folders of replaced or uncommitted data, safe to delete once no job uses them."""
        used = {
            f"{_get_table_folder(name)}/{f}"
            for name in self._tables
            for f in self._folders(name)
        }
        unused = []
        for table in self._root.subfolders("tables"):
            for write_dir in self._root.subfolders(f"tables/{table}"):
                folder = f"tables/{table}/{write_dir}"
                if folder not in used:
                    partitions = {
                        f"{folder}/{p}" for p in self._root.subfolders(folder)
                    }
                    unused.extend(
                        sorted(partitions - used) if partitions & used else [folder]
                    )
        return [f"{self.location}/{folder}" for folder in unused]

    def _commit(self, version: int) -> dict[str, Any]:
        if not version:
            return {"tables": {}, "notes": {}}
        return json.loads(
            self._root.read(f"{_COMMIT_DIR_TEMPLATE.format(version)}/{_COMMIT_FILE}")
        )

    def _folders(self, name: str) -> list[str]:
        """Return the active folders: whole writes and individual partitions retained by upserts."""
        return self._tables[name]["folders"] if name in self else []

    def _partition_folders(self, name: str) -> list[str]:
        partitions = [folder for folder in self._folders(name) if "/" in folder]
        for write_dir in (
            folder for folder in self._folders(name) if "/" not in folder
        ):
            subfolders = self._root.subfolders(f"{_get_table_folder(name)}/{write_dir}")
            partitions.extend(f"{write_dir}/{partition}" for partition in subfolders)
        return partitions

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not folders:
            return create_small_df(self.spark, [], schema)
        base_path = f"{self.location}/{_get_table_folder(name)}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{column}`" for column in schema.names))

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None, kept: list[str]
    ) -> None:
        write_dir = f"_write=w{uuid.uuid4().hex}"
        location = f"{self.location}/{_get_table_folder(name)}/{write_dir}"
        rows.write.parquet(location, partitionBy=partition_by)
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
            "folders": [*kept, write_dir],
        }


def open_output(spark: SparkSession, output_dir: str | None, job_name: str) -> Store:
    """Open the store at `output_dir`, defaulting to a new one in the shared scratch folder."""
    store = Store(spark, output_dir or scratch_folder(spark, job_name))
    log.info("writing the tables of %s to %s", job_name, store.location)
    return store


def rebalanced(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Add a rebalance hint to avoid small files while splitting partitions too big for one task."""
    return (
        rows.hint("rebalance", partition_by) if partition_by else rows.hint("rebalance")
    )


def _get_table_folder(name: str) -> str:
    return f"tables/{quote(name, safe='')}"
