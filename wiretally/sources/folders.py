"""Discover a sensor's date folders and list their log files."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession

from wiretally.session import create_small_df
from wiretally.sources import reader
from wiretally.sources.logfiles import map_files
from wiretally.sources.paths import FOLDER_DATE_EXPR, filter_log_files

_DATE_FOLDER_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_LISTING_SCHEMA = "path string, modified_at timestamp, size_bytes bigint"


class NoLogFolders(FileNotFoundError):
    """Raised when the log directory does not exist or contains no date folders."""


@dataclass(frozen=True, order=True)
class DateFolder:
    date: date
    name: str


def find_date_folders(
    spark: SparkSession, logs_dir: str, days: int | None = None
) -> tuple[str, list[DateFolder]]:
    """Return the base directory and the date folders to import, newest first.

    `days` limits the result to the latest N folders, regardless of gaps between dates; None or 0
    returns all. If `logs_dir` is itself a date folder, only it is returned and `days` is ignored.
    """
    logs_path = to_absolute_path(logs_dir)
    parent, _, name = logs_path.rpartition("/")
    opener = reader.FileOpener(logs_path)
    if _DATE_FOLDER_PATTERN.fullmatch(name):
        base = parent
        folder_names = [name] if opener.is_folder() else []
        days = None
    else:
        base = logs_path
        folder_names = _list_subfolders(opener)

    folder_rows = (
        _create_folders_df(spark, folder_names)
        .selectExpr(FOLDER_DATE_EXPR, "folder")
        .collect()
    )
    folders = sorted(
        (DateFolder(*row) for row in folder_rows if row[0] is not None), reverse=True
    )
    if not folders:
        raise NoLogFolders(f"no dated folder at {logs_dir}")
    return base, folders[: days or None]


def list_log_files(
    spark: SparkSession, base: str, folders: Sequence[DateFolder]
) -> DataFrame:
    """List the log files in `folders` non-recursively, using parallel tasks."""
    folders_df = _create_folders_df(spark, [folder.name for folder in folders])
    return filter_log_files(
        map_files(folders_df, base, reader.list_folder, [], _LISTING_SCHEMA)
    )


def list_all_files(spark: SparkSession, base: str) -> DataFrame:
    """Recursively list all files under `base`. Each top-level folder is listed by a single task."""
    folders_df = _create_folders_df(
        spark, ["", *_list_subfolders(reader.FileOpener(base))]
    )
    return map_files(folders_df, base, reader.list_tree, [], _LISTING_SCHEMA)


def to_absolute_path(logs_dir: str) -> str:
    """Return an absolute path or URI so that every task resolves the same location."""
    return (logs_dir if ":/" in logs_dir else os.path.abspath(logs_dir)).rstrip("/")


def _list_subfolders(opener: reader.FileOpener) -> list[str]:
    entries = opener.entries() if opener.is_folder() else []
    return [entry.base_name for entry in entries if entry.type == FileType.Directory]


def _create_folders_df(spark: SparkSession, folder_names: Sequence[str]) -> DataFrame:
    return create_small_df(spark, [(name,) for name in folder_names], "folder string")
