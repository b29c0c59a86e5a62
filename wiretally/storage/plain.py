"""Publish tables as plain Parquet folders at fixed paths, for tools that cannot read a store."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wiretally.session import run_concurrently
from wiretally.storage.folder import HadoopFolder

RETIRED_DIR = "_retired"
_STAGING_DIR = "_drafts"


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], publish_dir: str
) -> dict[str, str]:
    """Replace each table's subfolder with its new data, and return the paths by table name.

    All tables are staged first and then renamed into place. Readers therefore never see a mix of
    two versions, though a folder may briefly be missing. Previous versions are moved under
    `_retired` rather than deleted.
    """
    root = HadoopFolder(spark, publish_dir)
    version_id = uuid.uuid4().hex
    staging_dirs = {
        name: f"{_STAGING_DIR}/{version_id}-{i}" for i, name in enumerate(tables)
    }
    writes = (
        partial(tables[n].write.parquet, f"{root.location}/{staging_dirs[n]}")
        for n in tables
    )
    run_concurrently(spark, writes)
    for name, staging_dir in staging_dirs.items():
        if root.exists(name):
            root.move(name, f"{RETIRED_DIR}/{version_id}/{name}")
        root.move(staging_dir, name)
    return {name: f"{publish_dir.rstrip('/')}/{name}" for name in tables}
