"""Publish an import store as Parquet for dashboard tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from wiretally.plans import dashboard
from wiretally.plans.custom import LEDGER_VIEW
from wiretally.session import checkpoint
from wiretally.sources.imported import (
    LOG_TABLE_SUFFIX,
    SOURCE_PATH_COLUMN,
    ImportedLogs,
    stored_name,
)
from wiretally.sources.schemas import SCHEMAS, build_string_schema
from wiretally.sources.tables import conform_to_schema
from wiretally.storage.plain import publish_tables


def publish_store(
    spark: SparkSession, store_dir: str, publish_dir: str, from_ms: int, to_ms: int
) -> DataFrame:
    """Publish the store's latest commit as plain Parquet: `logs/<type>`, `ledger`, `panels/<name>`.

    The nine panels cover the given time range. Each folder is a full snapshot, so this copies
    every log table; use `dashboard_refresh` to publish only the panels. Returns the `kind`, `name`,
    `row_count`, `total` and `folder` of each table, computed from the published files. `total` is
    the sum of a panel's measure, or of `rows_imported` for the ledger.
    """
    logs = ImportedLogs.open(spark, store_dir)
    tables = {"ledger": ("ledger", LEDGER_VIEW, "rows_imported", logs.ledger())}
    for log_type, columns in logs.columns.items():
        df = conform_to_schema(
            logs.table(log_type),
            build_string_schema([*map(stored_name, columns), SOURCE_PATH_COLUMN]),
        )
        tables[f"logs/{stored_name(log_type)}"] = ("log", log_type, None, df)

    source_names = {
        log_type: log_type + LOG_TABLE_SUFFIX for log_type in ("conn", "dns")
    }
    source = {
        name: conform_to_schema(logs.table(kind), SCHEMAS[name])
        for kind, name in source_names.items()
    }
    for panel, measure in dashboard.PANEL_MEASURES.items():
        df = getattr(dashboard, panel)(spark, source, from_ms, to_ms)
        tables[f"panels/{panel}"] = ("panel", panel, measure, df)

    folders = publish_tables(
        spark, {key: df for key, (*_, df) in tables.items()}, publish_dir
    )
    stats_dfs = (
        _summarise_published_table(folders[key], *table)
        for key, table in tables.items()
    )
    # Materialise the stats now, because the next publish overwrites these files.
    return checkpoint(reduce(lambda acc, stats_df: acc.union(stats_df), stats_dfs))


def _summarise_published_table(
    folder: str, kind: str, name: str, measure: str | None, df: DataFrame
) -> DataFrame:
    total = zeroifnull(F.sum(measure)) if measure else lit(None)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder)
        .select(lit(kind), lit(name), count("*"), total.cast("bigint"), lit(folder))
        .toDF("kind", "name", "row_count", "total", "folder")
    )
