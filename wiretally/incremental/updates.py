"""Keep summaries in sync with the import store by reading only newly imported rows.

Each summary has its own store under `summaries_dir`, which records the last import commit it
processed. Updates are therefore idempotent and can be skipped for some import runs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wiretally.incremental.hosts import KNOWN_HOSTS, register_new_hosts
from wiretally.incremental.summaries import SUMMARIES, Summary
from wiretally.session import run_concurrently
from wiretally.sources.imported import LOG_TABLE_SUFFIX, ImportedLogs
from wiretally.sources.schemas import SCHEMAS
from wiretally.sources.tables import Source, conform_to_schema, read_table
from wiretally.storage import Store, last_applied

_LAST_PROCESSED_COMMIT_KEY = "reached_commit"


def update_all(spark: SparkSession, store_dir: str, summaries_dir: str) -> DataFrame:
    """Update all summaries and the known hosts from an import store, and return the new hosts."""
    logs = ImportedLogs.open(spark, store_dir)
    if not logs.exists:
        raise FileNotFoundError(f"nothing was ever imported to {store_dir}")
    update = partial(update_summary, spark, store_dir, summaries_dir)
    run_concurrently(spark, (partial(update, summary) for summary in SUMMARIES))

    hosts_dir = f"{summaries_dir}/{KNOWN_HOSTS}"
    new_conn_df = logs.table("conn", after=last_applied(Store(spark, hosts_dir)))
    return register_new_hosts(
        conform_to_schema(new_conn_df, SCHEMAS["conn_log"]),
        hosts_dir,
        logs.store.version,
    )


def update_summary(
    spark: SparkSession, source: Source, summaries_dir: str, summary: Summary
) -> Store:
    """Merge the rows imported since the last update, and return the summary's store.

    Aggregates cannot be retracted, so the summary is fully rebuilt if a changed file has replaced
    rows since the last update, or if it was last built from a different source. Sources other than
    import stores have no change tracking and always trigger a full rebuild.
    """
    store = Store(spark, f"{summaries_dir}/{summary.table}")
    logs = ImportedLogs.open(spark, source) if isinstance(source, str) else None
    if logs and logs.exists:
        last_commit = store.notes.get(_LAST_PROCESSED_COMMIT_KEY, {}).get(
            logs.store.location, 0
        )
        if last_commit == logs.store.version:
            return store
        _refresh_summary(summary, store, logs, last_commit)
        store.notes[_LAST_PROCESSED_COMMIT_KEY] = {
            logs.store.location: logs.store.version
        }
    else:
        summary.rebuild(read_table(spark, source, summary.log), store)
        store.notes[_LAST_PROCESSED_COMMIT_KEY] = {}
    store.commit()
    return store


def _refresh_summary(
    summary: Summary, store: Store, logs: ImportedLogs, last_commit: int
) -> None:
    log_type = summary.log.removesuffix(LOG_TABLE_SUFFIX)
    schema = SCHEMAS[summary.log]
    if 0 < last_commit < logs.store.version and not logs.has_replaced_rows(
        log_type, after=last_commit
    ):
        summary.upsert(
            conform_to_schema(logs.table(log_type, after=last_commit), schema), store
        )
    else:
        summary.rebuild(conform_to_schema(logs.table(log_type), schema), store)
