"""Compute dashboard table panels for long time ranges from daily summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wiretally.defaults import FROM_MS, TO_MS
from wiretally.functions.times import TimeRange
from wiretally.incremental.summaries import DAILY_NAMES, DAILY_PAIRS, Summary
from wiretally.incremental.updates import update_summary
from wiretally.plans import dashboard
from wiretally.session import scratch_folder
from wiretally.sources.tables import Source, read_table
from wiretally.storage import Store, last_applied

# Maps each panel to its source summary and the function that builds it from the aggregates.
_PANELS: dict[str, tuple[Summary, Callable[[DataFrame], DataFrame]]] = {
    "top_host_pairs": (DAILY_PAIRS, dashboard.busiest_pairs),
    "top_originators": (DAILY_PAIRS, dashboard.busiest_originators),
    "raw_connections": (
        DAILY_PAIRS,
        lambda df: dashboard.pairs_by_time(df.select("*", "first.*")),
    ),
    "top_dns_queries": (DAILY_NAMES, dashboard.top_name_counts),
    "unique_dns_queries": (DAILY_NAMES, dashboard.most_requested_first),
}


def panel_from_summaries(
    spark: SparkSession,
    source: Source,
    panel: str = "top_host_pairs",
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
    summaries_dir: str | None = None,
) -> DataFrame:
    """Return the same rows as the named table panel, using daily summaries for full days.

    Only the partial days at either end of the range are read from the logs, whatever its length.
    A summary in `summaries_dir` that the caller maintains with numbered batches is used as is.
    Otherwise it is refreshed first, incrementally if the source is an import store.
    """
    if panel not in _PANELS:
        raise ValueError(f"panel must be one of {', '.join(_PANELS)}")
    summary, build_panel = _PANELS[panel]
    summaries_dir = summaries_dir or scratch_folder(spark, "summaries")
    store = Store(spark, f"{summaries_dir}/{summary.table}")
    if not last_applied(store):
        store = update_summary(spark, source, summaries_dir, summary)

    head, full_days, tail = TimeRange.from_millis(from_ms, to_ms).split_at_midnights()
    summary_df = summary.stored_in(store, full_days)
    for partial_day in (head, tail):
        logs_df = partial_day.select(
            read_table(spark, source, summary.log, partial_day)
        )
        summary_df = summary_df.unionByName(summary.summarise(logs_df))
    return build_panel(summary.combined(summary_df.drop("day")))
