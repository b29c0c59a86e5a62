"""User-defined dashboard panels, written as SQL over the all-string log tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from wiretally.defaults import FROM_MS, TO_MS
from wiretally.functions.times import TimeRange
from wiretally.sources.imported import LOG_TABLE_SUFFIX, ImportedLogs, stored_name
from wiretally.sources.schemas import SCHEMAS, build_string_schema
from wiretally.sources.tables import Within, conform_to_schema, read_table

LEDGER_VIEW = "_processed_files"

RECEIVED_BYTES_PER_PORT = """
SELECT bigint(floor(ts / 3600) * 3600) AS time, id_resp_p AS metric,
    sum(bigint(resp_bytes)) AS "value"
FROM conn
WHERE ts >= $__from / 1000 AND ts < $__to / 1000 AND resp_bytes RLIKE r'\\A[0-9]{1,15}\\z'
    AND ts RLIKE r'\\A[0-9]{1,10}(\\.[0-9]{1,6})?\\z'
GROUP BY time, metric
"""

_SQL_TOKEN_PATTERN = re.compile(
    r"""--.*|'[^']*'|"(?P<name>[^"]*)"|\$__(?P<macro>from|to)\b"""
)


def custom_panel(
    spark: SparkSession,
    source: str | Within,
    query: str = RECEIVED_BYTES_PER_PORT,
    from_ms: int = FROM_MS,
    to_ms: int = TO_MS,
) -> DataFrame:
    """Run a custom panel query. The default returns bytes received per hour and responder port.

    Logs are exposed as views named by type, such as `conn` and `dns`, and a store's ledger as
    `_processed_files`. The `$__from` and `$__to` macros expand to the range bounds in milliseconds,
    truncated to whole seconds. They do not filter the views, which cover the full tables. To avoid
    scanning other days, wrap the source in `Within`.

    The query may use loosely typed SQL: strings are implicitly cast to numbers where needed (null
    if the cast fails), and double quotes delimit identifiers. It runs in an isolated session so
    that these settings and views do not leak into the caller's. Columns that are neither grouped
    nor aggregated must be wrapped in `any_value`, and summing only `-` values returns null, not 0.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", False)
    period = TimeRange.from_millis(from_ms, to_ms)
    words = set(re.findall(r"\w+", query.lower()))
    for name, df in _load_referenced_tables(session, source, words).items():
        df.createTempView(f"`{name}`")
    bounds = {"from_ms": period.start * 1000, "to_ms": period.end * 1000}
    return session.sql(_SQL_TOKEN_PATTERN.sub(_to_spark_sql, query), args=bounds)


def _load_referenced_tables(
    spark: SparkSession,
    source: str | Within,
    words: set[str],
    days: TimeRange | None = None,
) -> dict[str, DataFrame]:
    """Load the tables whose names appear in `words`.

    A store exposes every log type with all its columns. Any other directory exposes only the logs
    with a declared schema.
    """
    if isinstance(source, Within):
        tables = _load_referenced_tables(spark, source.source, words, source.period)
        return tables | {
            name: source.period.select(df)
            for name, df in tables.items()
            if "ts" in df.columns
        }

    logs = ImportedLogs.open(spark, source)
    if not logs.exists:
        declared = (word for word in words if word + LOG_TABLE_SUFFIX in SCHEMAS)
        return {
            name: read_table(spark, source, name + LOG_TABLE_SUFFIX, days)
            for name in declared
        }

    tables = {LEDGER_VIEW: logs.ledger()} if LEDGER_VIEW in words else {}
    for log_type in words.intersection(logs.columns):
        columns = [stored_name(column) for column in logs.columns[log_type]]
        tables[log_type] = conform_to_schema(
            logs.table(log_type, period=days), build_string_schema(columns)
        )
    return tables


def _to_spark_sql(found: re.Match[str]) -> str:
    if found["macro"]:
        return f":{found['macro']}_ms"
    return f"`{found['name']}`" if found["name"] else found[0]
