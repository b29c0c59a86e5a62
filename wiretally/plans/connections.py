"""Typed, deduplicated and enriched versions of the all-string connection table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    sort_array,
)

from wiretally.functions.text import ascii_lower
from wiretally.functions.times import as_time, is_valid_timestamp, utc_day
from wiretally.functions.values import null_if_missing, is_set, items
from wiretally.operators.groups import first_per_group
from wiretally.session import run_concurrently
from wiretally.sources.tables import Source, read_table
from wiretally.sources.typed import parse_typed_columns
from wiretally.storage import open_output

# Protocol log table -> (output row count column, source hostname column if any).
_PROTOCOL_LOGS = {
    "dns_log": ("dns_rows", "query"),
    "http_log": ("http_rows", "host"),
    "ssl_log": ("ssl_rows", "server_name"),
    "ssh_log": ("ssh_rows", None),
    "files_log": ("file_rows", None),
}


def typed_conn_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the connections with typed columns, partitioned by UTC day.

    Rows without a valid timestamp are written unparsed to `conn_quarantine`, and the rest to
    `conn`. Returns the main columns of both tables in one typed schema, with a `quarantined` flag.
    """
    connections = read_table(spark, source, "conn_log")
    has_valid_ts = coalesce(is_valid_timestamp("ts"), lit(False))
    store = open_output(spark, output_dir, "typed-connections")
    writes = (
        partial(
            store.replace,
            "conn",
            typed_connections(connections.filter(has_valid_ts)),
            "day",
        ),
        partial(store.replace, "conn_quarantine", connections.filter(~has_valid_ts)),
    )
    run_concurrently(spark, writes)
    store.commit()

    combined_df = store.read("conn").unionByName(
        typed_connections(store.read("conn_quarantine"))
    )
    return combined_df.select(
        col("ts").isNull().alias("quarantined"),
        *(
            "ts",
            "day",
            "uid",
            "id_orig_h",
            "id_orig_p",
            "id_resp_h",
            "id_resp_p",
            "proto",
        ),
        *("services", "duration", "orig_bytes", "resp_bytes", "local_orig"),
    )


def typed_connections(connections: DataFrame) -> DataFrame:
    """Cast all columns to their target types and add `day`. Unparseable values become null."""
    array_cols = {column: items(column) for column in ("service", "tunnel_parents")}
    typed_df = connections.withColumns(parse_typed_columns(connections) | array_cols)
    return typed_df.withColumnRenamed("service", "services").withColumn(
        "day", utc_day("ts")
    )


def dedupe_connections(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate connections by uid, dropping duplicate and truncated rows from repeated imports.

    Keeps the row with the fewest null or empty fields, breaking ties by ascending column values.
    These rows are written to `conn` with a `copies` count; rows without a uid are written to
    `conn_quarantine`. Returns the main columns of `conn`.
    """
    connections = read_table(spark, source, "conn_log")
    blanks_sql = " + ".join(
        f"int(coalesce({column}, '') = '')" for column in connections.columns
    )
    valid_df = connections.filter(is_set("uid")).withColumn("blanks", expr(blanks_sql))
    sort_cols = [
        "blanks",
        *(column for column in connections.columns if column != "uid"),
    ]
    deduped_df = first_per_group(
        valid_df, ["uid"], sort_cols, count("*").alias("copies")
    )
    store = open_output(spark, output_dir, "unique-connections")
    writes = (
        partial(
            store.replace, "conn", deduped_df.select(*connections.columns, "copies")
        ),
        partial(store.replace, "conn_quarantine", connections.filter(~is_set("uid"))),
    )
    run_concurrently(spark, writes)
    store.commit()
    return store.read("conn").select(
        *("uid", "ts", "id_orig_h", "id_resp_h", "id_resp_p", "service"),
        *("orig_bytes", "resp_bytes", "conn_state", "copies"),
    )


def connection_protocol_details(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each connection with its hostnames and its distinct row count per protocol log.

    The six logs are unioned and aggregated once to avoid join fan-out.
    """

    def read_protocol_log(table: str) -> DataFrame:
        name_column = _PROTOCOL_LOGS[table][1]
        name = (
            ascii_lower(null_if_missing(name_column))
            if name_column
            else lit(None).cast("string")
        )
        df = read_table(spark, source, table).filter(is_set("uid")).distinct()
        return df.select("uid", lit(table).alias("log"), name.alias("name"))

    connections = (
        read_table(spark, source, "conn_log")
        .filter(is_set("uid"))
        .select("uid", lit("conn_log").alias("log"), as_time("ts").alias("ts"))
    )
    protocols = reduce(
        lambda acc, df: acc.union(df), map(read_protocol_log, _PROTOCOL_LOGS)
    )
    return (
        connections.unionByName(protocols, allowMissingColumns=True)
        .groupBy("uid")
        .agg(
            bool_or(col("log") == "conn_log").alias("is_connection"),
            F.min("ts").alias("started_at"),
            *(
                count_if(col("log") == log).alias(alias)
                for log, (alias, _) in _PROTOCOL_LOGS.items()
            ),
            sort_array(collect_set("name")).alias("names"),
        )
        .filter("is_connection")
        .drop("is_connection")
    )
