"""Network graph analysis, with hosts as nodes and completed connections as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wiretally.functions.events import is_completed
from wiretally.functions.values import is_set
from wiretally.operators.graphs import connected_components, page_rank
from wiretally.operators.joins import lookup_join
from wiretally.sources.tables import Source, read_table


def local_host_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group local hosts into connected components to show the effective network segmentation.

    Each group's `group_id` is its smallest address.
    """
    is_internal = (col("local_orig") == "T") & (col("local_resp") == "T")
    hosts = connected_components(
        _build_host_edges(read_table(spark, source, "conn_log").filter(is_internal))
    )
    components = hosts.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(hosts, components, "component").select(
        col("node").alias("host"), "group_id", "group_size"
    )


def host_importance_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each host's PageRank to measure how much others depend on it, directly or not."""
    edges = _build_host_edges(read_table(spark, source, "conn_log")).distinct()
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "host")


def _build_host_edges(connections: DataFrame) -> DataFrame:
    return (
        connections.filter(is_completed() & is_set("id_orig_h", "id_resp_h"))
        .filter(col("id_orig_h") != col("id_resp_h"))
        .selectExpr("id_orig_h AS source", "id_resp_h AS target")
    )
