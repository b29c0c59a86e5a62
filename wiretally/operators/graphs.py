"""Graph algorithms implemented as iterative joins. Edges have `source` and `target` columns."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wiretally.operators.joins import Lookup, RepeatedJoin, json_size, lookup_join
from wiretally.session import checkpoint, checkpoint_with_metrics, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every edge endpoint, ignoring self-loops.

    Each component is labelled with one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): every node merges into the neighbour with the lowest hash, shrinking the graph
    by a constant factor. The number of iterations is logarithmic in the node count regardless of
    graph diameter, and each iteration processes less data than the previous one.
    """
    scratch_dir = scratch_folder(edges.sparkSession, "components")
    mappings: list[Lookup] = []
    for step in count():
        edges, edge_count = _write_undirected_edges(edges, f"{scratch_dir}/step-{step}")
        if mappings and not edge_count:
            break
        mapping = Lookup.measure(_min_neighbours(edges, seed=step))
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = lookup_join(edges, mapping.renamed(node=endpoint), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.renamed(node="component", component="final")
        relabelled = lookup_join(mapping.rows, final_labels, "component", "left")
        labels = Lookup.measure(
            relabelled.select("node", coalesce("final", "component").alias("component"))
        )
    return labels.rows


def _write_undirected_edges(edges: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write deduplicated undirected edges to Parquet and return them with their count.

    Unlike a checkpoint, files give Spark accurate size statistics.
    """
    observation = Observation()
    undirected = (
        edges.filter(col("source") != col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )
    undirected.observe(observation, F.count("*").alias("links")).write.parquet(path)
    stored_edges = edges.sparkSession.read.schema(undirected.schema).parquet(path)
    return stored_edges, observation.get["links"]


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node")
            )
            for endpoint in ("source", "target")
        )
    )
    return (
        edges.select(
            explode(array("source", "target")).alias("node"),
            min_endpoint.alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank from uniform initial scores and return `node`, `score` and `in_links`.

    `edges` must not contain duplicates. The score of dangling nodes is redistributed to all nodes.
    Each score is `base + damping * inflow`, where `base` is shared by all nodes and chosen so that
    the scores sum to 1. Each iteration therefore needs one join and one sum by target.

    Most edges in a network end at servers with no outgoing edges. Their inflow is not propagated,
    so those edges are used only in the final iteration.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    edges = checkpoint(edges)
    is_source = col("out_links") > 0
    nodes, metrics = checkpoint_with_metrics(
        _compute_degrees(edges), nodes=F.count("*"), sources=count_if(is_source)
    )
    node_count = max(metrics["nodes"], 1)
    sources = Lookup.measure(nodes.filter(is_source))
    weighted = checkpoint(_weighted_edges(edges, sources, damping))
    non_dangling_edges = lookup_join(
        weighted, sources.renamed(node="target"), "target", "left_semi"
    )

    base = 1 / node_count
    inflow = Lookup(nodes.selectExpr("node AS source", "0D AS inflow").limit(0), size=0)
    with RepeatedJoin(non_dangling_edges, "source") as edge_join:
        for iteration in range(1, iterations + 1):
            outflow = base * metrics["sources"] + damping * (
                inflow.totals.get("inflow") or 0.0
            )
            if iteration < iterations:
                inflow_df = _compute_inflows(
                    edge_join.join(inflow, "left"), base, "source"
                )
                inflow = Lookup.measure(inflow_df, inflow=F.sum("inflow"))
            else:
                inflow_df = _compute_inflows(
                    lookup_join(weighted, inflow, "source", "left"), base, "node"
                )
            base = (1 - damping * outflow) / node_count

    score = base + damping * zeroifnull("inflow")
    return nodes.join(inflow_df, "node", "left").select(
        "node", score.alias("score"), "in_links"
    )


def _compute_inflows(edges: DataFrame, base: float, node_col: str) -> DataFrame:
    """Sum rank contributions per target over weighted edges joined to their source's `inflow`."""
    contribution = base * col("weight") + col("relayed") * zeroifnull("inflow")
    return edges.groupBy(col("target").alias(node_col)).agg(
        F.sum(contribution).alias("inflow")
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.select(posexplode(array("source", "target")).alias("end", "node"))
        .groupBy("node")
        .agg(
            count_if(col("end") == 0).alias("out_links"), F.sum("end").alias("in_links")
        )
    )


def _weighted_edges(edges: DataFrame, sources: Lookup, damping: float) -> DataFrame:
    """Compute each edge's share of its source's base score (`weight`) and inflow (`relayed`).

    Most edges in a network start at clients, which have no inflow. Before iterating, these edges
    are pre-aggregated into one row per target, with the target as the join key.
    """
    has_inflow = col("in_links") > 0
    weight = 1 / col("out_links")
    join_key = when(has_inflow, col("source")).otherwise(col("target"))
    return (
        lookup_join(edges, sources.renamed(node="source"), "source")
        .groupBy(join_key.alias("source"), "target")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(when(has_inflow, damping * weight).otherwise(0.0)).alias("relayed"),
        )
    )


def earliest_arrivals(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable `node` with its earliest arrival time `at` and an `is_start` flag.

    `start_nodes` has one `at` per `node`. An edge is traversed at its timestamp `ts`, provided its
    source was reached strictly earlier. Each iteration expands only the frontier of nodes whose
    arrival time just improved, and the search ends when the frontier is empty.
    """
    initial = start_nodes.selectExpr(
        "node", "at", "true AS is_start", "true AS improved"
    )
    earliest = least(F.min("at"), F.min("arrival"))
    aggregates = (
        earliest.alias("at"),
        bool_or("is_start").alias("is_start"),
        (~earliest.eqNullSafe(F.min("at"))).alias("improved"),
    )
    frontier_size = F.sum(when(col("improved"), json_size("node", "at")))

    reached, metrics = checkpoint_with_metrics(initial, size=frontier_size)
    with RepeatedJoin(edges, "source") as edge_join:
        while metrics["size"]:
            frontier = reached.filter("improved").selectExpr("node AS source", "at")
            arrivals = (
                edge_join.join(Lookup(frontier, metrics["size"]))
                .filter("ts > at")
                .selectExpr("target AS node", "ts AS arrival", "false AS is_start")
            )
            by_node = reached.unionByName(arrivals, allowMissingColumns=True).groupBy(
                "node"
            )
            reached, metrics = checkpoint_with_metrics(
                by_node.agg(*aggregates), size=frontier_size
            )
    return reached.drop("improved")
