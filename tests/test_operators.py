"""Tests that skew-resistant operators match reference results and spread hot keys across partitions."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rank, spark_partition_id

from tests.support.compare import assert_rows_equal, collect_dicts, run_duckdb_query
from wiretally.operators.geolocation import with_location
from wiretally.operators.graphs import connected_components
from wiretally.operators.joins import lookup_join
from wiretally.operators.ordered import (
    MIN,
    SUM,
    with_previous,
    with_rank,
    with_running_aggregate,
)
from wiretally.plans.statements import wrap_with_typed_logs
from wiretally.plans.topology import host_importance_rank
from wiretally.session import create_small_df


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame with 50% of rows on one hot key, 25% null keys and mostly null values."""
    return spark.range(0, 2000, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 37 END AS key",
        "id * 7919 % 2003 AS step",
        "IF(id % 401 < 3, id, NULL) AS value",
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_counts = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how):
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key long, tag string"
    )
    assert_rows_equal(
        lookup_join(skewed, lookup_df, "key", how),
        collect_dicts(skewed.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("either_size")
def test_ordered_operators_match_builtin_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("step")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        with_running_aggregate(skewed, "x", SUM, "step", ["key"], ["step"]): F.sum(
            "step"
        ).over(window),
        with_running_aggregate(skewed, "x", MIN, "value", ["key"], ["step"]): F.min(
            "value"
        ).over(window),
        with_previous(skewed, "x", "value", ["key"], ["step"]): F.last(
            "value", True
        ).over(preceding_window),
        with_rank(skewed, "x", ["key", "value"]): rank().over(
            Window.orderBy("key", "value")
        ),
    }
    for result_df, expected_col in cases.items():
        assert_rows_equal(
            result_df, collect_dicts(skewed.withColumn("x", expected_col))
        )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_spread_across_partitions(spark, skewed):
    lookup_df = spark.range(40).toDF("key")
    assert max_partition_share(skewed.join(lookup_df, "key", "left")) >= 0.5
    assert max_partition_share(lookup_join(skewed, lookup_df, "key", "left")) < 0.25
    assert (
        max_partition_share(
            with_running_aggregate(skewed, "x", SUM, "step", ["key"], ["step"])
        )
        < 0.25
    )
    assert max_partition_share(with_rank(skewed, "x", ["key"])) < 0.25


def test_highly_compressible_duplicates_stay_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "id DIV 4000 AS key"
    )
    ranked_df = with_rank(duplicates_df, "x", ["key"])
    assert max_partition_share(ranked_df) < 0.5
    assert_rows_equal(ranked_df.distinct(), [(0, 1)])


def test_geolocation_uses_narrowest_enclosing_ip_range(spark):
    rng = Random(1)
    starts = [rng.randrange(1 << rng.randint(8, 32)) for _ in range(150)]
    spans = [
        (start, min(start + rng.randrange(start + 1), 2**32 - 1)) for start in starts
    ] * 2
    ranges = [(n, first, last, f"C{n}", None) for n, (first, last) in enumerate(spans)]
    boundary_ips = {
        (bound + offset) % 2**32
        for span in spans
        for bound in span
        for offset in (-1, 0, 1)
    }

    expected = [("::1", None, None)]
    for ip in boundary_ips:
        enclosing_ranges = [
            (last - first, n) for n, first, last, *_ in ranges if first <= ip <= last
        ]
        address = ".".join(map(str, ip.to_bytes(4, "big")))
        expected.append(
            (
                address,
                f"C{min(enclosing_ranges)[1]}" if enclosing_ranges else None,
                None,
            )
        )

    schema = (
        "range_id long, first_ip long, last_ip long, country_code string, city string"
    )
    addresses_df = create_small_df(
        spark, [row[:1] for row in expected], "address string"
    )
    assert_rows_equal(
        with_location(addresses_df, "address", create_small_df(spark, ranges, schema)),
        expected,
    )


def test_long_chains_and_stars_are_single_components(spark):
    chain = Random(2).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "source int, target int")
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_rows_equal(stats_df.drop("component"), [(0, 599, 600), (1000, 1299, 300)])


def test_host_importance_matches_reference_page_rank(spark, sample_tables):
    assert_rows_equal(
        host_importance_rank(spark, sample_tables), _page_rank(sample_tables, 20)
    )


@pytest.mark.usefixtures("either_size")
def test_host_importance_handles_edge_case_rows(spark, odd_tables):
    assert_rows_equal(
        host_importance_rank(spark, odd_tables, iterations=3), _page_rank(odd_tables, 3)
    )


def _page_rank(tables: str, iterations: int) -> list[tuple]:
    query = (
        "SELECT DISTINCT id_orig_h AS a, id_resp_h AS b FROM conn WHERE conn_state = 'SF' "
        "AND a <> b AND a NOT IN (FROM missing) AND b NOT IN (FROM missing)"
    )
    edges = [
        (row["a"], row["b"])
        for row in run_duckdb_query(tables, wrap_with_typed_logs(query))
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    hosts = out_degree.keys() | in_degree.keys()
    scores = dict.fromkeys(hosts, 1 / len(hosts))
    for _ in range(iterations):
        dangling_mass = sum(scores[host] for host in hosts if not out_degree[host])
        next_scores = dict.fromkeys(hosts, (0.15 + 0.85 * dangling_mass) / len(hosts))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores
    return [(host, scores[host], in_degree[host]) for host in hosts]
