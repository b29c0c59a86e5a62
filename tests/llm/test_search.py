from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows_equal, run_duckdb_query
from wiretally.llm.balltree import HIGHEST, LOWEST, BallTreeSearch
from wiretally.llm.queries import nearest_embeddings
from wiretally.llm.search import quantise, top_inner_products
from wiretally.llm.statements import load_sql
from wiretally.session import create_small_df


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = {
            i: sum(a * b for a, b in zip(query, v)) for i, v in candidates.items()
        }
        scores = {
            i: min(score, HIGHEST) for i, score in scores.items() if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return results


def test_sample_neighbours_match_reference_sql(spark, sample_tables):
    expected = run_duckdb_query(sample_tables, load_sql("nearest_embeddings"))
    assert_rows_equal(nearest_embeddings(spark, sample_tables), expected)


def test_multi_round_sharded_search_with_ties_matches_brute_force(spark):
    rng = random.Random(1)
    vectors = {
        i: [rng.randint(-3, 3) if i % 3 else 2 for _ in range(4)]
        for i in range(-50, 350)
    }
    df = create_small_df(spark, vectors.items(), "vec_id bigint, vector array<int>")
    sizes = {"shard_rows": 40, "block_rows": 15, "leaf_rows": 9}
    result_df = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 5, skip_own_id=True, **sizes
    )
    assert_rows_equal(
        result_df,
        brute_force_top_k(
            {i: v for i, v in vectors.items() if i % 10 == 0}, vectors, 5
        ),
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1, -2],
        2: [3],
        3: [],
        4: [2**40, 1],
        5: [2**20, 1],
        6: [2**40, 0],
    }
    rows = [
        (i, [x / 2 for x in vector]) for i, vector in valid_vectors.items() if i != 1
    ]
    rows += [(1, [0.7, -0.7]), (1, [0.7, -0.7]), (2, [9.0]), (None, [1.0]), (7, None)]
    rows += [(8, [1.0, None]), (9, [math.nan]), (10, [-math.inf])]
    df = create_small_df(spark, rows, "vec_id bigint, id array<float>")
    df = df.withColumns({"vector": quantise(col("id"), 2), "score": lit("x")})
    result_df = top_inner_products(df, df, 9, skip_own_id=True)
    assert_rows_equal(result_df, brute_force_top_k(valid_vectors, valid_vectors, 9))
    assert top_inner_products(df, df.limit(0), 3).collect() == []
    assert top_inner_products(df.limit(0), df, 3).collect() == []
    with pytest.raises(TypeError, match="quantise"):
        top_inner_products(df, df, 3, vector_column="id")


def test_bounds_prune_search_and_shared_threshold_prunes_further():
    rng = np.random.default_rng(1)
    points = rng.integers(-900, 900, (20, 8)).repeat(100, axis=0) + rng.integers(
        -9, 9, (2000, 8)
    )
    ids = np.arange(2000)
    query_ids = np.arange(0, 2000, 100)
    baseline_search = BallTreeSearch(
        query_ids, points[query_ids], np.full(20, LOWEST), 3, skip_own_id=True
    )
    results = list(
        zip(*(column.tolist() for column in baseline_search.run(ids, points, 32)))
    )
    vectors = dict(enumerate(points.tolist()))
    expected = brute_force_top_k(
        {i: vectors[i] for i in query_ids.tolist()}, vectors, 3
    )
    assert results == [
        (query_id, neighbour_id, score) for query_id, _, neighbour_id, score in expected
    ]
    assert baseline_search.products < 0.3 * 20 * 2000

    high_threshold_search = BallTreeSearch(
        query_ids, points[query_ids], np.full(20, 10**9), 3, skip_own_id=True
    )
    assert len(high_threshold_search.run(ids, points, 32)[0]) == 0
    assert high_threshold_search.products <= 20 * 32
