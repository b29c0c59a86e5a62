"""Exact maximum inner product search (MIPS)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wiretally.llm.balltree import LOWEST, BallTreeSearch
from wiretally.llm.tasks import named
from wiretally.session import checkpoint, checkpoint_with_metrics, create_small_df

_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"

# The cumulative number of shards searched per query grows by this factor each round.
_ROUND_GROWTH_FACTOR = 8


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to floor(scale * x). Null or non-finite components become null."""

    def quantise_component(x: Column) -> Column:
        return when(F.abs(x.cast("double")) < math.inf, floor(x.cast("double") * scale))

    return transform(vector, quantise_component)


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = 65_536,
    block_rows: int = 8_192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, candidate id and `score`.

    Ids must be integers and vectors must be integer arrays, as returned by `quantise`. Scores are
    exact and clamped to the 64-bit range. Ties go to the smaller id. If `skip_own_id` is set, the
    candidate with the same id as the query is excluded.

    Candidates are hash-partitioned into shards of up to roughly `shard_rows` rows. Each task runs
    about `block_rows` queries against one shard's ball tree, so neither table has to fit in memory.
    Shards are searched in rounds of increasing size, using each query's current kth-best score as
    a lower bound for pruning.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError("k and the numbers of rows must be at least 1")
    spark = queries_df.sparkSession
    queries_df, query_count = _prepare_vectors(queries_df, id_column, vector_column)
    candidates_df, candidate_count = _prepare_vectors(
        candidates_df, id_column, vector_column
    )
    max_useful_tasks = candidate_count // (16 * leaf_rows)
    num_shards = max(
        math.ceil(candidate_count / shard_rows),
        min(spark.sparkContext.defaultParallelism, max_useful_tasks),
        1,
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty(0, np.int64)] * 3
        if len(query_block) and len(shard):
            query_matrix, candidate_matrix = _to_matrices(
                query_block["vector"], shard["vector"]
            )
            lower_bounds = query_block["floor"].fill_null(LOWEST).to_numpy()
            searcher = BallTreeSearch(
                query_block["id"].to_numpy(), query_matrix, lower_bounds, k, skip_own_id
            )
            hits = searcher.run(shard["id"].to_numpy(), candidate_matrix, leaf_rows)
        return pa.table(list(hits), ["query_id", "id", "score"])

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    top_k_df = create_small_df(spark, [], f"{_HITS_SCHEMA}, rank int")
    shards_searched = 0
    while shards_searched < num_shards:
        round_end = min(max(_ROUND_GROWTH_FACTOR * shards_searched, 1), num_shards)
        num_blocks = max(
            math.ceil(
                query_count * (round_end - shards_searched) / num_shards / block_rows
            ),
            1,
        )
        lower_bounds_df = top_k_df.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        routed_queries_df = (
            queries_df.join(lower_bounds_df, "id", "left")
            .withColumn("step", _explode_range(shards_searched, round_end))
            .withColumn(
                "shard",
                (_hash_bucket("first shard", num_shards) + col("step")) % num_shards,
            )
            .withColumn("block", _hash_bucket("block", num_blocks))
        )
        sharded_candidates_df = candidates_df.select(
            "*",
            _hash_bucket("shard", num_shards).alias("shard"),
            _explode_range(0, num_blocks).alias("block"),
        )
        cogrouped = routed_queries_df.groupBy("shard", "block").cogroup(
            sharded_candidates_df.groupBy("shard", "block")
        )
        hits_df = cogrouped.applyInArrow(search_shard, _HITS_SCHEMA).union(
            top_k_df.drop("rank")
        )
        ranked_df = hits_df.withColumn("rank", row_number().over(rank_window))
        top_k_df = checkpoint(ranked_df.filter(col("rank") <= k))
        shards_searched = round_end
    return top_k_df.select("query_id", "rank", col("id").alias(id_column), "score")


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int]:
    integer_array_types = [
        f"array<{dtype}>" for dtype in ("tinyint", "smallint", "int", "bigint")
    ]
    if df.select(named(vector_column)).dtypes[0][1] not in integer_array_types:
        raise TypeError(f"{vector_column!r} must be an array of integers; see quantise")
    vectors_df, metrics = checkpoint_with_metrics(
        df.select(
            named(id_column).cast("long"), named(vector_column).cast("array<long>")
        )
        .toDF("id", "vector")
        .filter(col("id").isNotNull() & forall("vector", isnotnull))
        .groupBy("id")
        .agg(F.min("vector").alias("vector")),
        rows=count("*"),
    )
    return vectors_df, metrics["rows"]


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), num_buckets).cast("int")


def _explode_range(start: int, stop: int) -> Column:
    return explode(sequence(lit(start), lit(stop - 1)))


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(length.max() for length in lengths)
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, length in zip(matrices, arrays, lengths):
        matrix[np.arange(width) < length[:, None]] = array.flatten().to_numpy()
    return matrices
