from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows_equal, collect_dicts, read_table_rows
from wiretally.llm.queries import shard_assignments
from wiretally.llm.sharding import assign_shards, write_shards
from wiretally.session import create_small_df

SCHEMA = "doc_id bigint, size bigint, x double, source string"


def validate_and_group_by_shard(rows: list[dict], num_shards: int) -> list[list[dict]]:
    """Group rows by shard, asserting full coverage, contiguous slots and balanced sizes."""
    shards = [
        [row for row in rows if row["shard"] == shard_id]
        for shard_id in range(num_shards)
    ]
    sizes = [[max(row["size"] or 1, 1) for row in shard] for shard in shards]
    assert sum(map(len, shards)) == len(rows)
    for shard, row_sizes in zip(shards, sizes):
        assert sorted(row["slot"] for row in shard) == list(range(len(shard)))
        assert abs(sum(row_sizes) - sum(map(sum, sizes)) / num_shards) <= max(
            sum(sizes, [])
        )
    return shards


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, sample_tables):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_tables, "documents")
    }
    rows = collect_dicts(shard_assignments(spark, sample_tables))
    validate_and_group_by_shard(rows, 8)
    shards_by_text = defaultdict(set)
    for row in rows:
        text = texts.pop(row["doc_id"])
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        shards_by_text[text].add(row["shard"])
    assert not texts and {len(shards) for shards in shards_by_text.values()} == {1}


def test_splits_on_widest_dimension_regardless_of_partitioning(spark, tmp_path):
    grid = [(10 * x + y, 7, x, 1000 * y) for x in range(10) for y in range(10)]
    df = create_small_df(spark, grid, "doc_id bigint, size bigint, x int, y int")
    assigned_df = assign_shards(df, col("size"), ["x", "y"], target_bytes=180)
    rows = collect_dicts(assigned_df)
    assert all(row["shard"] == 2 * (row["x"] >= 5) + (row["y"] >= 5000) for row in rows)
    assert_rows_equal(
        assign_shards(df.repartition(3), col("size"), ["x", "y"], shards=4), rows
    )

    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        s for file in files for s in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))


def test_balances_skewed_group_and_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [(i, 50, 1.0, "hot") for i in range(400)]
    rows += [
        (i, rng.randint(1, 99), rng.random(), f"s{i % 40}") for i in range(400, 800)
    ]
    rows += [
        (None, None, None, None),
        (1, -5, math.nan, ""),
        (2, 9, -math.inf, "a"),
    ] * 2
    rows += [(3, 9, 1.7e308, "a"), (4, 9, -1.7e308, "a")]
    df = create_small_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["Shard", "node"], lit(9))
    )
    assigned_df = assign_shards(
        df, col("size"), ["x", "source"], shards=5, group=col("source")
    )
    assert assigned_df.columns == [
        "doc_id",
        "size",
        "x",
        "source",
        "node",
        "shard",
        "slot",
    ]
    assert sum(
        map(len, validate_and_group_by_shard(collect_dicts(assigned_df), 5))
    ) == len(rows)


@pytest.mark.parametrize("count", [0, 1])
def test_handles_fewer_rows_than_shards(spark, count):
    df = create_small_df(spark, [(1, 10**12, 0.0, "a")] * count, SCHEMA)
    rows = collect_dicts(assign_shards(df, col("size"), [], shards=2))
    assert len(rows) == count
    if rows:
        validate_and_group_by_shard(rows, 2)
    with pytest.raises(ValueError, match="either"):
        assign_shards(df, col("size"), [])
