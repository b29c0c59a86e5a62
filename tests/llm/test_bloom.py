from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.support.compare import assert_rows_equal
from wiretally.llm import bloom
from wiretally.llm.bloom import BloomFilter, probe_bloom_filter, bloom_filter_join
from wiretally.session import create_small_df

ROWS = [(f"row {i}", key) for i, key in enumerate([None, *range(300), *[10] * 20])]
LOOKUP = [(None, -1), (20, -2), *((key, key + 1) for key in range(0, 400, 10))]


@pytest.fixture
def tiny_filters(monkeypatch: pytest.MonkeyPatch) -> None:
    """Shrink Bloom filters to two words so they produce many false positives."""
    monkeypatch.setattr(bloom, "PLACE_BITS", (1, 1))


@pytest.fixture
def shuffled(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record how many rows enter each join after Bloom filtering."""
    row_counts, lookup_join = [], bloom.lookup_join

    def spy_lookup_join(df, *args):
        row_counts.append(df.count())
        return lookup_join(df, *args)

    monkeypatch.setattr(bloom, "lookup_join", spy_lookup_join)
    return row_counts


def create_join_inputs(spark, lookup_rows=LOOKUP):
    df = create_small_df(spark, ROWS, "word string, key bigint").coalesce(2)
    return df, create_small_df(spark, lookup_rows, "key bigint, place bigint").coalesce(
        1
    )


def test_spark_and_numpy_probes_agree(spark, tiny_filters):
    df = spark.range(0, 500, numPartitions=1).select("id", xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter.of(df.filter("id < 30"), col("hash"), 30)
    positive_ids, negative_ids = (
        {row.id for row in part.collect()} for part in bloom_filter.split(df, df.hash)
    )
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert (
        set(range(30))
        < positive_ids
        == set(probe_bloom_filter(hashes, bloom_filter.to_array()).tolist())
    )
    assert negative_ids == set(range(500)) - positive_ids != set()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_false_positives_do_not_affect_join_results(
    spark, as_if_large, tiny_filters, how
):
    df, lookup_df = create_join_inputs(spark)
    joined_df = bloom_filter_join(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, list(map(tuple, expected_df.collect())))


def test_only_matching_rows_are_shuffled(spark, as_if_large, shuffled):
    bloom_filter_join(*create_join_inputs(spark), "key", "left")
    assert bloom_filter_join(
        *create_join_inputs(spark, []), "key", "left_anti"
    ).count() == len(ROWS)
    assert shuffled == [50, 0]


def test_skips_filter_when_keys_exceed_capacity(
    spark, as_if_large, shuffled, monkeypatch
):
    monkeypatch.setattr(bloom, "MOST_KEYS", len(LOOKUP) - 1)
    assert (
        bloom_filter_join(*create_join_inputs(spark), "key", "left_semi").count() == 50
    )
    assert shuffled == [len(ROWS)]
