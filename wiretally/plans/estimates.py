"""Sketch-based aggregations whose state size is bounded regardless of input cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wiretally.functions.text import ascii_lower
from wiretally.functions.times import utc_day
from wiretally.functions.values import as_count, null_if_missing, is_set
from wiretally.session import checkpoint_with_metrics
from wiretally.sources.tables import Source, read_table, read_timestamped_log
from wiretally.storage import Store, apply_once, open_output

# HyperLogLog sketches of 2^12 and 2^14 registers have standard errors of 1.6% and 0.8%.
PEER_SKETCH_BITS = 12
NAME_SKETCH_BITS = 14

NAME_COUNTERS = 1 << 16

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

DAILY_NAME_SKETCHES_TABLE = "daily_name_sketches"


def approx_distinct_peers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct responders per originator to find high fan-out hosts."""
    approx_peers = hll_sketch_estimate(hll_sketch_agg("id_resp_h", PEER_SKETCH_BITS))
    return (
        read_table(spark, source, "conn_log")
        .filter(is_set("id_orig_h", "id_resp_h"))
        .groupBy("id_orig_h")
        .agg(count("*").alias("connections"), approx_peers.alias("approx_peers"))
    )


def approx_dns_heavy_hitters(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find DNS names with at least `min_share` of all lookups, without counting every name.

    The first pass hashes names into a fixed number of buckets. A heavy hitter's bucket always
    meets the threshold, and at most 1 / `min_share` buckets can. The second pass counts only the
    names in those buckets, so there are no false negatives and the reported counts are exact.
    """
    queries = (
        read_table(spark, source, "dns_log")
        .filter(is_set("query"))
        .select("query", pmod(xxhash64("query"), lit(NAME_COUNTERS)).alias("counter"))
    )
    bucket_counts, metrics = checkpoint_with_metrics(
        queries.groupBy("counter").count(), rows=F.sum("count")
    )
    total_rows = lit(metrics["rows"]).cast("bigint").alias("total_rows")
    meets_threshold = col("count") / total_rows >= min_share
    return (
        queries.join(
            broadcast(bucket_counts.filter(meets_threshold)), "counter", "left_semi"
        )
        .groupBy("query")
        .count()
        .filter(meets_threshold)
        .select("query", col("count").alias("approx_count"), total_rows)
    )


def approx_transfer_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-service percentiles of connection size, summed over both directions."""
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "size", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        read_table(spark, source, "conn_log")
        .withColumn("size", as_count("orig_bytes") + as_count("resp_bytes"))
        .groupBy(coalesce(null_if_missing("service"), lit("unknown")).alias("service"))
        .agg(
            count("size").alias("connections"),
            *(quantiles[i].alias(f"p{p}_bytes") for i, p in enumerate(percentiles)),
            F.max("size").alias("max_bytes"),
        )
        .filter(col("connections") > 0)
    )


def approx_distinct_names_rolling(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Estimate the number of distinct DNS names queried per day and per trailing 7-day window.

    Each day's sketch is merged with the stored one, so a daily run needs only the latest logs and
    counts never decrease. With a `batch_no`, rows are treated as new and their lookups are added
    exactly once per batch. Without one, rows may overlap with earlier runs, so each day keeps the
    maximum lookup count across runs.
    """
    sketches = (
        read_timestamped_log(spark, source, "dns_log")
        .filter(is_set("query"))
        .select(utc_day("ts").alias("day"), ascii_lower("query").alias("name"))
        .groupBy("day")
        .agg(
            count("*").alias("lookups"),
            hll_sketch_agg("name", NAME_SKETCH_BITS).alias("sketch"),
        )
    )
    lookups_agg = (F.max if batch_no is None else F.sum)("lookups").alias("lookups")

    def merge_sketches(existing: DataFrame, updates: DataFrame) -> DataFrame:
        by_day = existing.unionByName(updates).groupBy("day")
        return by_day.agg(lookups_agg, hll_union_agg("sketch").alias("sketch"))

    def upsert_sketches(target: Store) -> None:
        target.upsert(DAILY_NAME_SKETCHES_TABLE, sketches, "day", merge_sketches)

    store = open_output(spark, output_dir, "name-sketches")
    if batch_no is None:
        upsert_sketches(store)
        store.commit()
    else:
        apply_once(store, batch_no, upsert_sketches)
    return rolling_distinct_names(store.read(DAILY_NAME_SKETCHES_TABLE))


def rolling_distinct_names(daily_sketches: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day distinct name estimates from stored sketches alone."""
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("day"))
        .agg(
            F.max(when(is_same_day, col("lookups"))).alias("lookups"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "approx_names_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_names_week"),
        )
        .filter(col("lookups").isNotNull())
    )
