"""Score connections for anomalies against per-host behavioural baselines.

A host's baseline records how often it uses each peer, port, size bucket and time of day. A new
connection's anomaly score is its surprisal in bits, summed over those four features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from wiretally.defaults import SCORE_FROM
from wiretally.functions.times import HOUR, TimeRange, period_index
from wiretally.functions.values import count_or_zero, is_set
from wiretally.operators.joins import lookup_join
from wiretally.session import checkpoint
from wiretally.sources.tables import Source, read_timestamped_log
from wiretally.storage import open_output

BASELINES_TABLE = "host_habits"
BEHAVIOUR_FEATURES = ("peer", "port", "size", "time")

_CONNECTION_COLUMNS = ("ts", "uid", "host", "id_resp_h", "id_resp_p")
_BASELINE_KEY = ("host", "trait", "value")


def connection_anomaly_scores(
    spark: SparkSession,
    source: Source,
    score_from: str = SCORE_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Learn baselines from connections before the `score_from` date, and score the rest.

    The baselines are saved to the `host_habits` table for reuse with `score_connections`.
    """
    training_df = read_timestamped_log(
        spark, source, "conn_log", TimeRange.before(score_from)
    )
    store = open_output(spark, output_dir, "host-habits")
    store.replace(BASELINES_TABLE, learn_baselines(training_df))
    store.commit()
    scoring_df = read_timestamped_log(
        spark, source, "conn_log", TimeRange.since(score_from)
    )
    return score_connections(scoring_df, store.read(BASELINES_TABLE))


def learn_baselines(connections: DataFrame) -> DataFrame:
    """Count distinct active hours (`uses`) per `host`, feature (`trait`) and `value`.

    Counting hours rather than connections keeps a single scan from skewing the baseline.
    """
    hours = count_distinct(period_index("ts", HOUR))
    return (
        _unpivot_features(_with_features(connections))
        .groupBy(*_BASELINE_KEY)
        .agg(hours.alias("uses"))
    )


def score_connections(connections: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each connection's per-feature surprisal, total `score` and top feature (`reason`).

    Probabilities use Witten-Bell (1991) smoothing. A host that often has new values, such as a proxy
    contacting new peers, reserves more probability for unseen values, weighted by how many other
    hosts share them. Hosts flagged `is_new_host` have no baseline and use only this global prior.
    """
    features = _unpivot_features(checkpoint(_with_features(connections).distinct()))
    surprisals = _compute_surprisal(
        features.select(*_BASELINE_KEY).distinct(), baselines
    )
    bits_aggs = (
        F.max(when(col("trait") == f, col("bits"))).alias(f"{f}_bits")
        for f in BEHAVIOUR_FEATURES
    )
    scored = (
        lookup_join(features, surprisals, _BASELINE_KEY)
        .groupBy(*_CONNECTION_COLUMNS, *BEHAVIOUR_FEATURES)
        .agg(*bits_aggs, bool_or("is_new_host").alias("is_new_host"))
    )

    feature_scores = [col(f"{feature}_bits") for feature in BEHAVIOUR_FEATURES]
    reasons = (
        struct(col(f"{f}_bits").alias("bits"), lit(f).alias("trait"))
        for f in BEHAVIOUR_FEATURES
    )
    return scored.select(
        *_CONNECTION_COLUMNS, *feature_scores, "is_new_host"
    ).withColumns({"score": sum(feature_scores), "reason": greatest(*reasons)["trait"]})


def _compute_surprisal(values: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute the surprisal in `bits` of each distinct (`host`, `trait`, `value`) key."""
    by_host = baselines.groupBy("host", "trait").agg(
        F.sum("uses").alias("host_uses"), count("*").alias("host_values")
    )
    by_value = baselines.groupBy("trait", "value").agg(
        count("*").alias("hosts_sharing")
    )
    by_feature = baselines.groupBy("trait").agg(count("*").alias("all_habits"))

    joined = checkpoint(values.join(baselines, list(_BASELINE_KEY), "left"))
    joined = lookup_join(joined, by_host, ["host", "trait"], "left")
    joined = lookup_join(joined, by_value, ["trait", "value"], "left")
    # Safe to broadcast: one row for each of the four features.
    joined = joined.join(broadcast(by_feature), "trait", "left")

    global_prob = (zeroifnull("hosts_sharing") + 0.5) / (zeroifnull("all_habits") + 1)
    host_prob = (zeroifnull("uses") + col("host_values") * global_prob) / (
        col("host_uses") + col("host_values")
    )
    bits = (-log2(coalesce(host_prob, global_prob))).alias("bits")
    return joined.select(
        *_BASELINE_KEY, bits, col("host_uses").isNull().alias("is_new_host")
    )


def _with_features(connections: DataFrame) -> DataFrame:
    """Add one column per feature, bucketing sizes by powers of eight and time by three hours."""

    def bucket_size(column: str) -> Column:
        return floor(log2(count_or_zero(column) + 1) / 3)

    features = {
        "peer": col("id_resp_h"),
        "port": concat_ws("/", "id_resp_p", "proto"),
        "size": concat_ws("/", bucket_size("orig_bytes"), bucket_size("resp_bytes")),
        "time": (period_index("ts", 3 * HOUR) % 8).cast("string"),
    }
    return (
        connections.filter(is_set("id_orig_h", "id_resp_h"))
        .withColumns({"host": col("id_orig_h"), **features})
        .select(*_CONNECTION_COLUMNS, *BEHAVIOUR_FEATURES)
    )


def _unpivot_features(connections: DataFrame) -> DataFrame:
    """Unpivot each connection into one row per feature, adding `trait` and `value` columns."""
    pairs = (
        struct(lit(f).alias("trait"), col(f).alias("value")) for f in BEHAVIOUR_FEATURES
    )
    return connections.select("*", inline(array(*pairs)))
