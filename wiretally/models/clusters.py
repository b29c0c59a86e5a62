"""Cluster local hosts by their service usage."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lit, var_pop, zeroifnull

from wiretally.functions.events import is_from_local_host
from wiretally.session import checkpoint_with_metrics
from wiretally.sources.tables import Source, read_table

# The services that make up a host's profile, in feature vector order.
PROFILE_SERVICES = ("dns", "http", "ssl", "quic,ssl", "ntp", "ssh", "smb", "mqtt")

# K-means is restarted until the fraction of unexplained variance is at most this threshold.
GOOD_FIT_THRESHOLD = 0.5
MAX_STARTS = 10

_PROFILES_PER_TASK = 200_000


def device_behaviour_clusters(
    spark: SparkSession, source: Source, kinds: int = 6, most_starts: int = MAX_STARTS
) -> DataFrame:
    """Group local hosts into at most `kinds` clusters by running k-means on their `profile`.

    A profile holds the fraction of the host's connections that use each of `PROFILE_SERVICES`.
    Cluster IDs follow the sort order of the centroids. Training stops at the first fit that meets
    `GOOD_FIT_THRESHOLD`, or uses the best of `most_starts` initialisations.
    """
    service_counts = (count_if(col("service") == name) for name in PROFILE_SERVICES)
    fractions = (zeroifnull(count / F.count("*")) for count in service_counts)
    hosts, metrics = checkpoint_with_metrics(
        read_table(spark, source, "conn_log")
        .filter(is_from_local_host())
        .groupBy(col("id_orig_h").alias("host"))
        .agg(F.count("*").alias("connections"), array(*fractions).alias("profile")),
        hosts=F.count("*"),
        variance=sum(var_pop(col("profile")[i]) for i in range(len(PROFILE_SERVICES))),
    )
    if not metrics["variance"]:
        return hosts.withColumn("cluster_id", lit(0))

    target_cost = GOOD_FIT_THRESHOLD * metrics["variance"] * metrics["hosts"]
    model = _fit_best_kmeans(hosts, kinds, metrics["hosts"], target_cost, most_starts)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    centroid_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster_id = get(centroid_ranks, "prediction").alias("cluster_id")
    return model.transform(hosts).select(*hosts.columns, cluster_id)


def _fit_best_kmeans(
    hosts: DataFrame, kinds: int, host_count: int, target_cost: float, most_starts: int
) -> KMeansModel:
    # Seeded initialisation depends on partitioning and row order, so make both deterministic.
    profiles, metrics = checkpoint_with_metrics(
        hosts.groupBy("profile")
        .count()
        .repartition(math.ceil(host_count / _PROFILES_PER_TASK), "profile")
        .sortWithinPartitions("profile"),
        different=F.count("*"),
    )
    kmeans = KMeans(
        k=min(kinds, metrics["different"]),
        featuresCol="profile",
        weightCol="count",
        tol=1e-3,
    )
    models = []
    for seed in range(most_starts):
        models.append(kmeans.setSeed(seed).fit(profiles))
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
