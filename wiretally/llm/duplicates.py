"""Near-duplicate detection using circulant MinHash candidates and exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one node. Nodes whose signatures
match in a band share an LSH bucket, and `buckets.link_buckets` links similar nodes within each
bucket without enumerating all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    first,
    monotonically_increasing_id,
)

from wiretally.llm.bloom import bloom_filter_join
from wiretally.llm.buckets import link_buckets
from wiretally.llm.minhash import (
    CirculantMinHash,
    miss_probability,
    compute_shingle_sets,
)
from wiretally.llm.tasks import (
    WorkerSingleton,
    document_key,
    keyed_rows,
    map_column,
    named,
)
from wiretally.operators.joins import Lookup, lookup_join
from wiretally.session import checkpoint


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word shingle Jaccard similarity is at least `threshold`.

    Signatures use the fewest bands of `band_rows` rows that keep the false negative rate at or
    below `miss_rate` for a pair exactly at the threshold. The defaults give 32 bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 4e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be at least 1")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def bands(self) -> int:
        miss_rates = (
            miss_probability(self.threshold, bands, self.band_rows) for bands in count()
        )
        return next(
            bands for bands, rate in enumerate(miss_rates) if rate <= self.miss_rate
        )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for each row.

    Linked documents form connected components. The document with the smallest id in each component
    is kept and provides the `component_id`. See `minhash.compute_shingle_sets` for shingling.

    Null or blank texts have no shingles, are never linked and are always kept. Rows with the same
    id but different text are distinct documents, and duplicate rows get identical results. Null ids
    sort last, so `component_id` is null only if the component has no other id. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    return _assign_component_leaders(docs, config, id_column, text_column).select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("leader.id").alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unmodified row for each document that `find_near_duplicates` keeps."""
    duplicates = Lookup.measure(
        _assign_component_leaders(docs, config, id_column, text_column)
        .groupBy("key", (col("key") == col("leader")).alias("is_kept"))
        .count()
        .filter("NOT is_kept OR count > 1")
        .drop("count"),
        repeated=count_if("is_kept"),
    )
    flagged = bloom_filter_join(
        keyed_rows(docs, id_column, text_column), duplicates, "key", "left"
    )
    deduplicated = flagged.filter("is_kept IS NULL")
    if duplicates.totals["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter("is_kept").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _assign_component_leaders(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `leader` (the smallest key in its component)."""
    key = document_key(id_column, text_column)
    texts = docs.select(
        key.alias("key"), named(text_column).cast("string").alias("text")
    )
    sketches = checkpoint(_compute_sketches(texts, config))
    nodes = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            first("bands").alias("bands"),
            F.count("*").alias("rows"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = checkpoint(_find_candidate_buckets(nodes))
    candidates = nodes.select("node", "key").join(
        members.select("node").distinct(), "node"
    )
    node_texts = (
        bloom_filter_join(texts, candidates, "key").drop("key").dropDuplicates(["node"])
    )
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    labels = link_buckets(
        members, checkpoint(node_texts), config.shingle_words, threshold
    )

    labelled_nodes = checkpoint(
        nodes.join(labels, "node", "left")
        .filter("label IS NOT NULL OR rows > 1")
        .select("digest", "key", coalesce("label", "node").alias("label"))
    )
    leaders = labelled_nodes.groupBy("label").agg(F.min("key").alias("leader"))
    leaders_by_digest = lookup_join(labelled_nodes, leaders, "label").select(
        "digest", "leader"
    )
    return lookup_join(
        sketches.drop("bands"), leaders_by_digest, "digest", "left"
    ).select("key", "n_shingles", coalesce("leader", "key").alias("leader"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    spark = texts.sparkSession
    shingle_words = config.shingle_words
    minhash = WorkerSingleton(spark, CirculantMinHash, config.bands, config.band_rows)

    def sketch_batch(batch: pa.Array) -> tuple[list[int], list[bytes], pa.Array]:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        return (
            list(map(len, shingle_sets)),
            digests,
            minhash.get().band_keys(shingle_sets),
        )

    result_schema = "n_shingles bigint, digest binary, bands array<bigint>"
    return map_column(texts, "text", sketch_batch, result_schema, ["key"])


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node `bucket`, with its smallest `node` as the `hub`."""
    members = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub < last")
    )
    return lookup_join(members, candidate_buckets.drop("last"), "bucket")
