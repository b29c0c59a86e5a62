"""Detect algorithmically generated DNS names used to hide servers (DGA) or tunnel data.

Ordinary names are modelled by character bigram transition probabilities. A label's score is the
log-likelihood ratio, in bits, of a random string versus an ordinary label.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    concat,
    count_if,
    explode,
    from_json,
    lit,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
)

from wiretally.functions.text import dns_name, in_zones
from wiretally.functions.times import as_time
from wiretally.functions.values import is_set
from wiretally.sources.tables import Source, read_table

# Characters used in generated labels. Any other character is treated as a word boundary,
# like the start and end of a label.
ALPHABET = string.ascii_lowercase + string.digits

# Shorter labels are often abbreviations or numbers and carry no useful signal.
MIN_LABEL_LENGTH = 5

# A generated subdomain label of at least this length is classified as DNS tunnelling.
TUNNEL_LABEL_LENGTH = 24

# Reverse DNS zones, whose names are machine-generated by design.
REVERSE_ZONES = ("in-addr.arpa", "ip6.arpa")

_SYMBOL_COUNT = len(ALPHABET) + 1
# Mixture weight of the uniform distribution. Keeps one rare bigram from dominating a label's score.
_NOISE = 0.15


def generated_dns_name_scores(
    spark: SparkSession,
    source: Source,
    threshold_bits: float = 8.0,
    trusted_zones: Sequence[str] = REVERSE_ZONES,
    min_label_length: int = MIN_LABEL_LENGTH,
) -> DataFrame:
    """Return one row per DNS name and querying host, with the name's highest label `score`.

    A name outside `trusted_zones` is `flagged` if its score exceeds `threshold_bits`. Its `kind` is
    'tunnelling' if that label is a long subdomain label, and 'generated' otherwise. Unflagged names
    are 'ordinary'. Labels shorter than `min_label_length` score 0.
    """
    lookups = (
        read_table(spark, source, "dns_log")
        .filter(is_set("query"))
        .withColumns({"name": dns_name("query"), "host": col("id_orig_h")})
    )
    lookup_stats = lookups.groupBy("name", "host").agg(
        F.count("*").alias("lookups"),
        count_if(col("rcode_name") == "NXDOMAIN").alias("failed_lookups"),
        F.min(as_time("ts")).alias("first_seen"),
    )
    is_flagged = (col("worst.score") > threshold_bits) & ~in_zones(
        "name", trusted_zones
    )
    is_tunnel = (col("worst.depth") > 2) & (col("worst.length") >= TUNNEL_LABEL_LENGTH)
    kind = (
        when(~is_flagged, "ordinary")
        .when(is_tunnel, "tunnelling")
        .otherwise("generated")
    )
    top_label = _most_random_label(
        "name", learn_bigram_scores(lookups), min_label_length
    )
    return lookup_stats.withColumn("worst", top_label).select(
        *lookup_stats.columns,
        "worst.score",
        is_flagged.alias("flagged"),
        kind.alias("kind"),
    )


def learn_bigram_scores(lookups: DataFrame) -> list[float]:
    """Return each bigram's log-likelihood ratio (random versus ordinary), in bits.

    Trains on the distinct labels of names resolved by at least two hosts. Generated names usually
    fail or are queried by a single host, so they barely affect the model even at high volume.
    """
    bigrams = (
        lookups.filter(col("rcode_name") == "NOERROR")
        .groupBy("name")
        .agg((F.min(F.hash("host")) != F.max(F.hash("host"))).alias("shared"))
        .filter("shared")
        .select(explode(_split_labels("name")).alias("label"))
        .distinct()
        .select(explode(_bigram_indices(col("label"))).alias("pair"))
    )
    counts = np.zeros((_SYMBOL_COUNT, _SYMBOL_COUNT))
    for bigram, count in bigrams.groupBy("pair").count().collect():
        counts.flat[bigram] = count
    # Additive smoothing: one pseudocount per symbol, spread uniformly, so unseen symbols score 0.
    transition_probs = (counts + 1 / _SYMBOL_COUNT) / (
        counts.sum(axis=1, keepdims=True) + 1
    )
    return (
        (-np.log2((1 - _NOISE) * transition_probs * _SYMBOL_COUNT + _NOISE))
        .ravel()
        .tolist()
    )


def _most_random_label(
    name: str, bigram_scores: list[float], min_length: int
) -> Column:
    """Return the `score`, `length` and `depth` (from the right) of the highest-scoring label."""
    scores = from_json(lit(str(bigram_scores)), "array<double>")

    def score_label(label: Column, index: Column) -> Column:
        bits = aggregate(
            _bigram_indices(label), lit(0.0), lambda acc, bigram: acc + scores[bigram]
        )
        length = F.length(label)
        score = when(length >= min_length, bits).otherwise(0.0)
        return struct(
            score.alias("score"), length.alias("length"), (index + 1).alias("depth")
        )

    return array_max(transform(reverse(_split_labels(name)), score_label))


def _split_labels(name: str) -> Column:
    return split(name, r"\.")


def _bigram_indices(label: Column) -> Column:
    """Return the index of each bigram in the label, padded with a boundary symbol at both ends."""
    padded = concat(lit("."), label, lit("."))

    def symbol_index(position: Column) -> Column:
        return F.position(padded.substr(position, lit(1)), lit(ALPHABET))

    positions = sequence(lit(1), F.length(label) + 1)
    return transform(
        positions, lambda i: symbol_index(i) * _SYMBOL_COUNT + symbol_index(i + 1)
    )
