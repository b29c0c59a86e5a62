"""Exact similarity clustering of candidate buckets without materialising candidate pairs.

All comparisons happen in cells: size-bounded sets of texts. A single task compares every pair in a
cell and returns its connected components. A node's `label` identifies its current component.

1. Assign each node to one cell, grouped by the minimum node id across its buckets. This shuffles
   each text once and resolves most buckets: their members share a label or were in the same cell.
2. Regroup skewed buckets, caused by boilerplate or very large near-duplicate clusters, with an exact
   prefix filter. Then salt their members into new cells for as long as that merges many labels.
3. Resolve the remaining buckets with pairwise cells, which compare each member outside a bucket's
   largest component with all other members.

No step drops a potential match, and no task processes more than one cell at a time. The number of
pairwise cells is quadratic only for a very large cluster whose pairs mostly fall just below the
threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wiretally.llm.minhash import (
    min_component_labels,
    compute_shingle_sets,
    build_jaccard_adjacency,
)
from wiretally.llm.tasks import to_list_array, map_column
from wiretally.llm.words import counts_to_offsets
from wiretally.operators.graphs import connected_components
from wiretally.operators.joins import Lookup, lookup_join
from wiretally.session import checkpoint

# A cell holds one or two bucket parts of about PART_LOAD each. A text's load is its shingle count
# plus TEXT_LOAD, which bounds both the bytes and the number of texts in a cell.
PART_LOAD, TEXT_LOAD = 300_000, 500

# A bucket is skewed if the members outside its largest component fill more parts than this.
SKEWED_BUCKET_PARTS = 3


def link_buckets(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each `node` with the `label` of its connected component in the similarity graph.

    `members` has `bucket`, `node`, `n_shingles` and the bucket's minimum node id as `hub`. `texts`
    has the `text` of each `node`. Both inputs are read multiple times.
    """
    verifier = _SimilarityVerifier(texts, shingle_words, threshold)
    primary_buckets_df = members.groupBy("node", "n_shingles").agg(
        F.min("hub").alias("bucket")
    )
    labels = checkpoint(
        verifier.compare(
            _assign_salted_cells(
                primary_buckets_df.withColumn("label", col("node")), turn=0
            )
        )
    )

    unresolved = _UnresolvedBuckets.find(members, labels)
    if unresolved.crowded_parts:
        regrouped_df = verifier.regroup(unresolved.members.filter("crowded"))
        non_skewed_df = unresolved.members.filter("NOT crowded").select(
            regrouped_df.columns
        )
        unresolved = _UnresolvedBuckets.find(non_skewed_df.union(regrouped_df), labels)

    prev_skewed_parts = math.inf
    for iteration in count(1):
        if not 0 < unresolved.crowded_parts <= prev_skewed_parts / 2:
            break
        prev_skewed_parts = unresolved.crowded_parts
        labels = _merged(
            labels,
            verifier.compare(
                _assign_salted_cells(unresolved.members.filter("crowded"), iteration)
            ),
        )
        unresolved = _UnresolvedBuckets.find(unresolved.members, labels)

    if unresolved.buckets:
        labels = _merged(
            labels, verifier.compare(_assign_pairwise_cells(unresolved.members))
        )
    return labels.select("node", "label")


def _estimate_load() -> Column:
    return F.sum(col("n_shingles") + TEXT_LOAD)


def _parts(load: Column, nodes: Column) -> Column:
    return least(ceil(load / PART_LOAD), nodes)


def _assign_salted_cells(members: DataFrame, turn: int) -> DataFrame:
    """Assign each member a `cell` by salting its bucket with a hash seeded by `turn`."""
    part_counts_df = members.groupBy("bucket").agg(
        _parts(_estimate_load(), F.count("*")).alias("parts")
    )
    salt = pmod(xxhash64("node", "bucket", lit(turn)), coalesce("parts", lit(1)))
    return lookup_join(
        members, part_counts_df.filter("parts > 1"), "bucket", "left"
    ).select("node", "label", xxhash64("bucket", salt).alias("cell"))


def _assign_pairwise_cells(members: DataFrame) -> DataFrame:
    """Replicate members into one `cell` per pair of bucket parts, skipping pairs within `main`."""
    outer_parts = col("outer_parts")
    main_parts = col("main_parts")
    node_hash = xxhash64("node", "bucket")
    is_main = col("label") == col("main")
    part = when(is_main, outer_parts + pmod(node_hash, main_parts)).otherwise(
        pmod(node_hash, outer_parts)
    )
    num_partners = when(is_main, outer_parts).otherwise(outer_parts + main_parts)
    cell = xxhash64("bucket", least("part", "partner"), greatest("part", "partner"))
    return (
        members.withColumn("part", part)
        .withColumn("partner", explode(sequence(lit(0).cast("long"), num_partners - 1)))
        .filter("part <> partner")
        .select("node", "label", cell.alias("cell"))
    )


def _merged(labels: DataFrame, label_updates: DataFrame) -> DataFrame:
    edges_df = label_updates.selectExpr("old_label AS source", "label AS target")
    components_df = connected_components(edges_df).withColumnRenamed("node", "label")
    relabelled_df = lookup_join(labels, components_df, "label", "left")
    return checkpoint(
        relabelled_df.select(
            "node", coalesce("component", "label").alias("label"), "cell"
        )
    )


@dataclass(frozen=True)
class _UnresolvedBuckets:
    """Buckets that may still contain undiscovered matches, deduplicated by member set."""

    members: DataFrame
    buckets: int
    crowded_parts: int

    @classmethod
    def find(cls, members: DataFrame, labels: DataFrame) -> _UnresolvedBuckets:
        labelled_df = members.select("bucket", "node", "n_shingles").join(
            labels, "node"
        )
        components_df = labelled_df.groupBy("bucket", "label").agg(
            _estimate_load().alias("load"),
            F.count("*").alias("nodes"),
            F.min("cell").alias("first_cell"),
            F.max("cell").alias("last_cell"),
            F.min("node").alias("least"),
            bit_xor(xxhash64("node")).alias("roll"),
        )
        outer_totals = {
            name: col(name) - col(f"main.{name}") for name in ("load", "nodes")
        }
        bucket_plans = Lookup.measure(
            components_df.groupBy("bucket")
            .agg(
                F.max(struct("load", "nodes", "label")).alias("main"),
                F.sum("load").alias("load"),
                F.sum("nodes").alias("nodes"),
                (F.min("first_cell") == F.max("last_cell")).alias("have_met"),
                F.min("least").alias("least"),
                bit_xor("roll").alias("roll"),
            )
            .filter("nodes > main.nodes AND NOT have_met")
            .dropDuplicates(["least", "roll"])
            .select(
                "bucket",
                col("main.label").alias("main"),
                _parts(col("main.load"), col("main.nodes")).alias("main_parts"),
                _parts(**outer_totals).alias("outer_parts"),
            )
            .withColumn("crowded", col("outer_parts") > SKEWED_BUCKET_PARTS),
            buckets=F.count("*"),
            crowded_parts=zeroifnull(F.sum(when(col("crowded"), col("outer_parts")))),
        )
        return cls(
            lookup_join(labelled_df, bucket_plans, "bucket"), **bucket_plans.totals
        )


@dataclass(frozen=True)
class _SimilarityVerifier:
    """Jaccard verification and prefix filtering, the steps that require the document texts."""

    texts: DataFrame
    shingle_words: int
    threshold: Fraction

    def compare(self, cells: DataFrame) -> DataFrame:
        """Return `old_label` and the component's minimum `label` for each `node` in each `cell`."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def label_components(batch: pa.Array) -> list[pa.Array]:
            nodes, labels, texts = batch.flatten().flatten()
            shingle_sets = compute_shingle_sets(texts, shingle_words)
            old_labels = labels.to_numpy()
            offsets = counts_to_offsets(batch.value_lengths().to_numpy())
            new_labels = [
                min_component_labels(
                    build_jaccard_adjacency(shingle_sets[start:end], threshold),
                    old_labels[start:end],
                )
                for start, end in pairwise(offsets.tolist())
            ]
            fields = {
                "node": nodes,
                "old_label": labels,
                "label": np.concatenate(new_labels),
            }
            return [to_list_array(offsets, pa.record_batch(fields).to_struct_array())]

        cell_texts_df = (
            cells.join(self.texts, "node")
            .repartition("cell")
            .groupBy("cell")
            .agg(collect_list(struct("node", "label", "text")).alias("texts"))
        )
        output_schema = (
            "nodes array<struct<node: bigint, old_label: bigint, label: bigint>>"
        )
        labelled_df = map_column(
            cell_texts_df, "texts", label_components, output_schema, ["cell"]
        )
        return labelled_df.select("cell", inline("nodes"))

    def regroup(self, skewed_members: DataFrame) -> DataFrame:
        """Rebucket nodes with a prefix filter so every matching pair shares a bucket or a label.

        Shingles are ordered globally, rarest first. If two sets match, both must have enough
        shingles from their first common one onwards to reach the overlap their sizes require.
        Nodes only need comparing if they share such a shingle, and boilerplate rarely qualifies.
        """
        nodes_df = checkpoint(
            skewed_members.select("node", "label", "n_shingles").distinct()
        )
        shingles_df = self._shingles(nodes_df)
        label_counts_df = shingles_df.groupBy("shingle").agg(
            count_distinct("label").alias("labels")
        )
        shared_shingles_df = lookup_join(
            shingles_df, label_counts_df.filter("labels > 1"), "shingle"
        )

        frequency_window = Window.partitionBy("node").orderBy(
            desc("labels"), desc("shingle")
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        remaining = col("left")
        set_size = col("n_shingles")
        prefixes_df = checkpoint(
            shared_shingles_df.withColumn(
                "left", row_number().over(frequency_window).cast("long")
            ).filter(remaining * denominator >= set_size * numerator)
        )
        min_sizes_df = prefixes_df.groupBy("shingle").agg(
            F.min(set_size).alias("smallest")
        )
        candidates_df = lookup_join(prefixes_df, min_sizes_df, "shingle").filter(
            remaining * (numerator + denominator)
            >= (set_size + col("smallest")) * numerator
        )
        hubs_df = (
            candidates_df.groupBy("shingle")
            .agg(
                F.min("node").alias("target"),
                (F.min("label") < F.max("label")).alias("mixed"),
            )
            .filter("mixed")
        )
        edges_df = lookup_join(candidates_df, hubs_df, "shingle").selectExpr(
            "node AS source", "target"
        )
        buckets_df = connected_components(edges_df).withColumnRenamed(
            "component", "bucket"
        )
        return nodes_df.join(buckets_df, "node").select("bucket", "node", "n_shingles")

    def _shingles(self, nodes: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            shingle_sets = compute_shingle_sets(texts, shingle_words)
            return [
                to_list_array(
                    counts_to_offsets(list(map(len, shingle_sets))),
                    np.concatenate(shingle_sets).view(np.int64),
                )
            ]

        node_texts_df = nodes.join(self.texts, "node")
        shingle_sets_df = map_column(
            node_texts_df,
            "text",
            compute_shingles,
            "shingles array<bigint>",
            nodes.columns,
        )
        return checkpoint(shingle_sets_df).select(
            *nodes.columns, explode("shingles").alias("shingle")
        )
