"""Queries that run the operators on a directory of corpus tables with production settings.

The directory contains `<table>.parquet` for each of these tables:

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, `toxic`, for a subset of the documents
- `benchmark`: `item_id`, `text`
- `embeddings`: `vec_id`, `embedding`
- `pages`: `page_id`, `url`, `html`
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from wiretally.llm import pieces
from wiretally.llm.decontamination import flag_contaminated
from wiretally.llm.duplicates import SimilarityConfig, find_near_duplicates
from wiretally.llm.extraction import extract_main_text
from wiretally.llm.lexicon import Lexicon
from wiretally.llm.licenses import scan_licenses
from wiretally.llm.search import quantise, top_inner_products
from wiretally.llm.sharding import assign_shards
from wiretally.llm.token_counts import count_tokens
from wiretally.llm.toxicity import learn_lexicon, score_toxicity
from wiretally.operators.joins import lookup_join
from wiretally.session import checkpoint
from wiretally.sources.archive import is_underpartitioned

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if underpartitioned."""
    df = read_table(spark, tables_dir, name)
    if is_underpartitioned(df):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def learn_corpus_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labelled documents, excluding the holdout set."""
    labels_df = read_table(spark, tables_dir, "labels").filter(~is_held_out())
    return learn_lexicon(read_table(spark, tables_dir, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and `held_out` flag."""
    docs_df = read_text_table(spark, tables_dir, "documents")
    lexicon = learn_corpus_lexicon(spark, tables_dir)
    return score_toxicity(docs_df, lexicon, keep=["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_matches",
    )


def piece_encodings(
    spark: SparkSession, tables_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces.encode(
        read_text_table(spark, tables_dir, "documents"), model, keep=["doc_id"]
    )


def contamination_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it leaks."""
    docs_df = read_text_table(spark, tables_dir, "documents")
    return flag_contaminated(docs_df, read_table(spark, tables_dir, "benchmark"))


def nearest_embeddings(
    spark: SparkSession,
    tables_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Return the top `k` other vectors by inner product for each id divisible by `query_every`."""
    vector = quantise(col("embedding"), scale).alias("vector")
    vectors_df = read_table(spark, tables_dir, "embeddings").select("vec_id", vector)
    queries_df = vectors_df.filter(col("vec_id") % query_every == 0)
    return top_inner_products(queries_df, vectors_df, k, skip_own_id=True)


def shard_assignments(
    spark: SparkSession, tables_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a `shard` and `slot`, partitioning evenly by language, source and length.

    `size` is the text's length in bytes plus a separator, and `text_crc32` is a checksum for shard
    readers. Duplicate texts use their minimum metadata value so that they are co-located. `law` is
    always "bytes" (equal bytes per shard), under which adding a shard has no `grown_shard`.
    """
    text = coalesce("text", lit(""))
    dimensions = ["lang", "source", "n_chars"]
    manifest_df = checkpoint(
        read_table(spark, tables_dir, "documents").select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
            struct(*dimensions).alias("metadata"),
        )
    )
    metadata_conflicts_df = (
        manifest_df.groupBy("text_hash")
        .agg(F.min("metadata").alias("shared"), F.max("metadata").alias("other"))
        .filter("shared <> other")
    )
    resolved_df = (
        lookup_join(
            manifest_df, metadata_conflicts_df.drop("other"), "text_hash", "left"
        )
        .withColumn("metadata", coalesce("shared", "metadata"))
        .select("*", "metadata.*")
    )
    assigned_df = assign_shards(
        resolved_df, col("size"), dimensions, shards=num_shards, group=col("text_hash")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return scan_licenses(
        read_text_table(spark, tables_dir, "documents"), keep=["doc_id"]
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts_df = extract_main_text(
        read_text_table(spark, tables_dir, "pages"), keep=["page_id", "url"]
    )
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_token_counts(
    spark: SparkSession,
    tables_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    max_tokens: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the `max_tokens` context length."""
    counts_df = count_tokens(
        read_text_table(spark, tables_dir, "documents"), tokenizer, keep=["doc_id"]
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)


def near_duplicate_components(
    spark: SparkSession,
    tables_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=4),
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return find_near_duplicates(
        read_text_table(spark, tables_dir, "documents"), similarity
    )
