"""Score text toxicity with a weighted lexicon, and learn that lexicon from labelled data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from wiretally.llm.lexicon import (
    COMMON_LEXICON,
    STEM_WILDCARD,
    TextNormaliser,
    Lexicon,
    Matcher,
)
from wiretally.llm.minhash import CirculantMinHash, compute_shingle_sets
from wiretally.llm.tasks import WorkerSingleton, map_column, named
from wiretally.llm.words import decode_texts
from wiretally.session import checkpoint, checkpoint_with_metrics, create_small_df

# Match weight is divided by sqrt(1 + words / PIVOT_WORDS). A long text needs more matches than a
# short one, but unrelated content cannot easily dilute a highly toxic passage.
PIVOT_WORDS = 1000

STEM_LENGTHS = (4, 5, 6)
MAX_TERMS = 1_000_000

# The prior probability that a term is abusive, and the assumed fraction of an abusive term's
# occurrences that are in toxic texts. A term is classified as abusive if its posterior exceeds 0.5.
_ABUSIVE_TERMS, _USES_IN_TOXIC = 1e-4, 0.95

# Examples that share any of these MinHash bands are treated as near-duplicates.
_COPY_BANDS = 4
_COPY_ROWS = 3
_COPY_SHINGLE_WORDS = 3


def score_toxicity(
    docs_df: DataFrame,
    lexicon: Lexicon = COMMON_LEXICON,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all) plus toxicity metrics for each full text.

    `n_matches` is the number of lexicon matches in the normalised text, and `density` is their
    length-normalised weight. `score` increases with density from 0 towards 1, and is 0.5 at the
    lexicon's threshold. No shuffle is required.

    Null and empty texts score 0. Duplicate rows are preserved, other columns may contain nulls, and
    columns with the same name as an output are replaced. Empty input produces empty output.
    """
    if len(lexicon.weights) + len(lexicon.exceptions) > MAX_TERMS:
        raise ValueError(
            f"a lexicon goes to every worker, and may hold at most {MAX_TERMS} terms"
        )
    matcher = WorkerSingleton(
        docs_df.sparkSession, Matcher, dict(lexicon.weights), [*lexicon.exceptions]
    )
    threshold = lexicon.threshold

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        word_counts, match_counts, match_weights = matcher.get().weigh(
            decode_texts(texts)
        )
        density = match_weights / np.sqrt(1 + word_counts / PIVOT_WORDS)
        return match_counts, density, density / (density + threshold)

    added_schema = "n_matches bigint, density double, score double"
    return map_column(docs_df, text_column, score_batch, added_schema, keep)


def drop_toxic(
    docs_df: DataFrame, lexicon: Lexicon = COMMON_LEXICON, *, text_column: str = "text"
) -> DataFrame:
    """Return the rows scoring below 0.5 unchanged, even if column names collide with metrics."""
    prefixed_df = docs_df.toDF(*(f"_{name}" for name in docs_df.columns))
    scored_df = score_toxicity(prefixed_df, lexicon, text_column=f"_{text_column}")
    return (
        scored_df.filter("score < 0.5")
        .drop("n_matches", "density", "score")
        .toDF(*docs_df.columns)
    )


def learn_lexicon(
    docs_df: DataFrame,
    labels: DataFrame,
    *,
    base: Lexicon = COMMON_LEXICON,
    max_examples: int = 12_000,
    max_terms: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Extend `base` with words and stems, in any language, that are predictive of label 1.

    Training uses at most `max_examples` labelled rows, sampled by a hash of their id, and adds at
    most `max_terms` terms and `max_terms` exceptions. A term's weight is the fraction of its
    occurrences that are in toxic texts. Benign words that start with a learnt stem become
    exceptions. The threshold minimises errors on a 25% validation split, using terms learnt from
    the remaining examples.

    Labels with a null id or value are ignored. Each id yields one example, using its maximum label
    and its first text in sort order. Texts are deduplicated. Returns `base` unless both classes
    are present.
    """
    sample_df = (
        labels.select(
            named(id_column).alias("id"), named(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.max("label") > 0).alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts_df = docs_df.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    labelled_df = texts_df.join(broadcast(sample_df), "id")
    examples_df = _without_copies(
        labelled_df.groupBy("id", "toxic").agg(F.min("text").alias("text"))
    )
    examples_df = examples_df.withColumn("tuning", pmod("example", 4) == 0)
    term_usage_df, totals = _compute_term_usage(examples_df)

    trial_lexicon = _extend_lexicon(base, term_usage_df, totals, "trial", max_terms)
    validation_table = score_toxicity(
        examples_df.filter("tuning"), trial_lexicon, keep=["toxic"]
    ).toArrow()
    threshold = find_best_threshold(
        validation_table["density"].to_numpy(),
        validation_table["toxic"].to_numpy(),
        base,
    )
    return replace(
        _extend_lexicon(base, term_usage_df, totals, "all", max_terms),
        threshold=threshold,
    )


def _without_copies(labelled: DataFrame) -> DataFrame:
    """Deduplicate examples with MinHash, returning `example`, normalised `text` and `toxic`.

    Near-duplicates of a toxic text would otherwise make all of its words appear abusive.
    """
    spark = labelled.sparkSession
    normaliser = WorkerSingleton(spark, TextNormaliser)
    minhash = WorkerSingleton(spark, CirculantMinHash, _COPY_BANDS, _COPY_ROWS, 20)

    def normalise_and_hash(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        normalised = pa.array(normaliser.get().lines(decode_texts(texts)), pa.string())
        return normalised, minhash.get().band_keys(
            compute_shingle_sets(normalised, _COPY_SHINGLE_WORDS)
        )

    distinct_df = (
        labelled.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", xxhash64("text"))
        .repartition(spark.sparkContext.defaultParallelism, "example")
    )
    examples_df = checkpoint(
        map_column(
            distinct_df, "text", normalise_and_hash, "text string, bands array<long>"
        )
    )
    representatives_df = (
        examples_df.select("example", explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.min("example").alias("example"))
        .groupBy("example")
        .count()
        .filter(col("count") == _COPY_BANDS)
    )
    return examples_df.drop("bands").join(
        broadcast(representatives_df), "example", "left_semi"
    )


def _stems(word: Column) -> Column:
    stems = (
        when(
            F.length(word) >= length,
            concat(left(word, lit(length)), lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    )
    return array(*stems)


def _compute_term_usage(examples_df: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Return the frequency of each `term` in toxic and clean examples, and totals over all terms.

    Columns prefixed with `trial` exclude the validation (`tuning`) examples. Word counts are
    log-scaled within each text.
    """
    split_filters = {"all": lit(True), "trial": ~col("tuning")}
    label_filters = {"toxic": col("toxic"), "clean": ~col("toxic")}
    usage_columns = [
        f"{split}_{label}" for split in split_filters for label in label_filters
    ]
    toxic_example = when(col("toxic"), col("example"))
    words_df = (
        examples_df.repartition(
            examples_df.sparkSession.sparkContext.defaultParallelism, "example"
        )
        .withColumn("word", explode(F.split("text", " ")))
        .groupBy("example", "toxic", "tuning", "word")
        .agg((1 + log(count("*"))).alias("uses"))
        .groupBy("word")
        .agg(
            *(
                F.sum(
                    when(
                        split_filters[split] & label_filters[label], col("uses")
                    ).otherwise(0.0)
                )
                for split in split_filters
                for label in label_filters
            ),
            F.min(toxic_example),
            F.max(toxic_example),
        )
        .toDF("word", *usage_columns, "first", "last")
    )
    terms_df = (
        words_df.withColumn(
            "term", explode(array_append(_stems(col("word")), col("word")))
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in usage_columns),
            (F.min("first") < F.max("last")).alias("recurs"),
        )
    )
    return checkpoint_with_metrics(
        terms_df, **{name: F.sum(name) for name in usage_columns}
    )


def _extend_lexicon(
    base: Lexicon,
    term_usage_df: DataFrame,
    totals: dict[str, float],
    split: str,
    max_terms: int,
) -> Lexicon:
    toxic_column = f"{split}_toxic"
    clean_column = f"{split}_clean"
    if not totals[toxic_column] or not totals[clean_column]:
        return base
    toxic_freq = col(toxic_column)
    clean_freq = col(clean_column)
    base_rate = totals[toxic_column] / (totals[toxic_column] + totals[clean_column])
    rate_if_abusive = max(_USES_IN_TOXIC, (1 + base_rate) / 2)
    log_odds = (
        math.log(_ABUSIVE_TERMS)
        + toxic_freq * math.log(rate_if_abusive / base_rate)
        + clean_freq * math.log((1 - rate_if_abusive) / (1 - base_rate))
    )
    abusive_df = term_usage_df.filter(col("recurs") & (log_odds > 0)).orderBy(
        log_odds.desc(), "term"
    )
    weights = dict(
        abusive_df.limit(max_terms)
        .select("term", toxic_freq / (toxic_freq + clean_freq + 1))
        .collect()
    )

    learnt_terms_df = create_small_df(
        term_usage_df.sparkSession, [(term,) for term in weights], "stem string"
    )
    benign_df = (
        term_usage_df.filter(
            (clean_freq > toxic_freq) & ~col("term").endswith(STEM_WILDCARD)
        )
        .withColumn("stem", explode(_stems(col("term"))))
        .join(broadcast(learnt_terms_df), "stem", "left_semi")
        .select("term", clean_freq)
        .distinct()
        .orderBy(clean_freq.desc(), "term")
        .limit(max_terms)
    )
    exceptions = [*base.exceptions, *(row.term for row in benign_df.collect())]
    return replace(base, weights={**base.weights, **weights}, exceptions=exceptions)


def find_best_threshold(density: np.ndarray, toxic: np.ndarray, base: Lexicon) -> float:
    """Return the density threshold that minimises classification errors.

    Candidates are the geometric means of consecutive values among the example densities and the
    base threshold. Ties are broken by the widest margin. The base threshold is kept only if it has
    fewer errors than every other candidate, or if all examples belong to one class.
    """
    toxic = toxic.astype(bool)
    if toxic.all() or not toxic.any():
        return base.threshold
    unique_densities = np.unique(np.append(density[density > 0], base.threshold))
    candidates = np.append(
        np.sqrt(unique_densities[1:] * unique_densities[:-1]), base.threshold
    )
    margins = np.append(unique_densities[1:] / unique_densities[:-1], 1)
    false_negatives = np.searchsorted(np.sort(density[toxic]), candidates)
    true_negatives = np.searchsorted(np.sort(density[~toxic]), candidates)
    return float(
        candidates[np.lexsort([-margins, false_negatives - true_negatives])[0]]
    )
