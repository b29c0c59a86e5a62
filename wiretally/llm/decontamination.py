"""Detection of documents that leak benchmark items, even with different numbers, names or units.

`templates` splits both sides into n-gram windows, which are the key of a hash join. A size-bounded
Bloom filter prunes non-matching corpus windows before the join, so the benchmark can be any size.

Many items may share boilerplate, such as an instruction, that is also common in the corpus. If the
boilerplate covers too little of an item to count as a leak, it is compared only for documents that
also match another part of the item. This gives the same results while avoiding a cross product of
those documents and items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    zeroifnull,
)

from wiretally.llm.bloom import BloomFilter, bloom_filter_join
from wiretally.llm.tasks import (
    WorkerSingleton,
    document_key,
    keyed_rows,
    map_column,
    named,
)
from wiretally.llm.templates import FIXED, NAME, WINDOWS_SCHEMA, Canonicaliser
from wiretally.llm.words import decode_texts
from wiretally.operators.joins import Lookup, lookup_join
from wiretally.session import checkpoint

# A window is boilerplate if it occurs more than this many times in the benchmark.
BOILERPLATE_FREQUENCY_THRESHOLD = 8


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is leaked if a document covers at least `min_coverage` of its words, or at least
    `enough_words` words. Coverage is measured with windows of `window_words` words, or the whole
    item if it is shorter. A window needs at least `min_fixed_words` non-slot words, so an item with
    fewer is never reported.
    """

    window_words: int = 8
    min_fixed_words: int = 4
    min_coverage: float = 0.5
    enough_words: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.min_fixed_words <= self.window_words:
            raise ValueError("min_fixed_words must lie between 1 and window_words")

    def is_met(self, covered_words: Column, item_words: Column) -> Column:
        meets_word_threshold = covered_words >= self.enough_words
        return meets_word_threshold | (covered_words / item_words >= self.min_coverage)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item of `benchmark` (`item_id`, `text`).

    The output has the document id, `item_id`, `covered_words`, `coverage` (the fraction of the item
    covered) and `reparameterised` (whether any slot has a different value). Matching ignores case
    and punctuation. Template windows count only if their passage substitutes slots consistently: a
    repeated item value always has the same replacement, and distinct names stay distinct.

    Documents and items with null or empty text never match. Null ids are treated like any other id.
    Rows with the same id but different text are evaluated separately, and duplicate rows count
    once. Other columns are ignored. The result is empty if either input is empty.
    """
    leaks_df = _compute_leaks(docs, benchmark, rule, id_column, text_column)
    return leaks_df.select(col("key.id").alias(id_column), *leaks_df.columns[1:])


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Summarise the `find_leaks` results for every row of `docs`, including duplicates.

    The output has the document id, `contaminated`, the sorted `item_ids`, the maximum `coverage`
    (0 for clean documents) and whether any item was `reparameterised`.
    """
    summary_df = (
        _compute_leaks(docs, benchmark, rule, id_column, text_column)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    keys_df = docs.select(document_key(id_column, text_column).alias("key"))
    return lookup_join(keys_df, summary_df, "key", "left").select(
        col("key.id").alias(id_column),
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("coverage").alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents reported by `find_leaks` and return the remaining rows unchanged."""
    contaminated_keys_df = (
        _compute_leaks(docs, benchmark, rule, id_column, text_column)
        .select("key")
        .distinct()
    )
    keyed_df = keyed_rows(docs, id_column, text_column)
    return bloom_filter_join(keyed_df, contaminated_keys_df, "key", "left_anti").select(
        "row.*"
    )


def _compute_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    canonicaliser = WorkerSingleton(
        docs.sparkSession, Canonicaliser, rule.window_words, rule.min_fixed_words
    )
    item_windows = _build_item_window_lookup(benchmark, canonicaliser)
    widths = item_windows.totals["widths"] or [rule.window_words]
    bloom_filter = BloomFilter.of(
        item_windows.rows, col("window"), 8 * item_windows.totals["windows"]
    )
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom_filter.to_array())
    key = document_key(id_column, text_column)
    doc_windows_df = map_column(
        docs.select(key.alias("key"), named(text_column).alias("text")),
        "text",
        lambda texts: [
            canonicaliser.get().known_windows(
                decode_texts(texts), bloom_broadcast.value, widths
            )
        ],
        WINDOWS_SCHEMA,
        ["key"],
    ).select("key", inline("windows"))
    matches_df = _match_windows(
        doc_windows_df.drop("first", "last", "kinds"), item_windows, rule
    )

    covered_words = count_distinct("word")
    return (
        _consistent_passages(matches_df)
        .withColumn("word", explode("words"))
        .groupBy("key", "item", "item_words")
        .agg(
            covered_words.alias("covered_words"),
            F.max("changed").alias("reparameterised"),
        )
        .filter(rule.is_met(col("covered_words"), col("item_words")))
        .withColumn("coverage", col("covered_words") / col("item_words"))
        .selectExpr(
            "key", "item.id AS item_id", "covered_words", "coverage", "reparameterised"
        )
    )


def _build_item_window_lookup(
    benchmark: DataFrame, canonicaliser: WorkerSingleton[Canonicaliser]
) -> Lookup:
    windows_df = map_column(
        benchmark.select(
            document_key("item_id", "text").alias("item"), "text"
        ).distinct(),
        "text",
        lambda texts: canonicaliser.get().item_windows(decode_texts(texts)),
        f"{WINDOWS_SCHEMA}, item_words int",
        ["item"],
    ).select("item", "item_words", inline("windows"))
    return Lookup.measure(
        windows_df.withColumnsRenamed(
            {"position": "item_position", "values": "item_values"}
        ),
        windows=count("*"),
        widths=collect_set(size("kinds")),
    )


def _match_windows(
    windows: DataFrame, item_windows: Lookup, rule: LeakRule
) -> DataFrame:
    """Return the matching windows for each document and each item it may leak."""
    window_counts_df = item_windows.rows.groupBy("window").count()
    frequent_windows = Lookup.measure(
        window_counts_df.filter(col("count") > BOILERPLATE_FREQUENCY_THRESHOLD)
    )
    if not frequent_windows.size:
        return lookup_join(windows, item_windows, "window")
    windows = checkpoint(windows)
    boilerplate = _find_ignorable_boilerplate(
        lookup_join(item_windows.rows, frequent_windows, "window", "left_semi"), rule
    )
    informative_windows_df = item_windows.rows.join(
        boilerplate.rows, ["item", "window"], "left_anti"
    )
    matches_df = lookup_join(windows, informative_windows_df, "window")
    candidate_boilerplate_df = lookup_join(
        matches_df.select("key", "item").distinct(), boilerplate, "item"
    )
    return matches_df.unionByName(
        candidate_boilerplate_df.join(windows.distinct(), ["key", "window"])
    )


def _find_ignorable_boilerplate(boilerplate: DataFrame, rule: LeakRule) -> Lookup:
    """Return the boilerplate windows of items whose boilerplate alone cannot satisfy `rule`."""
    below_threshold_df = (
        boilerplate.withColumn("word", explode(sequence("first", "last")))
        .groupBy("item", "item_words")
        .agg(count_distinct("word").alias("stock_words"))
        .filter(~rule.is_met(col("stock_words"), col("item_words")))
    )
    return Lookup.measure(boilerplate.join(below_threshold_df, "item", "left_semi"))


def _consistent_passages(hits: DataFrame) -> DataFrame:
    """Return each consistent passage with the item `words` it covers and whether a slot `changed`.

    A passage groups either the literal or the template matches at one offset between a document and
    an item. It has at most one match per item position, which bounds the collected arrays.
    """
    slots_sql = (
        f"filter(arrays_zip(kinds, item_values, values), slot -> slot.kinds <> {FIXED})"
    )
    offset = col("position") - col("item_position")
    passages_df = (
        hits.withColumn("slots", expr(slots_sql))
        .groupBy("key", "item", "item_words", offset, size("slots") > 0)
        .agg(
            _collect_array_union(sequence("first", "last")).alias("words"),
            _collect_array_union("slots").alias("slots"),
        )
    )
    name_slots = F.filter("slots", lambda slot: slot["kinds"] == NAME)
    has_consistent_substitutions = _all_distinct(col("slots.item_values"))
    return passages_df.filter(
        has_consistent_substitutions & _all_distinct(name_slots["values"])
    ).withColumn("changed", col("slots.item_values") != col("slots.values"))


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)
