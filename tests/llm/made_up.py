"""Texts and tables that are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiretally.session import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Fragments that tokenizers often mishandle.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "b",
        "the",
        "ing",
        "'s",
        "'",
        "1",
        "23",
        ".",
        "é",
        "à",
        "ﬁ",
        "日本",
        "😀",
        "é",
    ),
    *(" ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "\0", "▁"),
    *("<|endoftext|>", "<|", "<s>", "<0x41>"),
]

# Column names that the operators and their joins use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "window",
    "is_kept",
    "count",
    "_key",
    "_salt",
    "_salts",
    "a.b",
    "c`d",
)


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    runs = [character * length for character in " a\n" for length in range(40)]
    return runs + [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(count)
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame, with each extra column holding its own name."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return df.select("*", *(lit(name).alias(name) for name in extra_columns))
