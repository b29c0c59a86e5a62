from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    prose,
    words,
)
from tests.support.compare import assert_rows_equal, run_duckdb_query
from wiretally.llm import buckets
from wiretally.llm.duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from wiretally.llm.minhash import (
    CirculantMinHash,
    compute_shingle_sets,
    build_jaccard_adjacency,
)
from wiretally.llm.queries import near_duplicate_components
from wiretally.llm.statements import load_sql


def reference_shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_duplicates(rows: list[tuple[int, str]], width: int) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(components[i]), i == min(components[i]))
        for i in shingles
    ]


def apply_random_edits(tokens: list[str], num_edits: int, seed: object) -> str:
    edited = list(tokens)
    positions = random.Random(str(seed)).sample(range(len(tokens)), num_edits)
    for i, word in zip(positions, words(num_edits, seed)):
        edited[i] = word
    return " ".join(edited)


def test_sample_components_match_reference_sql(spark, sample_tables):
    expected = run_duckdb_query(sample_tables, load_sql("near_duplicate_components"))
    assert_rows_equal(near_duplicate_components(spark, sample_tables), expected)


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=8, rows=3, universe_bits=14)
    shingles = compute_shingle_sets(pa.array([prose(1500, 1)]), 5)[0]
    positions = minhash.first[shingles >> 50]
    expected = [
        np.roll(minhash.second, -shift)[positions].min() for shift in range(1, 25)
    ]
    assert minhash.signature(shingles).tolist() == expected
    assert sorted(minhash.first) == sorted(minhash.second) == list(range(1 << 14))


def test_signature_agreement_approximates_jaccard_similarity():
    tokens = words(900, 1)
    minhash = CirculantMinHash(bands=200, rows=5)
    left, right = compute_shingle_sets(
        pa.array([" ".join(tokens[:600]), " ".join(tokens[300:])]), 5
    )
    agreement = np.mean(minhash.signature(left) == minhash.signature(right))
    assert agreement == pytest.approx(1 / 3, abs=0.05)
    assert SimilarityConfig().bands == 32


def test_blockwise_jaccard_adjacency_is_exact(monkeypatch):
    monkeypatch.setattr("wiretally.llm.minhash._CELLS_PER_PRODUCT", 300)
    texts = [apply_random_edits(words(70, 0), seed % 3, seed) for seed in range(30)]
    shingle_sets = [reference_shingles(text, 4) for text in texts]
    expected = [
        [5 * len(a & b) >= 4 * len(a | b) for a in shingle_sets] for b in shingle_sets
    ]
    assert (
        build_jaccard_adjacency(
            compute_shingle_sets(pa.array(texts), 4), Fraction(4, 5)
        ).tolist()
        == expected
    )


def test_large_buckets_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "PART_LOAD", 4 * buckets.TEXT_LOAD)
    chain_words = words(200, "chain")
    borderline_words = words(104, "border")
    texts = [
        apply_random_edits(words(120, "tight"), seed % 5, seed) for seed in range(120)
    ]
    texts += [apply_random_edits(words(150, "loose"), 2, seed) for seed in range(40)]
    texts += [f"{prose(60, 'passage')} {prose(25, seed)}" for seed in range(60)]
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 100, 5)]
    texts += [
        " ".join(part)
        for part in (borderline_words, borderline_words[:84], borderline_words[21:])
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, rows)),
        brute_force_duplicates(rows, 5),
    )


LONG_DOCUMENT_WORDS = words(50_000, "long")
EDGE_CASE_ROWS = {
    (1, None): (0, 1, True),
    (2, ""): (0, 2, True),
    (3, " \n"): (0, 3, True),
    (4, "Two WORDS"): (1, 4, True),
    (5, "two\twords "): (1, 4, False),
    (None, "two words"): (1, 4, False),
    (None, "no id"): (1, None, True),
    (5, "É"): (1, 5, True),
    (6, "é"): (1, 6, True),
    (7, " ".join(LONG_DOCUMENT_WORDS)): (49_996, -8, False),
    (-8, apply_random_edits(LONG_DOCUMENT_WORDS, 100, 1)): (49_996, -8, True),
}
DUPLICATE_ROWS = [(4, "Two WORDS"), (5, "two\twords ")]


def test_assigns_components_to_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *DUPLICATE_ROWS]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows, "key", "component_id")
    )
    assert_rows_equal(result_df, [(row[0], *EDGE_CASE_ROWS[row]) for row in rows])


def test_keeps_one_row_per_component_without_broadcast(spark, as_if_large):
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *DUPLICATE_ROWS * 6], *CONFLICTING_COLUMN_NAMES
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row, (*_, is_kept) in EDGE_CASE_ROWS.items()
            if is_kept
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
