"""All insults and their disguises here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest

from tests.llm.made_up import create_documents_df, prose, words
from tests.support.compare import assert_rows_equal, collect_dicts, read_table_rows
from wiretally.llm import toxicity
from wiretally.llm.lexicon import COMMON_LEXICON, TextNormaliser, Lexicon, Matcher
from wiretally.llm.queries import toxicity_scores
from wiretally.llm.toxicity import (
    find_best_threshold,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from wiretally.session import create_small_df


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You  IDIOT!!!", "you idiot"),
        ("іdіοt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot idiot"),
        ("1d10t $tup!d l0$3r", "idiot stupid loser"),
        ("id​io­t i̶diot", "idiot idiot"),
        ("idiot$$$ !idiot 2024 $5", "idiot idiot"),
        ("Año año\nano", "año año ano"),
        ("", ""),
    ],
)
def test_normalises_obfuscated_text(text, folded):
    assert TextNormaliser().lines(["1", text, "x"]) == ["", folded, "x"]


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("trash trash", 2),
        ("trashy ashtrash", 0),
        ("a trash can, you trash", 1),
        ("idiots idiotic", 20),
        ("idiotype", 0),
        ("utter trash", 100),
        ("1oser 1d10t", 1010),
        ("ioser ldiot", 0),
    ],
)
def test_only_outermost_whole_word_matches_add_weight(text, weight):
    terms = {"trash": 1, "idiot*": 10, "utter trash": 100, "loser": 1000}
    matcher = Matcher(terms, ["trash can", "idiotyp*"])
    assert matcher.weigh(["utter", text, "can"])[2].tolist() == [0, weight, 0]


def test_scores_edge_case_rows_by_match_density(spark):
    def compute_expected_scores(match_count: int, word_count: int) -> tuple:
        density = 2 * match_count / math.sqrt(1 + word_count / 1000)
        return match_count, density, density / (density + 1)

    rows = [
        (1, None),
        (None, ""),
        (2, "a fool"),
        (2, "a fool"),
        (3, prose(99_999, 1) + " f00l"),
    ]
    expected = [
        (0, 0.0, 0.0),
        (0, 0.0, 0.0),
        compute_expected_scores(1, 2),
        compute_expected_scores(1, 2),
        compute_expected_scores(1, 100_000),
    ]
    docs_df = create_documents_df(spark, rows, "score", "_text")
    lexicon = Lexicon({"fool": 2}, threshold=1)
    scored_df = score_toxicity(docs_df, lexicon, keep=["doc_id", "score"])
    assert_rows_equal(
        scored_df, [(row[0], *values) for row, values in zip(rows, expected)]
    )
    assert_rows_equal(
        drop_toxic(docs_df, lexicon),
        [(*r, "score", "_text") for r in rows if r[0] != 2],
    )


def test_handles_empty_tables_and_lexicons(spark):
    labels_df = create_small_df(spark, [], "doc_id bigint, toxic int")
    assert learn_lexicon(create_documents_df(spark, []), labels_df) == COMMON_LEXICON
    assert drop_toxic(create_documents_df(spark, [])).collect() == []
    assert Matcher({}, []).weigh(["any text"])[2].tolist() == [0]


def test_learns_stems_but_ignores_words_from_near_duplicate_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(60, i) + " grumbold" * (i < 3)) for i in range(300)]
    for i in range(300, 330):
        insults = " ".join(f"grumb{suffix}" for suffix in rng.sample("aeiuxyz", 4))
        rows.append((i, f"{prose(60, i)} {insults}"))
    rows += [(i, f"{prose(300, 'copied')} grumba grumbe {i}x") for i in range(330, 360)]
    labels = [(i, int(i >= 300)) for i in range(360)] + [(None, 1), (1, None), (300, 0)]
    lexicon = learn_lexicon(
        create_documents_df(
            spark, [*rows, rows[0], (5, None), (None, "x")], "toxic", "id"
        ),
        create_small_df(spark, labels, "doc_id bigint, toxic int"),
    )
    matcher = Matcher(lexicon.weights, lexicon.exceptions)
    texts = ["grumbq grumbw", "grumbold grumbold", " ".join(words(300, "copied"))]
    assert (matcher.weigh(texts)[2] >= lexicon.threshold).tolist() == [
        True,
        False,
        False,
    ]


def test_duplicate_doc_ids_do_not_inflate_training_sample(spark, monkeypatch):
    sampled_texts = []
    original_deduplicate = toxicity._without_copies

    def deduplicate_spy(labelled_df):
        sampled_texts.extend(row.text for row in labelled_df.collect())
        return original_deduplicate(labelled_df)

    monkeypatch.setattr(toxicity, "_without_copies", deduplicate_spy)
    same_id_texts = [prose(20, i) for i in range(50)]
    other_text = prose(20, "other")
    docs_df = create_documents_df(
        spark, [*((1, text) for text in [None, *same_id_texts]), (2, other_text)]
    )
    labels_df = create_small_df(spark, [(1, 0), (2, 0)], "doc_id bigint, toxic int")
    learn_lexicon(docs_df, labels_df, max_examples=2)
    assert sorted(sampled_texts) == sorted([min(same_id_texts), other_text])


def test_threshold_is_midpoint_of_best_gap():
    density = np.array([0, 1.0, 4.0, 9.0])
    base_lexicon = Lexicon({}, threshold=0.25)
    assert find_best_threshold(density, np.array([0, 1, 1, 1]), base_lexicon) == 0.5
    assert find_best_threshold(density, np.array([0, 0, 0, 1]), base_lexicon) == 6


def test_meets_recall_and_precision_targets_on_held_out_documents(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(tables_dir, "labels")
    }
    rows = collect_dicts(toxicity_scores(spark, tables_dir))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    outcomes = [
        (labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    # About 5% of the sample's toxic labels are on junk text with no abusive words, which limits recall.
    assert true_positives / (true_positives + false_negatives) >= 0.9
    assert true_positives / (true_positives + false_positives) >= 0.95
