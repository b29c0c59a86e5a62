"""The benchmark questions here are made up for the tests."""

from __future__ import annotations

from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    prose,
    words,
)
from tests.support.compare import assert_rows_equal, read_table_rows
from wiretally.llm import decontamination
from wiretally.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from wiretally.llm.queries import contamination_flags
from wiretally.session import create_small_df

QUESTION = (
    "{0} walks {2} {4} to the big market and {1} cycles {3} {4} to the old mill. "
    "How much further than {5} does {1} travel in {6} days?"
)
ORIGINAL = QUESTION.format("Ada", "Ben", 3, 12, "km", "Ada", 5)
PASSAGE = words(100, "passage")
ITEMS = [
    *[(1, ORIGINAL)] * 2,
    (2, " ".join(PASSAGE)),
    (3, "Wie groß ist diese Straße?"),
    (None, prose(10, "no id")),
    (4, "Too short"),
    (5, "1, 2, 3, 4, 5, 6, 7, 8, 9"),
    (6, None),
    (7, ""),
]


def create_benchmark_df(spark, items=ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string").coalesce(1)


def test_detects_only_copies_and_consistent_variants(spark):
    rows = [
        (1, f"{prose(50_000, 1)} Quiz {ORIGINAL} {prose(9, 2)}"),
        (2, ORIGINAL.upper().replace(" ", "\n ")),
        (
            3,
            QUESTION.format(
                "Mary Ann", "Li", "2.5", "twenty five", "miles", "Mary Ann", 1000
            ),
        ),
        (4, QUESTION.format("Cy", "Di", 4, 9, "km", "Ed", 2)),
        (5, QUESTION.format("Cy", "Cy", 4, 9, "km", "Cy", 2)),
        (6, " ".join(PASSAGE[30:50])),
        (7, " ".join(PASSAGE[30:49])),
        (8, " ".join([*PASSAGE[:40], "inserted", *PASSAGE[40:70], *PASSAGE[71:]])),
        (9, "ALSO: WIE GROSS IST DIESE STRASSE"),
        (10, "Too short: 9, 8, 7, 6, 5, 4, 3, 2, 1"),
        (11, "Wie groß ist"),
        (12, "diese Straße?"),
        *[(None, prose(10, "no id"))] * 2,
        (13, None),
        (14, ""),
    ]
    expected = [
        (1, 1, 28, 1.0, False),
        (2, 1, 28, 1.0, False),
        (3, 1, 28, 1.0, True),
        (6, 2, 20, 0.2, False),
        (8, 2, 99, 0.99, False),
        (9, 3, 5, 1.0, False),
        (None, None, 10, 1.0, False),
    ]
    assert_rows_equal(
        find_leaks(
            create_documents_df(spark, rows, "item_id", "key"),
            create_benchmark_df(spark),
        ),
        expected,
    )


def test_drops_only_contaminated_rows_without_broadcast(spark, as_if_large):
    clean = [(1, "same id, other text"), (None, "no id"), (2, None), (3, ""), (3, "")]
    contaminated = [(None, ORIGINAL), *((i % 9, ORIGINAL) for i in range(20))]
    docs = create_documents_df(spark, clean + contaminated, *CONFLICTING_COLUMN_NAMES)
    result_df = drop_contaminated(docs, create_benchmark_df(spark))
    assert result_df.dtypes == docs.dtypes
    assert_rows_equal(result_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean])


def test_common_phrase_counts_toward_overlap_without_join_fanout(spark, monkeypatch):
    phrase = prose(12, "instruction")
    candidate_pairs = []
    consistent_passages = decontamination._consistent_passages

    def spy_consistent_passages(hits):
        candidate_pairs.extend(
            map(tuple, hits.select("key.id", "item.id").distinct().collect())
        )
        return consistent_passages(hits)

    monkeypatch.setattr(
        decontamination, "_consistent_passages", spy_consistent_passages
    )
    items = [(i, f"{phrase} {prose(28, i)}") for i in range(30)]
    rows = [(i, f"{phrase} unrelated {prose(20, i)}") for i in range(100, 140)]
    rows += [
        (1, items[1][1]),
        (2, f"{prose(8, 2)} and then {phrase}"),
        (3, prose(8, 3)),
    ] * 2
    leaks_df = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows_equal(leaks_df, [(1, 1, 40, 1.0, False), (2, 2, 20, 0.5, False)])
    assert sorted(candidate_pairs) == [(1, 1), (2, 2), (3, 3)]


def test_variant_matches_all_items_with_same_template(spark):
    items = [
        (i, QUESTION.format("Ada", "Ben", i, 99, "km", "Ada", 98)) for i in range(12)
    ]
    docs = create_documents_df(
        spark, [(1, QUESTION.format("Cy", "Di", 40, 90, "miles", "Cy", 20))]
    )
    expected = [(1, item_id, 28, 1.0, True) for item_id, _ in items]
    assert_rows_equal(find_leaks(docs, create_benchmark_df(spark, items)), expected)


def test_empty_inputs_report_no_contamination(spark):
    assert (
        find_leaks(create_documents_df(spark, []), create_benchmark_df(spark)).collect()
        == []
    )
    flags_df = flag_contaminated(
        create_documents_df(spark, [(1, ORIGINAL)] * 2), create_benchmark_df(spark, [])
    )
    assert_rows_equal(flags_df, [(1, False, [], 0.0, False)] * 2)


def test_sample_flags_match_substring_search(spark, sample_tables):
    items = {
        row["item_id"]: row["text"].upper()
        for row in read_table_rows(sample_tables, "benchmark")
    }
    expected = []
    for row in read_table_rows(sample_tables, "documents"):
        text = row["text"].upper()
        matched_ids = sorted(item_id for item_id, item in items.items() if item in text)
        expected.append((row["doc_id"], bool(matched_ids), matched_ids))
    assert any(matched_ids for *_, matched_ids in expected)
    flags_df = contamination_flags(spark, sample_tables)
    assert_rows_equal(flags_df.select("doc_id", "contaminated", "item_ids"), expected)
