from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import generate_edge_case_texts, create_documents_df, prose
from tests.support.compare import assert_rows_equal, read_table_rows
from wiretally.llm.queries import BYTE_TOKENIZER, document_token_counts
from wiretally.llm.token_counts import TokenCounter, count_tokens
from wiretally.llm.vocabularies import read_vocabulary


def reference_token_counts(texts: list[str | None]) -> list[tuple[int, int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_TOKENIZER))
    filled_texts = [text or "" for text in texts]
    encoded = tokenizer.encode_batch(filled_texts, add_special_tokens=False)
    return [
        (len(text.encode()), len(tokens)) for text, tokens in zip(filled_texts, encoded)
    ]


def test_sample_counts_match_reference_tokenizer(spark, sample_tables):
    rows = read_table_rows(sample_tables, "documents")
    counts = reference_token_counts([row["text"] for row in rows])
    expected = [
        (row["doc_id"], *count, count[1] > 1024) for row, count in zip(rows, counts)
    ]
    assert_rows_equal(document_token_counts(spark, sample_tables), expected)


def test_edge_case_counts_match_reference_tokenizer(spark):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "ab" * 30_000,
        prose(20_000, 1),
        *generate_edge_case_texts(1500),
    ]
    rows = [(i % 7 or None, text) for i, text in enumerate(texts)]
    counts_df = count_tokens(
        create_documents_df(spark, rows, "N_Tokens", "other"), BYTE_TOKENIZER
    )
    assert counts_df.columns == ["doc_id", "text", "other", "n_bytes", "n_tokens"]
    assert_rows_equal(
        counts_df,
        [(*row, "other", *n) for row, n in zip(rows, reference_token_counts(texts))],
    )


def test_counts_match_reference_tokenizer_across_unicode_versions(spark):
    code_points = [*range(0x3000), *range(0xA000, 0xAC00), *range(0x10000, 0x12000)]
    texts = [f"a{character}'s 1{character}'re" for character in map(chr, code_points)]
    counts_df = count_tokens(
        create_documents_df(spark, zip(code_points, texts)),
        BYTE_TOKENIZER,
        keep=["doc_id"],
    )
    assert_rows_equal(
        counts_df,
        [(cp, *count) for cp, count in zip(code_points, reference_token_counts(texts))],
    )


def test_merges_lowest_rank_first_then_leftmost():
    a, b, c = b"abc"
    counter = TokenCounter(
        list(range(256)), [(b, c, 256), (a, a, 257), (257, a, 258)], []
    )
    assert [counter.count_merges(word) for word in (b"", b"a", b"abc", b"aaa")] == [
        0,
        0,
        1,
        2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, []), BYTE_TOKENIZER).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_documents_df(spark, []), "word_bpe_49k.json")
