from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import prose
from tests.support.compare import collect_tuples
from wiretally.llm.tasks import map_column
from wiretally.llm.words import HashSet, Tokeniser, WordCache, WordSpans, decode_texts


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab \t\n\v\x1cé\0", max_size=90), min_size=1, max_size=6
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    spans = WordSpans.between_spaces(pa.array(["before", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    actual = spans.pick(np.arange(len(spans.starts)))
    assert actual == sum(expected, [])
    assert np.diff(spans.offsets).tolist() == list(map(len, expected))
    hashes = spans.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    texts = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(WordSpans.between_spaces(pa.array(texts)).hashes())) == 100


def test_cache_returns_correct_results_after_overflow():
    cache = WordCache(list, slot_bits=6)
    for seed in range(20):
        texts = [prose(seed, seed % 3), "", prose(5, 1)]
        values, offsets = cache(WordSpans.between_spaces(pa.array(texts)))
        decoded = [
            bytes(chunk.tolist()).decode() for chunk in np.split(values, offsets[1:-1])
        ]
        assert decoded == [text.replace(" ", "") for text in texts]


def test_tokens_ignore_case_and_punctuation_and_respect_text_boundaries():
    tokens = Tokeniser()(["Élan, $12x 日本", "", "ÉLAN"])
    assert tokens.offsets.tolist() == [0, 6, 6, 7]
    assert tokens.capitalised.tolist() == [True] + [False] * 6
    assert HashSet(tokens.hashes[:1]).find(tokens.hashes).tolist() == [0, 6]


def test_map_column_preserves_edge_case_columns_and_handles_invalid_utf8(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS x, 3 AS x, NULL AS N, string(x'61ff') AS TEXT"
    )
    mapped_df = map_column(
        df, "text", lambda texts: [decode_texts(texts)], "text string"
    )
    assert mapped_df.columns == ["a.b", "x", "x", "N", "text"]
    assert collect_tuples(mapped_df.toDF(*"abcde")) == [(1, 2, 3, None, "a�")]
    with pytest.raises(ValueError, match="no column"):
        map_column(df, "missing", list, "n int")
