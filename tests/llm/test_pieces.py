from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.made_up import generate_edge_case_texts, create_documents_df, prose
from tests.support.compare import assert_rows_equal, read_table_rows
from wiretally.llm import pieces
from wiretally.llm.queries import PIECE_MODEL, piece_encodings
from wiretally.llm.transducer import parse_model
from wiretally.llm.vocabularies import read_vocabulary
from wiretally.session import create_small_df


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


def build_synthetic_model(
    model_type: int, byte_fallback: bool, normalize: bool
) -> bytes:
    """Build a serialized SentencePiece model whose ranks include ties and ignore merge order."""
    model = ModelProto()
    rng = random.Random(1)
    piece = ModelProto.SentencePiece
    if normalize:
        rules = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        model.normalizer_spec.precompiled_charsmap = model.normalizer_spec.FromString(
            rules
        ).precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = normalize
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    model.pieces.add(piece="<unk>", type=piece.UNKNOWN)
    model.pieces.add(piece="<s>", type=piece.CONTROL)
    model.pieces.add(piece="<|endoftext|>", type=piece.USER_DEFINED)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece.BYTE)
    for (
        text
    ) in "▁ a b t h e i n g é ▁a ab ba bab th he the ▁the ing ng gt 's s ' 123 eb".split():
        score = (
            -rng.randint(1, 6)
            if model_type == TrainerSpec.BPE
            else -rng.randint(64, 999) / 64
        )
        model.pieces.add(piece=text, score=score)
    return model.SerializeToString()


def test_sample_encodings_match_sentencepiece(spark, sample_tables, library):
    rows = read_table_rows(sample_tables, "documents")
    encoded = library.encode([row["text"] for row in rows])
    expected = [(row["doc_id"], ids, len(ids), True) for row, ids in zip(rows, encoded)]
    assert_rows_equal(piece_encodings(spark, sample_tables), expected)


def test_edge_case_encodings_match_sentencepiece_and_round_trip(spark, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "ab" * 20_000,
        prose(20_000, 1),
        *generate_edge_case_texts(1500),
    ]
    rows = [(i % 7 or None, text) for i, text in enumerate(texts)]
    encoded_df = pieces.encode(
        create_documents_df(spark, rows, "piece_ids", "other"), PIECE_MODEL
    )
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        decoded_text = (text or "").replace("▁", " ")
        expected.append(
            (doc_id, "other", ids, len(ids), decoded_text == (text or ""), decoded_text)
        )
    assert_rows_equal(pieces.decode(encoded_df, PIECE_MODEL), expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([0, 1, 2, 35, 131, 198, 229, 264, 28705], k=6) for _ in range(300)
    ]
    expected = [(ids, library.decode(ids)) for ids in id_lists]
    expected += [(None, ""), ([], ""), ([None, -1, 10**12], library.decode([0, 0, 0]))]
    df = create_small_df(
        spark, [(ids,) for ids, _ in expected], "piece_ids array<bigint>"
    )
    assert_rows_equal(pieces.decode(df.coalesce(1), PIECE_MODEL), expected)


@pytest.mark.parametrize(
    "settings",
    [
        (TrainerSpec.UNIGRAM, False, True),
        (TrainerSpec.UNIGRAM, True, False),
        (TrainerSpec.BPE, False, False),
        (TrainerSpec.BPE, True, False),
    ],
)
def test_unigram_and_bpe_codecs_match_sentencepiece(settings):
    model = build_synthetic_model(*settings)
    texts = generate_edge_case_texts(1500)
    codec = pieces.PieceCodec(parse_model(model))
    reference = SentencePieceProcessor(model_proto=model)
    expected = reference.encode(texts)
    assert codec.encode(texts).to_pylist() == expected
    assert codec.decode(pa.array(expected)) == [
        reference.decode(ids) for ids in expected
    ]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        parse_model(build_synthetic_model(TrainerSpec.WORD, False, False))


def test_empty_input_returns_no_rows(spark):
    encoded_df = pieces.encode(create_documents_df(spark, []), PIECE_MODEL)
    assert pieces.decode(encoded_df, PIECE_MODEL).collect() == []
