"""SentencePiece encoding and decoding of DataFrame columns. See `transducer` for the algorithm."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wiretally.llm.tasks import WorkerSingleton, to_list_array, map_column
from wiretally.llm.transducer import Model, Normaliser, Segmenter, parse_model
from wiretally.llm.vocabularies import read_vocabulary
from wiretally.llm.words import (
    WordCache,
    WordSpans,
    counts_to_offsets,
    decode_texts,
    text_bytes,
)

_ESCAPED_BYTES_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs_df: DataFrame,
    model_path: str,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each row's full text into `piece_ids`, retaining the `keep` columns (default: all).

    `model_path` points to a `sentencepiece` unigram or BPE model. The ids match that library's
    output, without BOS or EOS tokens. Ties between unigram paths go to the one with the longer
    last piece. `n_pieces` is the number of ids, and `round_trips` indicates whether decoding them
    reproduces the text. It is false if normalisation changes the text or the text contains U+2581,
    the model's whitespace marker. No shuffle is required.

    Null and empty texts produce no ids and round-trip. Duplicate rows are preserved, other columns
    may contain nulls, and columns with the same name as an output column are overwritten. Empty
    input produces an empty DataFrame.
    """
    codec = WorkerSingleton(
        docs_df.sparkSession, PieceCodec, parse_model(read_vocabulary(model_path))
    )

    def encode_batch(column: pa.Array) -> tuple[pa.Array, pa.Array, list[bool]]:
        texts = decode_texts(column)
        ids = codec.get().encode(texts)
        return (
            ids,
            ids.value_lengths(),
            list(map(str.__eq__, codec.get().decode(ids), texts)),
        )

    output_schema = "piece_ids array<int>, n_pieces bigint, round_trips boolean"
    return map_column(docs_df, text_column, encode_batch, output_schema, keep)


def decode(
    df: DataFrame,
    model_path: str,
    *,
    ids_column: str = "piece_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each row's piece ids into `text`, retaining the `keep` columns (default: all).

    A null or empty list decodes to an empty string. Control pieces produce no output, a null or
    out-of-range id decodes as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD. Rows
    and other columns are handled as in `encode`.
    """
    codec = WorkerSingleton(
        df.sparkSession, PieceCodec, parse_model(read_vocabulary(model_path))
    )
    return map_column(
        df, ids_column, lambda ids: [codec.get().decode(ids)], "text string", keep
    )


class PieceCodec:
    """Encodes and decodes batches using the transducer and its inverse.

    If two bytes are never adjacent in any piece, every path has a boundary between them. The
    shortest path is therefore the concatenation of the shortest paths of the segments between
    these boundaries. Segments repeat, so their paths are cached.
    """

    def __init__(self, model: Model) -> None:
        self._unknown_id = model["unknown_id"]
        self._normalise = Normaliser(model)
        segmenter = Segmenter(model)
        self._paths = WordCache(lambda segment: segmenter.encode(segment.decode()))

        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        piece_bytes = [b""] * model["size"]
        self._starts_with_mark = np.zeros(model["size"], bool)
        strip_leading_space = model["leading_space"] or model["squeeze_spaces"]
        for piece, piece_id in model["ids"].items():
            piece_bytes[piece_id] = piece.encode()
            self._starts_with_mark[piece_id] = strip_leading_space and piece.startswith(
                " "
            )
        for first, second in {pair for s in piece_bytes for pair in zip(s, s[1:])}:
            self._cuts[first, second] = False
        for byte, piece_id in model["byte_ids"].items():
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[self._unknown_id] = model["unknown_text"].encode()
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        normalised = pa.array(
            [self._normalise(text) for text in texts], pa.large_string()
        )
        ids, offsets = self._paths(WordSpans.cut(normalised, self._cuts))
        if (is_unknown := ids == self._unknown_id).any():
            # Collapse consecutive unknown characters into a single piece.
            keep_mask = np.concatenate(
                [[True], ~(is_unknown[1:] & is_unknown[:-1]), [True]]
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = counts_to_offsets(keep_mask)[offsets]
        return to_list_array(offsets, ids)

    def decode(self, id_lists: pa.Array) -> list[str]:
        id_lists = id_lists.cast(pa.list_(pa.int64()))
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, piece_starts = text_bytes(self._spellings.take(ids))
        if (is_control := np.diff(piece_starts) == 0).any():
            data = _break_utf8_at(data, piece_starts[1:][is_control])

        starts = piece_starts[offsets[:-1]]
        ends = piece_starts[offsets[1:]]
        non_empty_rows = np.flatnonzero(starts < ends)
        first_ids = ids[
            np.searchsorted(piece_starts, starts[non_empty_rows], "right") - 1
        ]
        starts[non_empty_rows] += self._starts_with_mark[first_ids]
        return [
            _decode_utf8(data[start:end].tobytes()) for start, end in zip(starts, ends)
        ]


def _break_utf8_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a copy of `data` with any UTF-8 sequence that spans one of `positions` invalidated."""
    result = data.copy()
    positions = positions[positions < len(data)]
    result[positions[data[positions] & 0xC0 == 0x80]] = 0xFF
    return result


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return _ESCAPED_BYTES_PATTERN.sub("\N{REPLACEMENT CHARACTER}", escaped)
