"""Vectorised word tokenisation and hashing for batches of texts.

Ragged arrays are stored flat with `offsets`: segment `i` is `flat[offsets[i]:offsets[i + 1]]`.
Null texts are treated as empty strings.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
SEPARATOR, LETTER, DIGIT, SIGN = range(4)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
# Names of the scripts that are written without spaces, where each character counts as a token.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the columns into one hash per row. The result depends on column order."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= _HASH_MULTIPLIER
        combined += column
    return mix64(combined)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[starts[i], starts[i] + counts[i])` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the ragged array segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every word n-gram, including those that cross text boundaries."""
    count = max(len(hashes) - n + 1, 0)
    return combine([hashes[i : i + count] for i in range(n)])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [text.decode(errors="replace") for text in _to_binary(texts).to_pylist()]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    binary = _to_binary(texts)
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _to_binary(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary()).fill_null(b"")


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in `data`. `offsets` groups the spans by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        data, bounds = text_bytes(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        starts, ends = _find_runs(in_word, in_word[1:] != in_word[:-1], bounds)
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @classmethod
    def cut(cls, texts: pa.Array, split_table: np.ndarray) -> WordSpans:
        """Split between adjacent bytes `a` and `b` where `split_table[a, b]`, keeping all bytes."""
        data, bounds = text_bytes(texts)
        edges = _find_boundaries(
            split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:]), bounds
        )
        return cls(data, edges[:-1], edges[1:], np.searchsorted(edges, bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunk = chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(first_chunk + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for pos in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - pos
            chunk = chunks[self.starts[pending] + pos] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.pick(pending)), np.uint64
        )
        return hashes

    def pick(self, indices: np.ndarray) -> list[bytes]:
        data = self.data.tobytes() if len(indices) else b""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end] for start, end in spans]


def _find_boundaries(breaks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    is_edge = np.empty(bounds[-1] + 1, bool)
    is_edge[1:-1] = breaks
    is_edge[bounds] = True
    return np.flatnonzero(is_edge)


def _find_runs(
    mask: np.ndarray, breaks: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    edges = _find_boundaries(breaks, bounds)
    run_indices = np.flatnonzero(mask[edges[:-1]])
    return edges[run_indices], edges[run_indices + 1]


class CharacterTable:
    """Lazy lookup table that maps a function over code points, calling it once per character."""

    def __init__(self, func: Callable[[str], int]) -> None:
        self._rule = func
        self._table = np.full(sys.maxunicode + 1, -1, "<i4")

    def __call__(self, points: np.ndarray) -> np.ndarray:
        values = self._table.take(points)
        if values.min(initial=0) >= 0:
            return values
        uncached = np.flatnonzero(np.bincount(points[values < 0]))
        self._table[uncached] = [self._rule(chr(point)) for point in uncached]
        return self._table.take(points)


@dataclass(frozen=True)
class Tokens:
    """Letter runs, digit runs and single symbols. Positions are character offsets in the batch."""

    hashes: np.ndarray
    kinds: np.ndarray
    capitalised: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray


class Tokeniser:
    """Extracts tokens with case-insensitive hashes. Punctuation and whitespace are delimiters."""

    def __init__(self) -> None:
        self._describe = CharacterTable(_encode_char_properties)

    def __call__(self, texts: Sequence[str]) -> Tokens:
        bounds = counts_to_offsets([len(text) for text in texts])
        properties = self._describe(code_points("".join(texts)))
        kinds = (properties >> 17).astype(np.uint8)
        breaks = (kinds[1:] != kinds[:-1]) | (kinds[1:] == SIGN)
        starts, ends = _find_runs(kinds != SEPARATOR, breaks, bounds)
        offsets = np.searchsorted(starts, bounds)
        folded = WordSpans(
            properties.astype("<u2").view(np.uint8), 2 * starts, 2 * ends, offsets
        )
        capitalised = (properties[starts] & ~properties[ends - 1] & 1 << 16).astype(
            bool
        )
        return Tokens(
            folded.hashes(), kinds[starts], capitalised, starts, ends, offsets, bounds
        )


def _encode_char_properties(character: str) -> int:
    """Pack the character class (bits 17+), uppercase flag (bit 16) and case-folded code (0-15)."""
    category = unicodedata.category(character)
    is_unspaced = category == "Lo" and unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPTS
    )
    if is_unspaced or category == "Sc" or character in "%°":
        kind = SIGN
    else:
        kind = {"L": LETTER, "M": LETTER, "N": DIGIT}.get(category[0], SEPARATOR)
    folded = ord(character.casefold()[0])
    return kind << 17 | character.isupper() << 16 | folded % 0xFFFF


class WordCache:
    """Fixed-size, direct-mapped cache of `compute` results, keyed by word hash."""

    def __init__(
        self, compute: Callable[[bytes], Sequence[int]], slot_bits: int = 22
    ) -> None:
        self._compute = compute
        self._shift = 64 - slot_bits
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._pool = np.zeros(2 << slot_bits, np.int32)
        self._used = 0

    def __call__(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened results and per-text offsets. Each word's result must be non-empty."""
        hashes = words.hashes()
        entries = self._slots.take((hashes >> self._shift).astype(np.intp))
        misses = np.flatnonzero((entries["hash"] != hashes) | (entries["count"] == 0))
        keys, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        results = [self._compute(word) for word in words.pick(misses[first_idx])]

        inserts = np.empty(len(keys), self._slots.dtype)
        bounds = self._used + counts_to_offsets([len(result) for result in results])
        inserts["hash"], inserts["start"], inserts["count"] = (
            keys,
            bounds[:-1],
            np.diff(bounds),
        )
        entries[misses] = inserts[inverse]
        new_values = np.fromiter(chain.from_iterable(results), np.int32)
        if bounds[-1] <= len(self._pool):
            pool, self._used = self._pool, bounds[-1]
            pool[bounds[0] : bounds[-1]] = new_values
            self._slots[keys >> self._shift] = inserts
        else:
            pool = np.concatenate([self._pool[: self._used], new_values])
            self._slots["count"], self._used = 0, 0
        values = pool[concat_ranges(entries["start"], entries["count"])]
        return values, counts_to_offsets(entries["count"])[words.offsets]


class HashSet:
    """Immutable set of 64-bit hashes, optimised for lookups that mostly miss."""

    _SHIFT = 64 - 18

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = np.sort(hashes)
        self._occupied = np.zeros(1 << 64 - self._SHIFT, bool)
        self._occupied[hashes >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that are in the set."""
        candidates = np.flatnonzero(
            self._occupied.take((hashes >> self._SHIFT).view(np.int64))
        )
        nearest = self._hashes.take(
            np.searchsorted(self._hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]
