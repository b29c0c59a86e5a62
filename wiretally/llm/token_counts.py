"""Count byte-level BPE tokens without materialising them."""

from __future__ import annotations

import json
import string
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from wiretally.llm.tasks import WorkerSingleton, map_column
from wiretally.llm.vocabularies import read_vocabulary
from wiretally.llm.words import (
    WHITE_SPACE,
    WordCache,
    WordSpans,
    counts_to_offsets,
    text_bytes,
)

# The byte-level pre-tokenizer pattern. BPE merges apply only within the words it matches.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# All code points up to this one are assigned, so Unicode versions agree on which are letters.
_LAST_STABLE_CHAR = "\u0377"


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all) plus `n_bytes` and `n_tokens` for each full text.

    `tokenizer_path` identifies a byte-level BPE in the JSON format of the `tokenizers` library.
    Counts match that library's: no special tokens are added, and a special token in the text
    counts as one. No shuffle is required.

    Null and empty texts have counts of 0. Duplicate rows are preserved, other columns may contain
    nulls, and columns with the same name as an output are replaced. Empty input produces empty
    output.
    """
    merge_tables = _build_merge_tables(json.loads(read_vocabulary(tokenizer_path)))
    counter = WorkerSingleton(docs_df.sparkSession, TokenCounter, *merge_tables)
    added_schema = "n_bytes bigint, n_tokens bigint"
    return map_column(
        docs_df,
        text_column,
        lambda texts: counter.get().count(texts),
        added_schema,
        keep,
    )


def _build_merge_tables(
    config: Mapping,
) -> tuple[list[int], list[tuple[int, int, int]], list[str]]:
    """Return the byte token ids, (left, right, merged) rules in rank order, and special tokens."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens = config.get("added_tokens") or []
    unsupported = (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")))
        or any(
            token[flag]
            for token in special_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if unsupported:
        raise ValueError(
            "only a plain byte-level BPE without a normaliser can be counted"
        )
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return (
        [vocab[character] for character in _bytes_to_unicode()],
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        [token["content"] for token in special_tokens],
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: Latin-1 if visible, otherwise U+0100 onwards."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


class TokenCounter:
    """Counts tokens by splitting at guaranteed word boundaries and running BPE on cache misses."""

    def __init__(
        self,
        byte_symbols: list[int],
        merges: list[tuple[int, int, int]],
        special_tokens: list[str],
    ) -> None:
        self._byte_symbols = byte_symbols
        self._merged = [merged for _, _, merged in merges]
        self._end = max([*byte_symbols, *map(max, merges)]) + 1
        self._ranks: list[dict[int, int]] = [{} for _ in range(self._end + 1)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank

        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._pattern = regex.compile(WORD_PATTERN)
        self._cutter = ByteLevel(add_prefix_space=False)
        self._word_ends = _build_word_boundary_table(special_tokens)
        self._cache = WordCache(self._count_stretch)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, offsets = self._cache(WordSpans.cut(texts, self._word_ends))
        return np.diff(text_bytes(texts)[1]), np.diff(
            counts_to_offsets(counts)[offsets]
        )

    def _count_stretch(self, span: bytes) -> tuple[int]:
        parts = self._specials.split(span.decode(errors="replace"))
        token_count = len(parts) - 1
        for part in parts:
            for word in map(str.encode, self._words(part)):
                token_count += len(word) - self.count_merges(word)
        return (token_count,)

    def _words(self, text: str) -> list[str]:
        """Split text into words.

        Newer Unicode characters require the library's slower pre-tokenizer, since it may disagree
        with the regex on which of them are letters.
        """
        if text.isascii() or max(text) <= _LAST_STABLE_CHAR:
            return self._pattern.findall(text)
        return [
            text[start:end] for _, (start, end) in self._cutter.pre_tokenize_str(text)
        ]

    def count_merges(self, word: bytes) -> int:
        """Count the BPE merges in a word, applied lowest rank first, then leftmost first.

        The symbols form a doubly linked list between two sentinels. A heap holds the rank and
        position of each mergeable pair, and entries invalidated by a merge are skipped when
        popped. A word of n bytes therefore takes O(n log n) time.
        """
        ranks, merged = self._ranks, self._merged
        symbols = [self._end, *map(self._byte_symbols.__getitem__, word), self._end]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        pair_ranks = [
            ranks[left].get(right) for left, right in zip(symbols, symbols[1:])
        ]
        heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
        heapify(heap)
        merge_count = 0
        while heap:
            rank, pos = heappop(heap)
            if pair_ranks[pos] != rank:
                continue
            merge_count += 1
            symbol = symbols[pos] = merged[rank]
            pair_ranks[next_pos[pos]] = None
            left, right = prev_pos[pos], next_pos[next_pos[pos]]
            next_pos[pos], prev_pos[right] = right, pos
            rank = pair_ranks[left] = ranks[symbols[left]].get(symbol)
            if rank is not None:
                heappush(heap, (rank, left))
            rank = pair_ranks[pos] = ranks[symbol].get(symbols[right])
            if rank is not None:
                heappush(heap, (rank, pos))
        return merge_count


def _build_word_boundary_table(special_tokens: Sequence[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that form a word boundary in any context."""
    letters = list(string.ascii_letters.encode())
    spaces = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(WHITE_SPACE)] = True
    is_boundary[[space.encode()[-1] for space in spaces]] = False
    is_boundary[np.ix_(letters, sorted(set(range(128)) - set(letters)))] = True
    for token_bytes in map(str.encode, special_tokens):
        is_boundary[list(token_bytes[:-1]), list(token_bytes[1:])] = False
    return is_boundary
