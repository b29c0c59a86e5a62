"""Canonicalise texts into templates and hash their sliding windows.

Templates replace numbers, names and units with typed slots. Names are detected by capitalisation,
so a duplicate with different casing produces a different template. Each text is therefore also
split into literal windows, which use the same tokens without slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wiretally.llm.bloom import probe_bloom_filter
from wiretally.llm.tasks import to_list_array
from wiretally.llm.words import (
    DIGIT,
    SIGN,
    HashSet,
    Tokeniser,
    counts_to_offsets,
    segment_indices,
    ngram_hashes,
)

FIXED, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Words treated as units when they follow a number, with or without a plural "s".
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yd yard mi mile acre hectare
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gallon
    sec second min minute h hr hour day week month year
    mph kph percent degree calorie watt kw volt
    cent penny pence dollar euro yen yuan rupee peso
"""
UNIT_SYMBOLS = "$ € £ ¥ ₹ ¢ % °"

# Words that are capitalised because they start a sentence, and must not be treated as names.
SENTENCE_OPENERS = """
    a after all also an and answer are as assume at before but by calculate can choose compute
    consider determine did do does during each every explain find first for from given he her his
    how if in is it its last later let my next no now of on our question she since so solve some
    suppose that the their then there these they this those to today was we were what when where
    which while who whose why will with write yes yesterday you your
"""

# `first` and `last` are token indices. `position` is a symbol index, so a multi-token slot counts
# as one. `kinds` and `values` hold each symbol's kind and the hash of its original tokens.
WINDOWS_SCHEMA = (
    "windows array<struct<window: bigint, position: int, first: int, last: int, "
    "kinds: array<tinyint>, values: array<bigint>>>"
)


@dataclass(frozen=True)
class _SymbolView:
    """Texts encoded as symbols, where symbol `i` spans tokens `firsts[i]:firsts[i + 1]`."""

    symbols: np.ndarray
    kinds: np.ndarray
    firsts: np.ndarray
    offsets: np.ndarray
    has_slots: bool


class Canonicaliser:
    """Extracts literal windows and template windows from batches of texts."""

    def __init__(self, width: int, min_fixed: int) -> None:
        self._width, self._min_fixed = width, min_fixed
        self._tokenise = Tokeniser()
        plurals = " ".join(f"{unit}s" for unit in UNIT_WORDS.split())
        self._numbers, self._units, self._signs, self._openers = (
            HashSet(self._tokenise([words]).hashes)
            for words in (
                NUMBER_WORDS,
                UNIT_WORDS + plurals,
                UNIT_SYMBOLS,
                SENTENCE_OPENERS,
            )
        )

    def item_windows(self, texts: Sequence[str]) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's windows and token count.

        A text shorter than the window width is treated as a single window.
        """
        views = self._views(texts)
        window_batches = []
        for view in views:
            widths = np.minimum(np.diff(view.offsets), self._width)
            for width in range(self._min_fixed, self._width + 1):
                hashes = ngram_hashes(view.symbols, width)
                starts = np.flatnonzero(
                    widths[segment_indices(view.offsets, np.arange(len(hashes)))]
                    == width
                )
                window_batches.append(
                    self._describe(views[0], view, width, starts, hashes[starts])
                )
        return _group_windows_by_text(window_batches, len(texts)), np.diff(
            views[0].offsets
        )

    def known_windows(
        self, texts: Sequence[str], bloom_filter: np.ndarray, widths: Sequence[int]
    ) -> pa.ListArray:
        """Return each text's windows whose hashes pass the Bloom filter."""
        views = self._views(texts)
        window_batches = []
        for view in views:
            for width in widths:
                hashes = ngram_hashes(view.symbols, width)
                starts = probe_bloom_filter(hashes, bloom_filter)
                window_batches.append(
                    self._describe(views[0], view, width, starts, hashes[starts])
                )
        return _group_windows_by_text(window_batches, len(texts))

    def _views(self, texts: Sequence[str]) -> tuple[_SymbolView, _SymbolView]:
        # Normalise ß to "ss", because it uppercases to "SS".
        tokens = self._tokenise([text.replace("ß", "ss") for text in texts])
        hashes, offsets = tokens.hashes, tokens.offsets
        kinds = np.zeros(len(hashes), np.int8)
        capitalised = np.flatnonzero(tokens.capitalised)
        kinds[np.delete(capitalised, self._openers.find(hashes[capitalised]))] = NAME
        kinds[tokens.kinds == DIGIT] = NUMBER
        kinds[self._numbers.find(hashes)] = NUMBER
        unit_candidates = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, offsets)
        kinds[unit_candidates[self._units.find(hashes[unit_candidates])]] = UNIT
        sign_indices = np.flatnonzero(tokens.kinds == SIGN)
        kinds[sign_indices[self._signs.find(hashes[sign_indices])]] = UNIT

        # Merge adjacent tokens of one kind into one slot, e.g. "Mary Ann", "3.5" or "twenty five".
        is_boundary = np.ones(len(hashes) + 1, bool)
        has_gap = tokens.starts[1:] - tokens.ends[:-1] > 1
        is_boundary[1:-1] = (kinds[1:] == FIXED) | (kinds[1:] != kinds[:-1]) | has_gap
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        symbol_kinds = kinds[boundaries[:-1]]
        symbols = ~hashes[boundaries[:-1]]
        slot_indices = np.flatnonzero(symbol_kinds)
        symbols[slot_indices] = symbol_kinds[slot_indices]
        return (
            _SymbolView(
                hashes, np.zeros_like(kinds), np.arange(len(hashes) + 1), offsets, False
            ),
            _SymbolView(
                symbols,
                symbol_kinds,
                boundaries,
                np.searchsorted(boundaries, offsets),
                True,
            ),
        )

    def _describe(
        self,
        literal_view: _SymbolView,
        view: _SymbolView,
        width: int,
        starts: np.ndarray,
        hashes: np.ndarray,
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return text indices and window structs for the windows at symbol indices `starts`.

        Excludes windows that cross a text boundary, and templates that have no slots or too few
        fixed words to be distinctive.
        """
        text_indices = segment_indices(view.offsets, starts)
        symbol_indices = starts[:, None] + np.arange(width)
        slot_counts = np.count_nonzero(view.kinds[symbol_indices], axis=1)
        is_valid = (starts + width <= view.offsets[text_indices + 1]) & (
            width - slot_counts >= self._min_fixed
        )
        is_valid &= (slot_counts > 0) == view.has_slots
        text_indices = text_indices[is_valid]
        symbol_indices = symbol_indices[is_valid].ravel()
        starts = starts[is_valid]

        # Hash only the last word of a name, as earlier words may be a title or start the sentence.
        token_ends = view.firsts[symbol_indices + 1]
        token_starts = np.where(
            view.kinds[symbol_indices] == NAME,
            token_ends - 1,
            view.firsts[symbol_indices],
        )
        prefix_sums = np.cumsum(
            np.concatenate([np.zeros(1, np.uint64), literal_view.symbols])
        )
        value_hashes = prefix_sums[token_ends] - prefix_sums[token_starts]
        window_offsets = width * np.arange(len(starts) + 1)
        fields = {
            "window": hashes[is_valid].view(np.int64),
            "position": starts - view.offsets[text_indices],
            "first": view.firsts[starts] - literal_view.offsets[text_indices],
            "last": view.firsts[starts + width]
            - literal_view.offsets[text_indices]
            - 1,
            "kinds": to_list_array(window_offsets, view.kinds[symbol_indices]),
            "values": to_list_array(window_offsets, value_hashes.view(np.int64)),
        }
        return text_indices, pa.record_batch(fields).to_struct_array()


def _group_windows_by_text(
    window_batches: Sequence[tuple[np.ndarray, pa.StructArray]], num_texts: int
) -> pa.ListArray:
    text_indices = np.concatenate([indices for indices, _ in window_batches])
    windows = pa.concat_arrays([batch for _, batch in window_batches]).take(
        np.argsort(text_indices, kind="stable")
    )
    return to_list_array(
        counts_to_offsets(np.bincount(text_indices, minlength=num_texts)), windows
    )
