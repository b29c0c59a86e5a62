"""A weighted lexicon of abusive terms and a matcher that handles obfuscated spellings."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, product

import ahocorasick
import numpy as np

from wiretally.llm.words import (
    CharacterTable,
    code_points,
    counts_to_offsets,
    segment_indices,
)

STEM_WILDCARD = "*"

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols mapped to the letters they replace. The digit 1 can mean either i
# or l, so it is left unchanged and matches both.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "1",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Common abusive terms in English. Terms that are often benign have lower weights.
COMMON_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "clown": 0.5,
    "cretin*": 1.0,
    "disgusting": 0.6,
    "dumb": 0.6,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "garbage": 0.4,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecil*": 1.0,
    "jerk": 0.6,
    "kill yourself": 2.0,
    "loser*": 0.8,
    "moron*": 1.0,
    "pathetic": 0.6,
    "scum*": 1.0,
    "shit*": 0.8,
    "shut up": 0.6,
    "stupid*": 0.8,
    "trash": 0.4,
    "ugly": 0.4,
    "worthless": 0.6,
}

# Allowlist of benign phrases that contain those terms.
COMMON_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "idiotyp*",
    "jerk chicken",
    "knee jerk",
    "losers bracket",
    "pathetic fallacy",
    "pond scum",
    "shitake",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "ugly duckling",
)

_SPACE = ord(" ")
_TEXT_END = ord("\n")
_DROPPED = 0
_COMBINING_ACCENTS = range(0x300, 0x370)
_MAX_SPELLING_VARIANTS = 64


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases and their `weights`. A trailing `*` matches any suffix.

    Only the longest of nested matches counts, and `exceptions` match with zero weight. A text
    whose match density equals `threshold` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.9

    def __post_init__(self) -> None:
        if self.threshold <= 0 or min(self.weights.values(), default=0) < 0:
            raise ValueError("the threshold must be positive, and no weight negative")


COMMON_LEXICON = Lexicon(COMMON_TERMS, COMMON_EXCEPTIONS)


class TextNormaliser:
    """Normalises case, homoglyphs and leetspeak, and removes invisible characters.

    Accents are preserved because they distinguish benign words from abusive ones in many languages.
    """

    def __init__(self) -> None:
        self._latin = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }
        self._fold = CharacterTable(self._fold_character)
        self._stood_for = np.zeros(ord("a"), np.int32)
        self._stood_for[code_points("".join(LEET_SUBSTITUTIONS))] = code_points(
            "".join(LEET_SUBSTITUTIONS.values())
        )

    def _fold_character(self, char: str) -> int:
        normalised = unicodedata.normalize("NFKC", char)
        normalised = (
            normalised if len(normalised) == 1 and char not in self._latin else char
        )
        category = unicodedata.category(normalised)
        if category in ("Cf", "Me") or ord(normalised) in _COMBINING_ACCENTS:
            return _DROPPED
        if category[0] in "LM":
            return ord(self._latin.get(normalised) or normalised.lower()[0])
        return ord(normalised) if normalised in LEET_SUBSTITUTIONS else _SPACE

    def points(self, texts: Sequence[str]) -> np.ndarray:
        """Return normalised code points, one line per text, with single spaces around words."""
        composed = [unicodedata.normalize("NFC", text) for text in texts]
        points = self._fold(code_points("".join(f" {text} \n" for text in composed)))
        points[counts_to_offsets([len(text) + 3 for text in composed])[1:] - 1] = (
            _TEXT_END
        )
        if not points.all():
            points = points[points != _DROPPED]
        self._replace_stand_ins(points)
        is_space = points == _SPACE
        return np.delete(points, 1 + np.flatnonzero(is_space[1:] & is_space[:-1]))

    def lines(self, texts: Sequence[str]) -> list[str]:
        """Return the normalised texts, with the digit 1 replaced by i."""
        normalised = _decode_code_points(self.points(texts)).replace("1", "i")
        return [line.strip() for line in normalised.split("\n")[:-1]]

    def _replace_stand_ins(self, points: np.ndarray) -> None:
        """Decode leetspeak in place: digits in runs next to a letter, symbols in runs before one.

        Trailing symbols and leading exclamation marks are treated as punctuation.
        """
        indices = np.flatnonzero((points > _SPACE) & (points < ord("a")))
        if not len(indices):
            return
        is_run_start = np.diff(indices, prepend=-1) > 1
        run_ids = np.cumsum(is_run_start) - 1
        after_letter = (points[indices[is_run_start] - 1] > _SPACE)[run_ids]
        before_letter = (points[indices[np.roll(is_run_start, -1)] + 1] > _SPACE)[
            run_ids
        ]
        leet_points = points[indices]
        is_digit = (leet_points >= ord("0")) & (leet_points <= ord("9"))
        is_letter = np.where(
            is_digit,
            after_letter | before_letter,
            before_letter & (after_letter | (leet_points != ord("!"))),
        )
        points[indices] = np.where(is_letter, self._stood_for[leet_points], _SPACE)


def _decode_code_points(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le")


class Matcher:
    """Matches all normalised terms in one pass over a batch using an Aho-Corasick automaton."""

    def __init__(self, weights: Mapping[str, float], exceptions: Sequence[str]) -> None:
        self._folding = TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        terms = {**weights, **dict.fromkeys(exceptions, 0.0)}
        patterns = {
            (
                f" {normalised}" if term.endswith(STEM_WILDCARD) else f" {normalised} "
            ): terms[term]
            for term, normalised in zip(terms, self._folding.lines(list(terms)))
            if normalised
        }
        for pattern, weight in patterns.items():
            for spelling in _spellings(pattern):
                self._automaton.add_word(spelling, (len(spelling), weight))
        self._automaton.make_automaton()

    def weigh(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count, match count and total match weight for each text."""
        points = self._folding.points(texts)
        offsets = np.concatenate([[0], np.flatnonzero(points == _TEXT_END) + 1])
        word_counts = (
            np.add.reduceat(points == _SPACE, offsets[:-1], dtype=np.int64) - 1
        )
        matches = (
            self._automaton.iter(_decode_code_points(points))
            if len(self._automaton)
            else ()
        )

        ends, weights = [], []
        for _, neg_end, weight in sorted(
            (end - length, -end, w) for end, (length, w) in matches
        ):
            if not ends or -neg_end > ends[-1]:
                ends.append(-neg_end)
                weights.append(weight)
        text_ids = segment_indices(offsets, np.array(ends, np.int64))
        match_counts = np.bincount(
            text_ids[np.array(weights) > 0], minlength=len(texts)
        )
        return (
            word_counts,
            match_counts,
            np.bincount(text_ids, weights, len(texts)).astype(float),
        )


def _spellings(pattern: str) -> list[str]:
    """Return the pattern and its variants with 1 replacing any of the last six i or l letters."""
    choices = (f"{char}1" if char in "il" else char for char in pattern)
    return [
        "".join(spelling)
        for spelling in islice(product(*choices), _MAX_SPELLING_VARIANTS)
    ]
