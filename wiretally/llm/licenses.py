"""Detection of licence texts and notices at any position in a document.

Templates are grouped into size classes. For each class, the text is split into sliding windows with
50% overlap, so any template-length passage fits entirely within one window. MinHash LSH retrieves
candidate templates for each window, which are then verified by exact shingle containment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wiretally.llm.license_templates import COMMON_TEMPLATES, Template
from wiretally.llm.tasks import WorkerSingleton, map_column
from wiretally.llm.words import (
    HashSet,
    Tokeniser,
    combine,
    mix64,
    segment_indices,
    concat_ranges,
    ngram_hashes,
    decode_texts,
)

SHINGLE_WORDS = 3
BAND_ROWS = 2

# Templates are sent to every worker, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 20_000_000


@dataclass(frozen=True)
class MatchRule:
    """A template matches if a window contains at least `min_containment` of its distinct shingles.

    Templates with at most `whole_up_to` shingles must match in full, since they may differ from
    another licence by one word. Bands are sized for a false negative rate of at most `miss_rate`.
    """

    min_containment: float = 0.7
    whole_up_to: int = 12
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.min_containment <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_containment and miss_rate must lie between 0 and 1")

    def needed(self, n_shingles: int) -> int:
        required_fraction = (
            1 if n_shingles <= self.whole_up_to else self.min_containment
        )
        return math.ceil(round(required_fraction * n_shingles, 9))

    def bands(self, n_shingles: int, window_size: int) -> int:
        """Return the band count needed for the least similar window that still matches."""
        similarity = self.needed(n_shingles) / (
            window_size + n_shingles - self.needed(n_shingles)
        )
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(similarity**BAND_ROWS))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    rule: MatchRule = MatchRule(),
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus the sorted `licenses` found in each text.

    `matches` lists each match in text order, with its `license`, template `containment` and
    zero-based character offsets `start` and `end` (exclusive). Case, punctuation and line breaks
    are ignored. When matches mostly overlap, the one with the highest count of matched minus
    missing shingles is kept, and ties go to the earlier template. No shuffle is required.

    Null and empty texts produce empty lists. Duplicate rows are preserved, other columns may
    contain nulls, and existing columns with an output column's name are overwritten. Empty input
    returns an empty DataFrame.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates may hold at most {MAX_TEMPLATE_CHARACTERS} characters"
        )
    word_counts = np.diff(Tokeniser()([text for _, text in templates]).offsets)
    if word_counts.min(initial=SHINGLE_WORDS) < SHINGLE_WORDS:
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    scanner = WorkerSingleton(
        docs.sparkSession, LicenseScanner, list(map(tuple, templates)), astuple(rule)
    )

    def scan_batch(batch: pa.Array) -> tuple[list, list]:
        matches = scanner.get().scan(decode_texts(batch))
        return [
            sorted({match[0] for match in text_matches}) for text_matches in matches
        ], matches

    result_schema = (
        "licenses array<string>, "
        "matches array<struct<license: string, containment: double, start: bigint, end: bigint>>"
    )
    return map_column(docs, text_column, scan_batch, result_schema, keep)


class _Match(NamedTuple):
    """A match that sorts best first. `shingles` holds the batch positions of matched shingles."""

    shortfall: int
    template: int
    shingles: list[int]
    containment: float


class LicenseScanner:
    """Matches licence templates against batches of texts."""

    def __init__(self, templates: Sequence[tuple[str, str]], rule: tuple) -> None:
        self._tokenise = Tokeniser()
        self._names = [name for name, _ in templates]
        by_stride: dict[int, dict[int, np.ndarray]] = {}
        for template_id, (_, text) in enumerate(templates):
            shingles = ngram_hashes(self._tokenise([text]).hashes, SHINGLE_WORDS)
            stride = 1 << (len(shingles) - 1).bit_length()
            by_stride.setdefault(stride, {})[template_id] = np.unique(shingles)
        self._classes = [
            _SizeClassIndex(*item, MatchRule(*rule)) for item in by_stride.items()
        ]
        shingle_sets = [
            shingles for members in by_stride.values() for shingles in members.values()
        ]
        self._known = HashSet(np.concatenate([np.empty(0, np.uint64), *shingle_sets]))

    def scan(self, texts: Sequence[str]) -> list[list[tuple[str, float, int, int]]]:
        tokens = self._tokenise(texts)
        shingles = ngram_hashes(tokens.hashes, SHINGLE_WORDS)
        hits = self._known.find(shingles)
        offsets = tokens.offsets
        matches = [
            m for index in self._classes for m in index.matches(shingles, offsets, hits)
        ]

        results = [[] for _ in texts]
        covered_positions = set()
        for match in sorted(matches):
            first = match.shingles[0]
            last = match.shingles[-1]
            if 2 * len(covered_positions.intersection(match.shingles)) <= len(
                match.shingles
            ):
                covered_positions.update(match.shingles)
                text_id = segment_indices(offsets, first)
                span = (tokens.starts[first], tokens.ends[last + SHINGLE_WORDS - 1])
                start, end = (int(pos - tokens.text_starts[text_id]) for pos in span)
                results[text_id].append(
                    (self._names[match.template], match.containment, start, end)
                )
        return [
            sorted(text_matches, key=lambda match: match[2:])
            for text_matches in results
        ]


class _SizeClassIndex:
    """An LSH index of templates with more than `stride` / 2 and at most `stride` shingles."""

    def __init__(
        self, stride: int, templates: dict[int, np.ndarray], rule: MatchRule
    ) -> None:
        self._stride, self._rule = stride, rule
        self._templates = {
            template_id: set(shingles.tolist())
            for template_id, shingles in templates.items()
        }
        self._known = HashSet(np.concatenate(list(templates.values())))
        self._least_needed = min(
            rule.needed(len(shingles)) for shingles in templates.values()
        )
        self._bands = max(
            rule.bands(len(shingles), 2 * stride) for shingles in templates.values()
        )
        self._seeds = mix64(
            np.arange(1, self._bands * BAND_ROWS + 1, dtype=np.uint64)
        ) | np.uint64(1)

        keys = np.concatenate(
            [self._band_keys(shingles) for shingles in templates.values()]
        )
        order = np.argsort(keys)
        self._keys, self._owners = (
            keys[order],
            np.repeat(list(templates), self._bands)[order],
        )
        self._indexed = HashSet(keys)

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        chunks = (
            shingles[start : start + 256, None]
            for start in range(0, len(shingles), 256)
        )
        signature = np.min(
            [(chunk * self._seeds).min(axis=0) for chunk in chunks], axis=0
        )
        return combine(signature.reshape(BAND_ROWS, -1))

    def matches(
        self, shingles: np.ndarray, offsets: np.ndarray, hits: np.ndarray
    ) -> Iterator[_Match]:
        hits = hits[self._known.find(shingles[hits])]
        for start, stop in self._windows(offsets, hits):
            window = shingles[start:stop]
            for template_id in self._retrieve(window):
                template = self._templates[template_id]
                hashes = window.tolist()
                overlap = len(template.intersection(hashes))
                if overlap >= self._rule.needed(len(template)):
                    positions = [
                        i for i, value in enumerate(hashes, start) if value in template
                    ]
                    yield _Match(
                        len(template) - 2 * overlap,
                        template_id,
                        positions,
                        overlap / len(template),
                    )

    def _windows(self, offsets: np.ndarray, hits: np.ndarray) -> list[list[int]]:
        """Return the windows with enough shingle `hits` to match. The rest need no signature."""
        text_ids = np.tile(segment_indices(offsets, hits), 2)
        text_starts = offsets[text_ids]
        text_ends = offsets[text_ids + 1] - SHINGLE_WORDS + 1
        positions = np.maximum(np.concatenate([hits, hits - self._stride]), text_starts)
        starts, unique_indices = np.unique(
            positions - (positions - text_starts) % self._stride, return_index=True
        )
        stops = np.minimum(starts + 2 * self._stride, text_ends[unique_indices])
        hit_counts = np.searchsorted(hits, stops) - np.searchsorted(hits, starts)
        return np.column_stack([starts, stops])[
            hit_counts >= self._least_needed
        ].tolist()

    def _retrieve(self, window: np.ndarray) -> set[int]:
        keys = self._band_keys(window)
        keys = keys[self._indexed.find(keys)]
        starts, stops = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        return set(self._owners[concat_ranges(starts, stops - starts)].tolist())
