"""Shingling, circulant MinHash signatures, and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from wiretally.llm.tasks import to_list_array
from wiretally.llm.words import WordSpans, combine, counts_to_offsets, ngram_hashes

_SHINGLES_PER_CHUNK = 1024
_CELLS_PER_PRODUCT = 1 << 22


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer words produces a
    single shingle of all its words, and a text with no words produces an empty set.
    """
    words = WordSpans.between_spaces(texts)
    hashes = replace(
        words, data=np.frombuffer(words.data.tobytes().lower(), np.uint8)
    ).hashes()
    ngrams = ngram_hashes(hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            ordered = np.sort(ngrams[start : end - shingle_size + 1])
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        else:
            shingles = (
                [xxhash.xxh3_64_intdigest(hashes[start:end])] if start < end else []
            )
            shingle_sets.append(np.array(shingles, np.uint64))
    return shingle_sets


def miss_probability(similarity: float, bands: int, rows: int) -> float:
    """Return the probability that two sets with this Jaccard similarity match in no LSH band."""
    return (1 - similarity**rows) ** bands


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which computes a full signature from two permutations.

    Shingles are hashed into a universe of size 2**`universe_bits`. The first permutation removes
    any structure in the input. Coordinate k is the minimum over all shingles of the second
    permutation, circularly shifted by k. Each shingle's values are therefore contiguous in a
    single lookup table.
    """

    def __init__(
        self, bands: int, rows: int, universe_bits: int = 21, seed: int = 0
    ) -> None:
        self._bands = bands
        self._rows = rows
        self._shift = 64 - universe_bits
        rng = np.random.RandomState(seed)
        universe = np.arange(1 << universe_bits, dtype=np.int32)
        self.first = rng.permutation(universe)
        self.second = rng.permutation(universe)
        wrapped = np.resize(self.second, len(universe) + bands * rows)
        self._shifted = sliding_window_view(wrapped[1:], bands * rows)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        indices = self.first[shingles >> self._shift]
        min_hashes = self._shifted[indices[:_SHINGLES_PER_CHUNK]].min(axis=0)
        for offset in range(_SHINGLES_PER_CHUNK, len(indices), _SHINGLES_PER_CHUNK):
            chunk_hashes = self._shifted[indices[offset : offset + _SHINGLES_PER_CHUNK]]
            min_hashes = np.minimum(min_hashes, chunk_hashes.min(axis=0))
        return min_hashes

    def band_keys(self, shingle_sets: Sequence[np.ndarray]) -> pa.ListArray:
        """Return each set's LSH bucket keys, hashing each signature band with its band index."""
        signatures = np.array(
            [self.signature(s) for s in shingle_sets if len(s)], np.uint64
        )
        bands = signatures.reshape(-1, self._rows)
        keys = combine([np.arange(len(bands)) % self._bands, *bands.T]).view(np.int64)
        return to_list_array(
            counts_to_offsets([self._bands * bool(len(s)) for s in shingle_sets]), keys
        )


def build_jaccard_adjacency(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Build the adjacency matrix of set pairs whose Jaccard similarity is at least `threshold`.

    All pairs are compared, so the number of sets must be bounded. Intersection sizes are exact:
    they come from multiplying the binary incidence matrix of shared shingles by its transpose.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.concatenate(
        [[False], shingles[order[1:]] == shingles[order[:-1]], [False]]
    )
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    col_idx = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    num_cols = col_idx.max(initial=-1) + 1
    chunk_size = max(_CELLS_PER_PRODUCT // len(shingle_sets), 1)
    for offset in range(0, num_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_idx, [offset, offset + chunk_size]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, num_cols - offset)), np.float32
        )
        incidence[row_idx[chunk], col_idx[chunk] - offset] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def min_component_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component of a small graph.

    Nodes with the same label are treated as connected.
    """
    adjacency = adjacency | (labels[:, None] == labels)
    min_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for node in np.argsort(labels).tolist():
        frontier = adjacency[node] & unvisited
        while frontier.any():
            min_labels[frontier], unvisited[frontier] = labels[node], False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return min_labels
