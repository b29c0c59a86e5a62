"""Size-bounded Bloom filters for pruning non-matching rows before a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from wiretally.operators.joins import Lookup, lookup_join
from wiretally.session import checkpoint

# A filter has between 2**17 and 2**21 64-bit words (1 to 16 MB).
PLACE_BITS = (17, 21)

# Beyond this many keys, even the largest filter has a false positive rate of about 50%.
MOST_KEYS = 32 << PLACE_BITS[1]

_NUM_PROBES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a DataFrame of 64-bit words.

    The high `bits` bits of a hash give the index (`place`) of a `word`, and the low bits select
    the bit positions within that word.
    """

    words: DataFrame
    bits: int

    @classmethod
    def of(cls, rows: DataFrame, hashes: Column, target_words: int) -> BloomFilter:
        index_bits = int(np.clip(target_words.bit_length(), *PLACE_BITS))
        by_word_index = rows.groupBy(_place(hashes, index_bits).alias("place"))
        return cls(
            by_word_index.agg(bit_or(_build_bit_mask(hashes)).alias("word")), index_bits
        )

    def split(self, rows: DataFrame, hashes: Column) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        words_df = broadcast(checkpoint(self.words).toDF("_place", "_word"))
        probed_df = rows.join(
            words_df, _place(hashes, self.bits) == col("_place"), "left"
        )
        might_contain = (
            col("_word")
            .bitwiseAND(_build_bit_mask(hashes))
            .eqNullSafe(_build_bit_mask(hashes))
        )
        return tuple(
            probed_df.filter(condition).drop("_place", "_word")
            for condition in (might_contain, ~might_contain)
        )

    def to_array(self) -> np.ndarray:
        """Collect the filter into a dense array of words for `probe_bloom_filter`."""
        words = self.words.toArrow()
        bitset = np.zeros(1 << self.bits, np.int64)
        bitset[words["place"].to_numpy()] = words["word"].to_numpy()
        return bitset.view(np.uint64)


def probe_bloom_filter(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    words = bitset.take((hashes >> 65 - len(bitset).bit_length()).view(np.int64))
    indices = np.flatnonzero(words != 0)
    for probe in range(_NUM_PROBES):
        indices = indices[
            words[indices] >> (hashes[indices] >> 6 * probe & 63) & 1 == 1
        ]
    return indices


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame | Lookup, on: str, how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` with a Bloom prefilter, for wide rows that mostly have no match.

    The join key must have the same type on both sides. If the lookup is too large to broadcast, a
    Bloom filter of its keys is broadcast instead, and only rows that pass it are shuffled. Left and
    anti joins then require an extra scan of `rows`.
    """
    sized_lookup = lookup if isinstance(lookup, Lookup) else Lookup.measure(lookup)
    if sized_lookup.is_small or (num_keys := sized_lookup.rows.count()) > MOST_KEYS:
        return lookup_join(rows, sized_lookup, on, how)
    hashes = xxhash64(on)
    non_null_df = sized_lookup.rows.dropna(subset=on)
    candidates_df, unmatched_df = BloomFilter.of(
        non_null_df, hashes, num_keys // 4
    ).split(rows, hashes)
    joined_df = lookup_join(candidates_df, sized_lookup, on, how)
    # Spark optimises a join with an empty relation into an empty result or a projection,
    # depending on the join type.
    return joined_df.union(unmatched_df.join(sized_lookup.rows.limit(0), on, how))


def _place(hashes: Column, index_bits: int) -> Column:
    return shiftrightunsigned(hashes, 64 - index_bits)


def _build_bit_mask(hashes: Column) -> Column:
    bit_positions = (
        shiftright(hashes, 6 * probe).bitwiseAND(63) for probe in range(_NUM_PROBES)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), bit.cast("int"))
        for bit in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
