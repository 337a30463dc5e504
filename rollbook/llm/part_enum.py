"""PartEnum signatures for shingle sets, based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins".

Sets that meet a Jaccard threshold have similar sizes and a small Hamming distance. Sets are bucketed into
size bands, and each pair is matched in the band of its smaller set. For each band, shingles are
hash-partitioned into *groups* of three *parts*. Each pair of parts in a group produces a signature: the
hash of the set's elements in those parts. One differing element changes at most two of a group's three
signatures, so changing all three takes two. The number of groups exceeds half the maximum Hamming distance
of a similar pair, so such a pair always shares a signature.

The extra groups allow prefix filtering: a set only needs enough of its rarest signatures to guarantee a
match. This prunes signatures that cover only boilerplate or empty parts.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    Words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    hash_windows,
)

_NUM_PARTS = 3
_COUNT_BITS = 30


class ShingleSets(NamedTuple):
    """64-bit hashes of each text's distinct shingles, concatenated in text order."""

    shingles: np.ndarray
    sizes: np.ndarray


class Signatures(NamedTuple):
    """Signatures for a batch of sets. An *entry* is a (set, size band) pair."""

    keys: np.ndarray
    """One row of signatures per group, concatenated in entry order."""
    groups: np.ndarray
    """Number of groups in each entry."""
    sets: np.ndarray
    """Set index of each entry."""
    differences: np.ndarray
    """Maximum Hamming distance between each entry and a similar set that it must match in its band."""

    @property
    def owners(self) -> np.ndarray:
        """Set index of each element of the flattened `keys`."""
        return np.repeat(self.sets, self.groups * _NUM_PARTS)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for matching sets of `shingle_words`-word shingles with Jaccard similarity >= `threshold`."""

    shingle_words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """ASCII-lowercase and shingle the texts. A text shorter than a shingle yields one, or none if it has no words."""
        words = Words.of(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        offsets = words.bounds + np.arange(len(words.bounds)) * (self.shingle_words - 1)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()

        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        shingles = hash_windows(padded_hashes, self.shingle_words)[
            concat_ranges(offsets[:-1], shingle_counts)
        ]
        text_indices = lengths_to_parent_indices(shingle_counts)
        is_first = ~pd.Index(shingles ^ mix64(text_indices)).duplicated()
        return ShingleSets(
            shingles[is_first],
            np.bincount(text_indices[is_first], minlength=len(texts)),
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Generate each set's signatures for its own size band and every band that could hold a smaller similar set."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        non_empty = np.flatnonzero(sets.sizes)
        min_band = _get_size_band(-(-sets.sizes[non_empty] * numerator // denominator))
        max_band = _get_size_band(sets.sizes[non_empty])
        set_indices = np.repeat(non_empty, max_band - min_band + 1)
        bands = concat_ranges(min_band, max_band - min_band + 1)
        sizes = sets.sizes[set_indices]
        band_max_sizes = (2 << bands) - 1

        max_distance_as_smaller = (
            np.minimum(sizes, band_max_sizes) * (denominator - numerator) // numerator
        )
        max_distance_as_larger = (
            (sizes + band_max_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        # Correctness needs half a group per differing element; add 25% plus two groups of slack for prefix filtering.
        num_groups = (
            band_max_sizes * (denominator - numerator) // numerator
        ) * 5 // 8 + 3

        shingles = sets.shingles[
            concat_ranges(lengths_to_offsets(sets.sizes)[set_indices], sizes)
        ]
        part_indices = (shingles >> np.uint64(32)).view(np.int64) * np.repeat(
            num_groups * _NUM_PARTS, sizes
        ) >> 32
        part_hashes = np.zeros(num_groups.sum() * _NUM_PARTS, np.uint64)
        np.add.at(
            part_hashes,
            np.repeat(lengths_to_offsets(num_groups)[:-1] * _NUM_PARTS, sizes)
            + part_indices,
            shingles,
        )
        part_hashes = part_hashes.reshape(-1, _NUM_PARTS)

        pair_hashes = part_hashes + np.roll(part_hashes, 1, axis=1)
        position_salts = mix64(
            concat_ranges(bands << 40, num_groups * _NUM_PARTS) + 1
        ).reshape(-1, _NUM_PARTS)
        keys = mix64(pair_hashes + position_salts).view(np.int64)
        return Signatures(
            keys,
            num_groups,
            set_indices,
            np.where(
                sizes <= band_max_sizes, max_distance_as_smaller, max_distance_as_larger
            ),
        )

    def is_similar(self, intersection_size, size_a, size_b):
        """Check the Jaccard threshold using exact arithmetic. Accepts scalars, arrays or columns."""
        return (
            intersection_size * self.threshold.denominator
            >= (size_a + size_b - intersection_size) * self.threshold.numerator
        )


def mark_prefix_signatures(signatures: Signatures, counts: np.ndarray) -> np.ndarray:
    """Return a mask over the flattened keys that selects enough of each entry's rarest keys to guarantee a match.

    `counts` holds each key's corpus frequency. All sets use the same key ordering, and each prefix in a
    similar pair contains a shared key, so the rarest shared key is in both prefixes.
    """
    frequency = np.minimum(counts, (1 << _COUNT_BITS) - 1).reshape(-1, _NUM_PARTS)
    ranks = (frequency << 63 - _COUNT_BITS) | (
        signatures.keys & (1 << 63 - _COUNT_BITS) - 1
    )
    # In rank order, a group's first and last keys each add one to the differences needed to change the whole prefix.
    group_rank_bounds = np.column_stack(
        [np.minimum.reduce(list(ranks.T)), np.maximum.reduce(list(ranks.T))]
    )
    by_entry = zip(
        np.split(group_rank_bounds, lengths_to_offsets(signatures.groups)[1:-1]),
        signatures.differences,
    )
    rank_cutoffs = [
        np.partition(entry_bounds, max_distance, axis=None)[max_distance]
        for entry_bounds, max_distance in by_entry
    ]
    return ranks.ravel() <= np.repeat(
        np.array(rank_cutoffs, np.int64), signatures.groups * _NUM_PARTS
    )


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band `b` covers `2 ** b <= size < 2 ** (b + 1)`."""
    return np.frexp(sizes)[1].astype(np.int64) - 1
