"""Sort the suffixes in a bucket-sorted batch using hash comparisons.

Prefix sums of a polynomial hash give a constant-time substring equality test. Binary search on that
test finds the longest common prefix of two suffixes, and the next byte determines their order, so each
comparison takes logarithmic time. A bottom-up mergesort vectorizes the comparisons across all buckets. The
result is verified against the raw bytes, and the sort is retried with a new base if a collision corrupted it.
"""

from collections.abc import Callable
from itertools import count

import numpy as np

from rollbook.llm.arrays import lengths_to_parent_indices, concat_ranges

MODULUS = (1 << 31) - 1
"""A prime small enough that the product of two residues fits in 64 bits."""


class PrefixHashes:
    """Compares suffixes of a byte string on their first `depth` bytes."""

    def __init__(self, data: np.ndarray, depth: int, base: int, modulus: int):
        self.data = data
        self.depth = depth
        self.modulus = modulus
        self.powers = np.ones(1, np.int64)
        while len(self.powers) < len(data):
            next_powers = (
                self.powers[: len(data) - len(self.powers)]
                * pow(base, len(self.powers), modulus)
                % modulus
            )
            self.powers = np.concatenate([self.powers, next_powers])
        self.sums = np.concatenate(
            [[0], np.cumsum(data * self.powers % modulus) % modulus]
        )

    def agreement(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[[np.ndarray | int], np.ndarray]:
        """Return a predicate for whether the substrings of a given length at `left` and `right` have equal hashes."""
        left_scale = self.powers[right]
        right_scale = self.powers[left]
        left_start_sum = self.sums[left]
        right_start_sum = self.sums[right]

        def hashes_match(length: np.ndarray | int) -> np.ndarray:
            difference = (self.sums[left + length] - left_start_sum) * left_scale
            difference -= (self.sums[right + length] - right_start_sum) * right_scale
            # In NumPy, floor division by a constant is several times faster than modulo.
            return difference // self.modulus * self.modulus == difference

        return hashes_match

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each suffix pair, capped at `depth`."""
        lengths = np.full(len(left), self.depth)
        mismatched = np.flatnonzero(~self.agreement(left, right)(self.depth))
        hashes_match = self.agreement(left[mismatched], right[mismatched])
        low = np.zeros_like(mismatched)
        high = np.full_like(mismatched, self.depth)
        while (high - low > 1).any():
            mid = (low + high) >> 1
            is_match = hashes_match(mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lengths[mismatched] = low
        return lengths

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each suffix at `left` is less than or equal to the one at `right`."""
        compare_offset = np.minimum(self.common_extensions(left, right), self.depth - 1)
        return self.data[left + compare_offset] <= self.data[right + compare_offset]


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes. Each suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, modulus: int = MODULUS):
        bases = (
            int(np.random.default_rng(attempt).integers(2, modulus))
            for attempt in count()
        )
        self._attempts = (PrefixHashes(data, depth, base, modulus) for base in bases)
        self._hashes = next(self._attempts)
        self._prefixes = np.ndarray(
            len(data) - depth + 1, f"S{depth}", data, strides=(1,)
        )

    def sort(
        self, suffixes: np.ndarray, is_bucket_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each bucket of `suffixes`, an array of start positions in which each bucket is contiguous.

        Return the permutation that produces the suffix array, and a mask of the sorted entries that share
        their first `depth` bytes with the previous entry in their bucket. Both are exact.
        """
        non_starts = np.flatnonzero(~is_bucket_start)
        while True:
            order = _mergesort(self._hashes, suffixes, np.flatnonzero(is_bucket_start))
            previous = suffixes[order[non_starts - 1]]
            current = suffixes[order[non_starts]]
            is_match = (
                self._hashes.common_extensions(previous, current) == self._hashes.depth
            )
            if self._verified(previous, current, is_match):
                matches_previous = np.zeros(len(suffixes), bool)
                matches_previous[non_starts] = is_match
                return order, matches_previous
            self._hashes = next(self._attempts)

    def _verified(
        self, previous: np.ndarray, current: np.ndarray, is_match: np.ndarray
    ) -> bool:
        prefixes = self._prefixes
        bytes_equal = (
            prefixes[previous[is_match]].tobytes()
            == prefixes[current[is_match]].tobytes()
        )
        return bytes_equal and bool(
            (prefixes[previous[~is_match]] < prefixes[current[~is_match]]).all()
        )


def _mergesort(
    hashes: PrefixHashes, suffixes: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the permutation that sorts each bucket, given the bucket offsets in `starts`."""
    order = np.arange(len(suffixes))
    sizes = np.diff(starts, append=len(suffixes))
    run_size = 1
    while (unsorted := sizes > run_size).any():
        starts, sizes = starts[unsorted], sizes[unsorted]
        merge_counts = (sizes + run_size - 1) // (2 * run_size)
        bucket_ids = lengths_to_parent_indices(merge_counts)
        mids = (
            starts[bucket_ids]
            + concat_ranges(np.zeros_like(merge_counts), merge_counts) * 2 * run_size
            + run_size
        )
        ends = np.minimum(mids + run_size, (starts + sizes)[bucket_ids])
        needs_merge = ~hashes.in_order(suffixes[order[mids - 1]], suffixes[order[mids]])
        _merge(hashes, suffixes, order, run_size, mids[needs_merge], ends[needs_merge])
        run_size *= 2
    return order


def _merge(
    hashes: PrefixHashes,
    suffixes: np.ndarray,
    order: np.ndarray,
    run_size: int,
    mids: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Merge each pair of sorted runs `[mid - run_size, mid)` and `[mid, end)` of `order` in place."""
    right = concat_ranges(mids, ends - mids)
    left_starts = np.repeat(mids - run_size, ends - mids)
    # For each entry in a right run, binary search for the number of left-run entries that precede it.
    num_preceding = np.zeros_like(right)
    for step in [*(run_size >> shift for shift in range(1, run_size.bit_length())), 1]:
        probes = order[left_starts + num_preceding + step - 1]
        num_preceding += step * hashes.in_order(
            suffixes[probes], suffixes[order[right]]
        )
    # Hash collisions could make the counts decrease. Force monotonicity so the result remains a permutation.
    num_preceding = np.maximum.accumulate(left_starts + num_preceding) - left_starts

    merged = concat_ranges(mids - run_size, ends - mids + run_size)
    left_entries = order[concat_ranges(mids - run_size, np.full_like(mids, run_size))]
    right_entries = order[right]
    order[merged] = -1
    order[right - run_size + num_preceding] = right_entries
    order[merged[order[merged] < 0]] = left_entries
