"""Exact substring deduplication: use suffix sorting to remove byte strings that occur in an earlier document.

Suffixes with a common prefix of `min_bytes` are adjacent in the corpus suffix array. The full array is
never materialized. Instead, suffixes are bucketed by properties of that prefix, so matching suffixes
share a bucket: its minimizer, the offset to that minimizer, and its first and last byte. Each bucket is
sorted by `suffix_sort`. A suffix with a unique minimizer needs no sorting and is not shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    mix64,
    hash_windows,
    iter_doubling_shifts,
)
from rollbook.llm.passages import HOT_KEY_THRESHOLD, Pieces, remove_repeated_spans
from rollbook.llm.suffix_sort import SuffixSorter


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller id.

    Substrings are matched on the original UTF-8 input and never cross document boundaries. The result has
    one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans as structs of `start` and `end`,
    and the remaining bytes in `kept`. That column is binary because a span may split a multi-byte character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, so duplicate
    rows get identical results. Rows with a null id are left intact and do not affect other rows. Very long texts
    are searched in full, in chunks. Other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    return remove_repeated_spans(
        docs, SuffixMatcher(min_bytes), crowd
    ).withColumnRenamed("n_tokens", "n_bytes")


@dataclass(frozen=True)
class _ByteTokens:
    data: bytes
    bounds: np.ndarray
    separator = b""

    @property
    def values(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        return pa.array(
            [
                self.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds duplicate substrings of `width` bytes as adjacent entries in a suffix array."""

    width: int
    within_documents = False

    def tokenize(self, texts: pa.Array) -> _ByteTokens:
        """Concatenate the texts into one byte buffer with document offsets."""
        contents = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return _ByteTokens(
            b"".join(contents), lengths_to_offsets(pc.binary_length(texts).to_numpy())
        )

    def pieces(self, tokens: _ByteTokens, offsets: np.ndarray) -> Pieces:
        """Anchor each window at its minimizer: the leftmost half-width substring with the smallest hash."""
        hashes = hash_windows(tokens.values, self.width // 2)
        packed = hashes & np.uint64(0xFFFFFFFF00000000)
        packed |= np.arange(len(hashes), dtype=np.uint64)
        for step in iter_doubling_shifts(self.width - self.width // 2 + 1):
            packed = np.minimum(packed[:-step], packed[step:])
        minimizers = packed.astype(np.int32)

        tail_lengths = np.minimum(np.diff(tokens.bounds), self.width - 1)
        invalid_starts = concat_ranges(tokens.bounds[1:] - tail_lengths, tail_lengths)
        minimizers[invalid_starts[invalid_starts < len(minimizers)]] = -1
        run_starts = np.flatnonzero(mark_run_starts(minimizers))
        anchors = minimizers[run_starts].astype(np.int64)
        run_lengths = np.diff(run_starts, append=len(minimizers))
        # Minimum hashes skew towards small values, so rehash them to get uniformly distributed keys.
        return Pieces(
            mix64(hashes[anchors]).view(np.int64), anchors, run_starts, run_lengths
        ).take(anchors >= 0)

    def window_keys(self, tokens: _ByteTokens) -> np.ndarray:
        """Hash the first `width` bytes of each suffix."""
        return hash_windows(tokens.values, self.width).view(np.int64)

    def equal_windows(
        self, tokens: _ByteTokens, pieces: Pieces
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sort suffixes within buckets and assign a group id to each run that shares its first `width` bytes."""
        suffixes = []
        is_bucket_start = []
        values = tokens.values
        minimizer_ids = np.cumsum(mark_run_starts(pieces.key)) << 16
        for anchor_offset, selected in pieces.by_lead():
            starts = pieces.anchor[selected] - anchor_offset
            bucket_keys = (
                minimizer_ids[selected]
                + values[starts] * np.int64(256)
                + values[starts + self.width - 1]
            )
            bucket_order = np.argsort(bucket_keys, kind="stable")
            suffixes.append(starts[bucket_order])
            is_bucket_start.append(mark_run_starts(bucket_keys[bucket_order]))
        suffixes = np.concatenate(suffixes)
        order, matches_previous = SuffixSorter(values, self.width).sort(
            suffixes, np.concatenate(is_bucket_start)
        )
        yield suffixes[order], np.cumsum(~matches_previous) - 1
