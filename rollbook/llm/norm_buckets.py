"""Exact top-k inner product search over sparse vectors, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are bucketed by norm and processed in descending norm order. Each query has a score threshold
(`_bars`): its k-th best score so far. Three steps avoid scoring most query-vector pairs:

1. By Cauchy-Schwarz, a score is at most the product of the two norms. A query skips a bucket whose
   largest norm cannot reach its threshold, and the search ends once every query skips a bucket.
2. Within a bucket, partial scores are computed over the query's *focus* coordinates only. The residual
   coordinates' contribution is bounded by their maxima in the bucket and by both vectors' residual norms.
3. Candidate pairs that can still reach the threshold are scored exactly, using integer arithmetic.
"""

from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_by_size,
    concat_ranges,
)

# Non-focus coordinates may contribute at most this fraction of the score threshold.
_RESIDUAL_FRACTION = 0.25
# Bounds are computed as doubles, so relax them by a margin well above their rounding error.
_ROUNDING_MARGIN = 1 + 1e-9
_PRODUCTS_PER_BATCH = 1 << 20


class SparseVectors(NamedTuple):
    """Non-negative integer vectors in a CSR-like layout. Vector `n` has `sizes[n]` consecutive entries."""

    sizes: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray


class _Bucket:
    """Inverted index over a bucket of vectors, with entries sorted by coordinate and then by vector."""

    def __init__(self, vectors: SparseVectors, dimension: int):
        self.size = len(vectors.sizes)
        keys = vectors.coordinates.astype(
            np.int64
        ) * self.size + lengths_to_parent_indices(vectors.sizes)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = vectors.values[order]
        self.holders = np.bincount(vectors.coordinates, minlength=dimension)
        self.starts = lengths_to_offsets(self.holders)
        self.peaks = np.zeros(dimension, np.int64)
        np.maximum.at(self.peaks, vectors.coordinates, vectors.values)

    def at(self, coordinates: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the value for each (coordinate, row) pair, returning 0 where there is no entry."""
        keys = coordinates * self.size + rows
        positions = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[positions] == keys, self.values[positions], 0)


class BucketSearch:
    """Tracks each query's top `k` vectors by positive inner product, breaking ties by the smaller id (`name`).

    Each query's entries should be sorted by descending coordinate frequency, because the focus
    coordinates are taken from the end.
    """

    def __init__(
        self, queries: SparseVectors, dimension: int, k: int, id_dtype: np.dtype
    ):
        self._count = len(queries.sizes)
        self._dimension = dimension
        self._k = k
        self._owners = lengths_to_parent_indices(queries.sizes)
        self._weights = queries.values
        self._coordinates = queries.coordinates.astype(np.int64)
        self._lengths = np.sqrt(self._sum(self._owners, self._weights**2.0))
        self._bars = np.ones(self._count)
        self.best = np.empty(
            0, [("query", np.int64), ("score", np.int64), ("name", id_dtype)]
        )
        self.scored = 0
        """Number of pairs scored exactly so far."""

    def offer(self, ids: np.ndarray, norms: np.ndarray, vectors: SparseVectors) -> bool:
        """Search one bucket. Return False if its norms, and hence all smaller ones, are too small for every query."""
        is_active = self._lengths * norms.max() * _ROUNDING_MARGIN >= self._bars
        if not is_active.any():
            return False
        bucket = _Bucket(vectors, self._dimension)
        entries = np.flatnonzero(
            is_active[self._owners] & (bucket.peaks[self._coordinates] > 0)
        )
        queries, rows = self._survivors(bucket, norms, entries)

        candidates = np.empty(len(queries), self.best.dtype)
        candidates["query"], candidates["name"] = queries, ids[rows]
        candidates["score"] = self._scores(bucket, entries, queries, rows)
        self.scored += len(candidates)
        self._keep(
            candidates[candidates["score"] * _ROUNDING_MARGIN >= self._bars[queries]]
        )
        return True

    def _survivors(
        self, bucket: _Bucket, norms: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, row) pairs whose upper bound reaches the query's score threshold."""
        query_indices = self._owners[entries]
        coordinates = self._coordinates[entries]
        weights = self._weights[entries]
        max_products = weights * bucket.peaks[coordinates]
        prefix_sums = lengths_to_offsets(max_products)
        is_residual = (
            prefix_sums[1:] - prefix_sums[np.searchsorted(query_indices, query_indices)]
            <= _RESIDUAL_FRACTION * self._bars[query_indices]
        )
        residual_bounds = self._sum(query_indices, max_products * is_residual)
        query_residual_norms = np.sqrt(
            self._sum(query_indices, weights**2.0 * is_residual)
        )

        focus_entries = np.flatnonzero(~is_residual)
        partial_scores, focus_sq_norms = np.zeros((2, self._count, bucket.size))
        for batch in split_by_size(
            bucket.holders[coordinates[focus_entries]], _PRODUCTS_PER_BATCH
        ):
            batch_entries = focus_entries[batch]
            posting_counts = bucket.holders[coordinates[batch_entries]]
            positions = concat_ranges(
                bucket.starts[coordinates[batch_entries]], posting_counts
            )
            flat_indices = bucket.keys[positions] + np.repeat(
                (query_indices[batch_entries] - coordinates[batch_entries])
                * bucket.size,
                posting_counts,
            )
            values = bucket.values[positions].astype(float)
            np.add.at(
                partial_scores.ravel(),
                flat_indices,
                values * np.repeat(weights[batch_entries], posting_counts),
            )
            np.add.at(focus_sq_norms.ravel(), flat_indices, values * values)
        if bucket.size >= self._k:
            self._bars = np.maximum(
                self._bars,
                np.partition(partial_scores, -self._k)[:, -self._k] / _ROUNDING_MARGIN,
            )

        queries, rows = np.nonzero(
            partial_scores >= (self._bars / _ROUNDING_MARGIN - residual_bounds)[:, None]
        )
        row_residual_norms = np.sqrt(
            (norms[rows] ** 2 * _ROUNDING_MARGIN - focus_sq_norms[queries, rows]).clip(
                0
            )
        )
        is_candidate = (
            partial_scores[queries, rows]
            + query_residual_norms[queries] * row_residual_norms
        ) * _ROUNDING_MARGIN >= self._bars[queries]
        return queries[is_candidate], rows[is_candidate]

    def _scores(
        self,
        bucket: _Bucket,
        entries: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        sizes = np.bincount(self._owners[entries], minlength=self._count)
        offsets = lengths_to_offsets(sizes)
        scores = np.zeros(len(queries), np.int64)
        for batch in split_by_size(sizes[queries], _PRODUCTS_PER_BATCH):
            pair_indices = (
                lengths_to_parent_indices(sizes[queries[batch]]) + batch.start
            )
            batch_entries = entries[
                concat_ranges(offsets[queries[batch]], sizes[queries[batch]])
            ]
            np.add.at(
                scores,
                pair_indices,
                self._weights[batch_entries]
                * bucket.at(self._coordinates[batch_entries], rows[pair_indices]),
            )
        return scores

    def _keep(self, candidates: np.ndarray) -> None:
        if not len(candidates):
            return
        merged = np.concatenate([self.best, candidates])
        merged = merged[
            np.lexsort(
                (
                    *merged["name"].reshape(len(merged), -1).T[::-1],
                    -merged["score"],
                    merged["query"],
                )
            )
        ]
        ranks = np.arange(len(merged)) - np.searchsorted(
            merged["query"], merged["query"]
        )
        self.best, kth_best = merged[ranks < self._k], merged[ranks == self._k - 1]
        self._bars[kth_best["query"]] = kth_best["score"]

    def _sum(self, query_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(query_indices, values, self._count)
