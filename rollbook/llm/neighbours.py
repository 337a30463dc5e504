"""Approximate nearest neighbour search by collision counting.

Based on Huang et al., "Query-aware locality-sensitive hashing" (2015). Each hash table is a sorted random
projection of all vectors. A vector *collides* with a query in a table if it falls in a window centred
on the query's projection. Nearby vectors collide in most tables, so those whose collision count reaches
a threshold are scored exactly. Widening the windows is equivalent to rehashing at a larger radius
("virtual rehashing"). The search stops when the current `k` nearest neighbours are within the radius.

Vectors are hash-partitioned into blocks, which are searched in passes of increasing size. Each query's
k-th best score so far bounds its search radius in the next pass, so later passes score fewer
candidates. The block hash includes the id, so many identical vectors do not cause skew.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.workspace import materialize_as_table

_PASS_GROWTH_FACTOR = 4
_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH_FACTOR = 1.4
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Index configuration. More `projections` mean fewer candidates to score at the same recall."""

    projections: int = 64
    half_width: float = 1.5
    """Half-width of the collision window, as a multiple of the search radius."""
    recall: float = 0.97
    """Probability that a vector exactly at the search radius reaches the collision threshold."""
    block_rows: int = 16_384
    block_queries: int = 4_096
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to be scored exactly."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        count_dist = NormalDist(
            self.projections * collision_prob,
            math.sqrt(self.projections * collision_prob * (1 - collision_prob)),
        )
        return max(1, round(count_dist.inv_cdf(1 - self.recall)))

    def directions(self, dimension: int) -> np.ndarray:
        """Return one direction per row, orthogonal where possible to reduce the variance of collision counts."""
        rng = np.random.default_rng(self.seed)
        rank = min(dimension, self.projections)
        bases = [
            np.linalg.qr(rng.normal(size=(dimension, rank)))[0].T
            for _ in range(0, self.projections, rank)
        ]
        return np.concatenate(bases)[: self.projections] * math.sqrt(dimension)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: CollisionCountingConfig = CollisionCountingConfig(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's approximate top `k` by cosine similarity.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact, and ties are
    broken by the smaller id. A query never matches its own id or a vector of a different dimension, and
    gets fewer than `k` rows only if there are too few candidates. Rows are excluded if the id is null, or
    the vector is null, empty, all zeros or has a null or non-finite component. With duplicate ids, each
    id pair appears once with its highest score. If either input is empty, so is the result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_vector_blocks = max(math.ceil(vectors.count() / config.block_rows), 1)
    num_query_blocks = math.ceil(queries.count() / config.block_queries)
    vectors = vectors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "embedding"), num_vector_blocks)
    )

    candidates = _search_blocks(
        vectors,
        range(1),
        queries.selectExpr("*", "double(NULL) AS bar"),
        num_query_blocks,
        k,
        config,
    )
    top_k, next_block = _rank_top_k(candidates, k), 1
    while next_block < num_vector_blocks:
        top_k = materialize_as_table(top_k)
        blocks = range(
            next_block, min(next_block * _PASS_GROWTH_FACTOR, num_vector_blocks)
        )
        min_scores = top_k.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        candidates = _search_blocks(
            vectors,
            blocks,
            queries.join(min_scores, "vec_id", "left"),
            num_query_blocks,
            k,
            config,
        )
        top_k = _rank_top_k(candidates.union(top_k.drop("rank")), k)
        next_block = blocks.stop
    return top_k


def _search_blocks(
    vectors: DataFrame,
    blocks: range,
    queries: DataFrame,
    num_query_blocks: int,
    k: int,
    config: CollisionCountingConfig,
) -> DataFrame:
    """Search the given vector `blocks`, with one task per tile (a pair of query block and vector block)."""
    tiles_per_block = max(
        num_query_blocks,
        vectors.sparkSession.sparkContext.defaultParallelism // len(blocks),
        1,
    )
    num_tiles = tiles_per_block * len(blocks)
    first_tile = (F.col("block") - blocks.start) * tiles_per_block
    block_vectors = vectors.where(F.col("block").between(blocks.start, blocks.stop - 1))
    tiled_vectors = block_vectors.withColumn(
        "tile", F.explode(F.sequence(first_tile, first_tile + tiles_per_block - 1))
    )
    query_block = F.pmod(F.xxhash64("vec_id"), tiles_per_block)
    tiled_queries = queries.withColumn(
        "tile",
        F.explode(
            F.sequence(query_block, F.lit(num_tiles - 1), F.lit(tiles_per_block))
        ),
    )
    combined = tiled_vectors.unionByName(
        tiled_queries, allowMissingColumns=True
    ).withColumn("tile", F.col("tile").cast("int"))
    grouped = combined.repartitionById(num_tiles, "tile").groupBy(
        "tile", F.size("embedding")
    )
    return grouped.applyInArrow(
        lambda tile: _search_tile(config, k, tile),
        from_arrow_schema(_NEIGHBOURS_SCHEMA),
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "CAST(embedding AS ARRAY<DOUBLE>) AS embedding",
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return typed_df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    ).distinct()


class ProjectionIndex:
    """LSH tables for one block of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: CollisionCountingConfig
    ):
        self.ids = ids
        self.settings = config
        self.threshold = config.threshold
        self.vectors, self.norms = _rescale_vectors(vectors)
        self.directions = config.directions(vectors.shape[1])
        projected = self.directions @ (self.vectors / self.norms[:, None]).T
        # Store all tables in one sorted array, offsetting each so that their key ranges do not overlap.
        self.extent = math.sqrt(vectors.shape[1]) + 1
        self.shifts = np.arange(len(projected)) * 2 * self.extent
        self.ends = np.arange(len(projected) + 1) * len(ids)
        self.rows = np.argsort(projected, axis=1).ravel()
        self.keys = (np.sort(projected, axis=1) + self.shifts[:, None]).ravel()

    def search(
        self, query_id: int, query: np.ndarray, k: int, min_score: float | None = None
    ) -> tuple:
        """Return the ids and cosine similarities of the approximate top `k`, and the number of vectors scored.

        If `min_score` is given, run a single iteration at the radius corresponding to that similarity.
        """
        (query,), (norm,) = _rescale_vectors(query[None])
        centres = self.directions @ (query / norm)
        lows = highs = np.searchsorted(self.keys, centres + self.shifts)
        collisions = np.zeros(len(self.ids), np.int64)
        is_pending = self.ids != query_id
        ids = self.ids[:0]
        scores = np.empty(0)
        num_scored = 0

        radius = (
            _INITIAL_RADIUS
            if min_score is None
            else max(_cosine_to_euclidean(min_score), _INITIAL_RADIUS)
        )
        while True:
            half_window = self.settings.half_width * radius
            window_bounds = (centres + [[-half_window], [half_window]]).clip(
                -self.extent, self.extent
            ) + self.shifts
            new_lows, new_highs = np.searchsorted(self.keys, window_bounds)
            num_inside = (new_highs - new_lows).sum()
            # Once the windows cover most of each table, it is faster to count the complement.
            if num_inside - (highs - lows).sum() < len(self.rows) - num_inside:
                collisions += self._count([new_lows, highs], [lows, new_highs])
            else:
                collisions = len(lows) - self._count(
                    [self.ends[:-1], new_highs], [new_lows, self.ends[1:]]
                )
            lows, highs = new_lows, new_highs

            candidates = np.flatnonzero(is_pending & (collisions >= self.threshold))
            if len(candidates):
                is_pending[candidates] = False
                num_scored += len(candidates)
                cosines = (self.vectors[candidates] * query).sum(axis=1) / (
                    self.norms[candidates] * norm
                )
                ids, scores = _best(
                    np.append(ids, self.ids[candidates]), np.append(scores, cosines), k
                )

            kth_distance = (
                _cosine_to_euclidean(scores[-1]) if len(ids) == k else math.inf
            )
            if min_score is not None or kth_distance <= radius or not is_pending.any():
                return ids, scores, num_scored
            radius = min(kth_distance, radius * _RADIUS_GROWTH_FACTOR)

    def _count(self, starts: list[np.ndarray], ends: list[np.ndarray]) -> np.ndarray:
        """Count each vector's occurrences in the given index ranges of the tables."""
        slices = map(
            slice, np.concatenate(starts).tolist(), np.concatenate(ends).tolist()
        )
        return np.bincount(
            np.concatenate([self.rows[table_slice] for table_slice in slices]),
            minlength=len(self.ids),
        )


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(max(0.0, 2 - 2 * cosine))


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms. Scaling by powers of two is exact and prevents overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` highest-scoring distinct ids and their scores."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _search_tile(config: CollisionCountingConfig, k: int, tile: pa.Table) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["block"].is_null().to_numpy()
    if is_query.all() or not is_query.any():
        return _NEIGHBOURS_SCHEMA.empty_table()
    vectors = (
        tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    index = ProjectionIndex(ids[~is_query], vectors[~is_query], config)
    queries = zip(
        ids[is_query], vectors[is_query], tile["bar"].filter(is_query).to_pylist()
    )
    neighbour_ids, scores, _ = zip(
        *(
            index.search(query_id, query, k, min_score)
            for query_id, query, min_score in queries
        )
    )
    query_ids = np.repeat(
        ids[is_query], [len(neighbours) for neighbours in neighbour_ids]
    )
    return pa.table(
        [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
        schema=_NEIGHBOURS_SCHEMA,
    )
