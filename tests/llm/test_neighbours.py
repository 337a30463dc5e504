"""Tests for collision-counting nearest neighbour search against brute force."""

import numpy as np
import pytest

from rollbook.llm.neighbours import (
    CollisionCountingConfig,
    ProjectionIndex,
    find_nearest_neighbours,
)
from tests.support.frames import assert_same_rows, collect_tuples

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[:100] @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    return similarities


@pytest.mark.parametrize("spread", [0, 3], ids=["uniform", "clustered"])
def test_meets_recall_target_with_exact_scores(spark, spread):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(3000, 48))
        + spread * rng.normal(size=(20, 48))[rng.integers(0, 20, 3000)]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS rank"
    )
    config = CollisionCountingConfig(block_rows=300, block_queries=40)
    result = collect_tuples(
        find_nearest_neighbours(df, df.filter("vec_id < 100"), 5, config)
    )
    similarities = compute_cosine_similarities(vectors)

    expected = {
        (query, neighbour)
        for query in range(100)
        for neighbour in np.argsort(-similarities[query])[:5]
    }
    assert (
        len(result) == 500
        and len(expected & {(query, neighbour) for query, _, neighbour, _ in result})
        >= 475
    )
    assert all(
        score == pytest.approx(similarities[query, neighbour], abs=1e-14)
        for query, _, neighbour, score in result
    )
    assert sorted(result) == sorted(result, key=lambda row: (row[0], -row[3]))


def test_full_block_meets_recall_target_without_scoring_most_vectors():
    vectors = np.random.default_rng(0).normal(size=(16_384, 64))
    index = ProjectionIndex(np.arange(len(vectors)), vectors, CollisionCountingConfig())
    similarities = compute_cosine_similarities(vectors)
    neighbour_ids, _, scored_counts = zip(
        *(index.search(query, vectors[query], 5) for query in range(100))
    )
    hits = sum(
        len(set(ids) & set(np.argsort(-similarities[query])[:5]))
        for query, ids in enumerate(neighbour_ids)
    )
    assert hits >= 475 and np.mean(scored_counts) < len(vectors) / 3


def test_scores_fewer_vectors_as_top_k_threshold_rises():
    vectors = np.random.default_rng(0).normal(size=(65_536, 64))
    index = ProjectionIndex(
        np.arange(-1024, 0), vectors[-1024:], CollisionCountingConfig()
    )
    similarities = compute_cosine_similarities(vectors)
    thresholds = [
        np.sort(similarities[:, :num_seen])[:, -5] for num_seen in (1024, 8192, 64_000)
    ]
    scored_counts = [
        sum(
            index.search(query, vectors[query], 5, min_scores[query])[2]
            for query in range(100)
        )
        for min_scores in thresholds
    ]
    assert scored_counts[0] > 1.3 * scored_counts[1] > 1.3**2 * scored_counts[2]


def test_handles_ties_duplicate_ids_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 1e300]),
        (2, [-1.0, 0.0]),
        (3, [1.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
        *[(vec_id, [3.0, 4.0]) for vec_id in range(100, 140)],
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    queries = vectors.filter(
        "vec_id IN (0, 3) OR vec_id BETWEEN 10 AND 20 OR vec_id IS NULL"
    )

    assert_same_rows(
        find_nearest_neighbours(vectors, queries, 3),
        [(0, rank, 99 + rank, 0.6) for rank in (1, 2, 3)],
    )
    assert_same_rows(
        find_nearest_neighbours(vectors.filter("vec_id < 100"), queries),
        [(0, 1, 2, 0.0), (0, 2, 1, -1.0)],
    )


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()
