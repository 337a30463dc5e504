"""Tests for norm-bucketed search against brute-force scoring of all pairs. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from rollbook.llm.lexical_search import Bm25, search_documents
from rollbook.llm.norm_buckets import BucketSearch, SparseVectors
from tests.llm.corpora import documents, generate_text, generate_corpus_rows
from tests.llm.test_license_scan import tokenize
from tests.support.frames import assert_same_rows


def rankings(rows, items, k=10, k1=8, b=75):
    docs = [
        (doc_id, Counter(terms)) for doc_id, text in rows if (terms := tokenize(text))
    ]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    total_terms = sum(tf.total() for _, tf in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    length_norms = [
        k1 * (100 - b + b * tf.total() * len(docs) // total_terms) for _, tf in docs
    ]
    for item_id, text in set(items):
        terms = tokenize(text)
        scores = [
            (
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + length_norm))
                    for t in terms
                    if t in tf
                ),
                doc_id,
            )
            for (doc_id, tf), length_norm in zip(docs, length_norms)
        ]
        ranked = sorted(
            (pair for pair in scores if pair[0]),
            key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0),
        )
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked[:k], start=1)
        )


def search(spark, rows, items, *args):
    queries = (
        documents(spark, items)
        .withColumnRenamed("doc_id", "item_id")
        .selectExpr("*", "1 AS query", "1 AS rank")
    )
    return search_documents(documents(spark, rows), queries, *args)


@pytest.mark.parametrize(
    ("k", "scoring", "block_bytes", "bucket_rows"),
    [(10, Bm25(), 1 << 20, 512), (3, Bm25(12, 100), 6000, 4)],
)
def test_rankings_match_brute_force(spark, k, scoring, block_bytes, bucket_rows):
    rng = random.Random(k)
    rows = [
        *generate_corpus_rows(k, originals=60),
        *[(doc_id, "Tie, tie!") for doc_id in (None, *range(2000, 2000 + k))],
    ]
    items = [
        (item_id, generate_text(rng, rng.choice([1, 5, 40]))) for item_id in range(25)
    ]
    items += [
        items[0],
        (0, "echo"),
        (None, "TIE"),
        (30, None),
        (31, ""),
        (32, "unheard"),
        (33, "é🍁 lonely lonely"),
    ]
    result = search(spark, rows, items, k, scoring, block_bytes, bucket_rows)
    assert_same_rows(result, rankings(rows, items, k, scoring.k1, scoring.b))


def test_long_texts_are_not_truncated(spark):
    rows = [(1, "word " * 400_000 + "needle"), (None, "needle"), (3, "hay")]
    items = [(1, "needle"), (2, " ".join(map(str, range(20_000))) + " hay" * 1000)]
    assert_same_rows(search(spark, rows, items), rankings(rows, items))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "...")])]
)
def test_empty_input_returns_empty_result_with_expected_schema(spark, rows, items):
    result = search(spark, rows, items)
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result.isEmpty()


def test_prunes_low_norm_buckets_and_scores_few_pairs():
    def to_sparse(dense):
        return SparseVectors(
            (dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0]
        )

    rng = np.random.default_rng(0)
    term_ranks = np.arange(1, 201)
    vectors = (
        (rng.random((8000, 200)) < 2 / term_ranks)
        * term_ranks
        * (rng.pareto(1.5, (8000, 1)) * 99).astype(int)
    )
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    queries = (rng.random((50, 200)) < 4 / term_ranks) * rng.integers(1, 3, (50, 200))
    searcher = BucketSearch(to_sparse(queries), 200, 5, np.dtype(np.int64))
    buckets_searched = 0
    for rows in np.arange(8000).reshape(-1, 100):
        buckets_searched += searcher.offer(
            rows, np.linalg.norm(vectors[rows], axis=1), to_sparse(vectors[rows])
        )

    scores = queries @ vectors.T
    assert (
        searcher.best["name"].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert buckets_searched < 60 and searcher.scored < scores.size / 100
