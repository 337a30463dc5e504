"""Rank documents against a set of queries using integer BM25, for example to find benchmark items in a corpus.

Queries are processed in blocks of bounded size, each against the whole corpus:

1. Each document is reduced to its term frequencies for the block's terms, and Spark aggregates the corpus statistics.
2. The statistics turn these into an *impact vector*, whose dot product with a query's term frequencies is the score.
3. Each task sorts its vectors by norm and searches them using `norm_buckets`.
4. The top-k results of all tasks are merged. Only these and the statistics are shuffled, never texts or vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    Words,
    group_into_lists,
    lengths_to_parent_indices,
    iter_text_slices,
)
from rollbook.llm.corpus import select_id_and_text, text_or_empty
from rollbook.llm.norm_buckets import BucketSearch, SparseVectors
from rollbook.operators.ordered import add_cumulative_offset, long_array_literal
from rollbook.workspace import materialize_as_table, scratch_tables

BLOCK_BYTES = 1 << 20
"""Maximum bytes of query text per block, excluding its last query. Each block is broadcast."""

BUCKET_ROWS = 512

# Overhead added to each query's text size, which bounds the number of queries per block.
_QUERY_BYTES = 256
_SLICE_BYTES = 4 << 20
# A document is identified by the pair (id is null, id).
_VECTOR_ID_DTYPE = np.dtype((np.int64, 2))
_RANKED_SCHEMA = "item_id BIGINT, rank INT, doc_id BIGINT, score BIGINT"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with `k1` in tenths and `b` in hundredths so that every score is an exact integer.

    Let `N` be the number of documents with at least one term and `L` their total term count. A term with document
    frequency `df` has weight `floor(1000 ln((2N + 2) / (2df + 1)))`. A document with `n` terms has length
    normalization `m = 100 - b + (b n N) div L`. Each occurrence of a term in the query adds its weight times
    `(10^9 tf) div (1000 tf + k1 m)` to the score, where `tf` is the term's frequency in the document.
    """

    k1: int = 8
    b: int = 75


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `item_id`, 1-based `rank`, `doc_id` and `score` of the top `k` documents for each `(item_id, text)`.

    The result is exact. Terms are runs of ASCII alphanumeric and non-ASCII characters, with ASCII letters
    lowercased. Long texts are not truncated. Only positive scores are returned, so null or empty texts never
    match, and an empty table on either side gives an empty result. Ties are broken by ascending id, nulls
    last. Every row of `docs` is a document, including duplicates. Rows of `items` are deduplicated, and
    different texts with the same id, which may be null, are ranked separately. Other columns are ignored.
    """
    if (
        min(k, block_bytes, bucket_rows) < 1
        or scoring.k1 < 0
        or not 0 <= scoring.b <= 100
    ):
        raise ValueError(
            "k and the sizes must be positive, k1 not negative, and b from 0 to 100."
        )
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    queries = items.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    with_offsets, total_bytes = add_cumulative_offset(
        queries, F.octet_length("text") + _QUERY_BYTES, queries.columns, "query"
    )

    rankings = [spark.createDataFrame([], _RANKED_SCHEMA).limit(0)]
    with scratch_tables(spark) as store:
        with_offsets = store(with_offsets)
        for start in range(0, total_bytes, block_bytes):
            if block := with_offsets.filter(
                F.col("query").between(start, start + block_bytes - 1)
            ).toArrow():
                rankings.append(
                    _search_block(
                        texts,
                        block.combine_chunks().to_batches()[0],
                        k,
                        scoring,
                        bucket_rows,
                    )
                )
    return reduce(DataFrame.union, rankings)


def _search_block(
    texts: DataFrame, block: pa.RecordBatch, k: int, scoring: Bm25, bucket_rows: int
) -> DataFrame:
    words = Words.alphanumeric(block["text"])
    terms = pc.unique(words.words)
    with scratch_tables(texts.sparkSession) as store:
        schema = "doc_id BIGINT, n_terms BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
        term_counts = store(
            texts.mapInArrow(partial(_vectorize_documents, terms), schema)
        )
        vectors, idf_weights = _build_impact_vectors(term_counts, len(terms), scoring)

        sizes, term_ids, counts = _count_terms(words, terms)
        idf_order = np.lexsort(
            (idf_weights[term_ids], lengths_to_parent_indices(sizes))
        )
        queries = SparseVectors(sizes, term_ids[idf_order], counts[idf_order])
        search = partial(
            _search_partition,
            block.drop_columns("text"),
            queries,
            len(terms),
            k,
            bucket_rows,
        )
        sorted_vectors = vectors.sortWithinPartitions(F.desc("length"))
        partition_top_k = sorted_vectors.mapInArrow(
            search, "item_id BIGINT, query BIGINT, doc_id BIGINT, score BIGINT"
        )

        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        ranked = partition_top_k.select(
            "item_id", rank.alias("rank"), "doc_id", "score"
        )
        return materialize_as_table(ranked.filter(F.col("rank") <= k))


def _count_terms(words: Words, terms: pa.Array) -> SparseVectors:
    """Return a sparse term frequency vector over `terms` for each text."""
    term_ids = pc.index_in(words.words, terms).fill_null(-1).to_numpy()
    row_indices = lengths_to_parent_indices(np.diff(words.bounds))
    packed_keys, counts = np.unique(
        (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return SparseVectors(
        np.bincount(packed_keys >> 32, minlength=len(words.bounds) - 1),
        packed_keys.astype(np.int32),
        counts,
    )


def _vectorize_documents(
    terms: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        words = Words.alphanumeric(batch["text"])
        sizes, *entries = _count_terms(words, terms)
        list_columns = [
            group_into_lists(
                values.astype(np.int32), lengths_to_parent_indices(sizes), len(batch)
            )
            for values in entries
        ]
        yield pa.record_batch(
            [batch["doc_id"], np.diff(words.bounds), *list_columns],
            ["doc_id", "n_terms", "terms", "counts"],
        )


def _build_impact_vectors(
    term_counts: DataFrame, dimension: int, scoring: Bm25
) -> tuple[DataFrame, np.ndarray]:
    """Return each document's `terms`, `impacts` and L2 norm (`length`), along with the IDF weight of each term."""
    doc_count, total_terms = term_counts.agg(
        F.count_if(F.col("n_terms") > 0), F.sum("n_terms")
    ).first()
    doc_frequencies = dict(
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    idf_ratios = (
        (2 * doc_count + 2) / (2 * doc_frequencies.get(term, 0) + 1)
        for term in range(dimension)
    )
    idf_weights = [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios]

    # Cast to DECIMAL because the product overflows 64 bits for a long document in a large corpus.
    relative_length = f"(CAST(n_terms AS DECIMAL(18, 0)) * {scoring.b * doc_count}L) DIV {total_terms or 1}L"
    weighted = term_counts.filter("size(terms) > 0").withColumns(
        {
            "damping": F.expr(
                f"{scoring.k1} * (100 - {scoring.b} + {relative_length})"
            ),
            "weights": long_array_literal(idf_weights),
        }
    )
    impacts = "zip_with(terms, counts, (term, tf) -> weights[term] * ((1000000000L * tf) DIV (1000L * tf + damping)))"
    norm = "sqrt(aggregate(impacts, 0D, (squares, impact) -> squares + double(impact) * impact)) AS length"
    vectors = weighted.selectExpr(
        "doc_id", "terms", f"{impacts} AS impacts"
    ).selectExpr("*", norm)
    return vectors, np.array(idf_weights, np.int64)


def _search_partition(
    items: pa.RecordBatch,
    queries: SparseVectors,
    dimension: int,
    k: int,
    size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` documents per query, scanning buckets of `size` vectors. Input must be sorted by descending norm."""
    search = BucketSearch(queries, dimension, k, _VECTOR_ID_DTYPE)
    should_continue = True
    for bucket in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        if should_continue:
            doc_ids = bucket["doc_id"]
            vector_ids = np.column_stack(
                [
                    doc_ids.is_null().to_numpy(zero_copy_only=False),
                    doc_ids.fill_null(0).to_numpy(),
                ]
            )
            entries = (
                bucket[name].flatten().to_numpy() for name in ("terms", "impacts")
            )
            vectors = SparseVectors(
                pc.list_value_length(bucket["terms"]).to_numpy(), *entries
            )
            should_continue = search.offer(
                vector_ids, bucket["length"].to_numpy(), vectors
            )
    null_flags, doc_ids = search.best["name"].T
    top_k = items.take(search.best["query"]).append_column(
        "doc_id", pa.array(doc_ids, mask=null_flags > 0)
    )
    yield top_k.append_column("score", pa.array(search.best["score"]))
