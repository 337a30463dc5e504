"""Tests for the corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import queries
from rollbook.llm.corpus import read_corpus_table
from rollbook.llm.packing import get_default_tokenizer_path
from rollbook.workspace import materialize_as_table
from tests.llm.corpora import documents, generate_corpus_rows, words_of
from tests.llm.test_jaccard_join import (
    find_connected_components,
    find_similar_pairs,
    shingles,
    min_doc_id,
)
from tests.llm.test_lexical_search import rankings
from tests.llm.test_license_scan import tokenize
from tests.llm.test_passages import reference_remove_passages, bytes_of
from tests.support.frames import assert_same_rows, collect_tuples

LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


@pytest.fixture(scope="module")
def rows(sample):
    return [row[:2] for row in sample.rows("documents")]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_jaccard_join(spark, sample, rows):
    components = find_connected_components(rows, 3, Fraction("0.9"))
    expected = [
        (n, len(shingles(text, 3)), min_doc_id(rows, component))
        for (n, text), component in zip(rows, components)
    ]
    result = queries.jaccard_join(spark, sample.folder)
    assert_same_rows(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_source_mixture(spark, sample):
    docs, sizes = sample.rows("documents"), Counter()
    for _, text, _, source, _ in docs:
        sizes[source] += len(words_of(text))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted(sizes))
    }, {}
    while weights:
        share = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source, weight in weights.items()
            if weight * share > 3 * sizes[source]
        }
        targets |= capped or {
            source: weight * share for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    expected = []
    for doc_id, text, _, source, _ in docs:
        parts = [struct.pack("<i", 0), struct.pack("<q", doc_id), text.encode()]
        draw = (
            reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)
            / 2**64
        )
        (epochs, fraction), size = divmod(targets[source] / sizes[source], 1), len(
            words_of(text)
        )
        expected.append(
            (
                doc_id,
                size,
                sizes[source],
                float(targets[source]),
                size * int(epochs + (draw < fraction)),
            )
        )
    mixture = queries.source_mixture(spark, sample.folder)
    assert_same_rows(
        mixture.select("doc_id", "size", "source_size", "target", "taken"), expected
    )


def test_suffix_array_dedup(spark, sample, rows):
    deduped = reference_remove_passages(rows, bytes_of, 50, within_documents=False)
    expected = [
        (n, size, size - len(kept), len(spans.split()), sha256(bytes(kept)))
        for n, size, spans, kept in deduped
    ]
    result = queries.suffix_array_dedup(spark, sample.folder)
    assert_same_rows(
        result.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"),
        expected,
    )


def test_substring_dedup(spark, sample, rows):
    deduped = reference_remove_passages(rows, words_of, 20, within_documents=True)
    expected = [
        (n, size, size - len(kept), sha256(" ".join(kept).encode()))
        for n, size, _, kept in deduped
    ]
    result = queries.substring_dedup(spark, sample.folder)
    assert_same_rows(
        result.select("doc_id", "n_words", "n_removed", "kept_sha256"), expected
    )


def test_balanced_shards(spark, sample, rows):
    manifest = queries.balanced_shards(spark, sample.folder)
    texts = dict(rows)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    ]
    assert_same_rows(
        manifest.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    loads = Counter()
    slots = Counter()
    assignments = set()
    for shard, slot, doc_id, size in sorted(
        collect_tuples(manifest.select("shard", "slot", "doc_id", "size"))
    ):
        assert slot == slots[shard]
        loads[shard], slots[shard] = loads[shard] + size, slot + 1
        assignments.add((texts[doc_id], shard))
    assert list(loads) == list(range(24)) and max(loads.values()) < 1.02 * min(
        loads.values()
    )
    assert len(assignments) == len(set(texts.values()))


def test_packed_sequences(spark, sample, rows):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    seq_lengths = Counter()
    covered = defaultdict(list)
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    for chunk in (
        queries.packed_sequences(spark, sample.folder).orderBy("offset").collect()
    ):
        positions = range(chunk.start, chunk.start + chunk.length)
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.doc_id], "<u4")[positions]
        )
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
        covered[chunk.doc_id] += positions
    assert max(seq_lengths.values()) <= 1024 and all(
        sorted(covered[n]) == list(range(len(ids[n]))) for n in ids
    )


def test_license_labels(spark, sample, rows):
    expected = []
    for doc_id, text in rows:
        words, phrases = tokenize(text), LICENSE_PHRASES.items()
        matches = {
            i: label
            for i in range(len(words))
            for label, phrase in phrases
            if words[i : i + len(phrase)] == phrase
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    result = queries.license_labels(spark, sample.folder)
    assert_same_rows(
        result.select(
            "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
        ),
        expected,
    )
    labelled = collect_tuples(
        result.filter("score > 0 OR labels != '' OR n_base > 0").select(
            "base_labels", "labels", "score"
        )
    )
    assert all(
        {*base.split(",")} <= {"", *labels.split(",")} and 0 < score <= 1
        for base, labels, score in labelled
    )
    assert {("mit", "mit"), ("", "cc-by-nc")} <= {row[:2] for row in labelled}


def test_benchmark_matches(spark, sample, rows):
    result = queries.benchmark_matches(spark, sample.folder).select(
        "item_id", "rank", "doc_id", "score"
    )
    assert_same_rows(result, rankings(rows, sample.rows("benchmark")))


def test_toxicity_on_held_out_labels(spark, sample):
    labels = {doc_id: toxic for doc_id, _, toxic in sample.rows("labels")}
    scored = collect_tuples(queries.toxicity_scores(spark, sample.folder))
    confusion = Counter(
        (labels[n], predicted)
        for n, held_out, _, predicted in scored
        if held_out and n in labels
    )
    assert len(scored) == len(sample.rows("documents"))
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


def test_nearest_embeddings_recall(spark, sample):
    ids, vectors, _ = map(np.array, zip(*sample.rows("embeddings")))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = zip(ids[ids % 50 == 0], normalized[ids % 50 == 0])
    expected = {
        (query_id, vec_id)
        for query_id, vec in query_vectors
        for vec_id in ids[np.argsort(-normalized @ vec)[1:6]]
    }
    actual = set(
        collect_tuples(
            queries.nearest_embeddings(spark, sample.folder).select(
                "query_id", "vec_id"
            )
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def run_pipeline_stages(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_table(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_pipeline_stage_transforms_its_input(spark, sample):
    docs = read_corpus_table(spark, sample.folder, "documents")
    raw, non_toxic, trimmed, deduped, mixed, chunks = run_pipeline_stages(
        spark, docs, sample.folder
    )

    non_toxic_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (toxic, doc_id in non_toxic_ids) for doc_id, _, toxic in sample.rows("labels")
    )
    assert (
        set(non_toxic) < set(raw) and outcomes[1, True] <= 5 and outcomes[0, False] <= 3
    )
    assert sum(len(row.text) for row in trimmed) < sum(
        len(row.text) for row in non_toxic
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(deduped) <= set(trimmed) and not any(
        find_similar_pairs([row[:2] for row in deduped], 5, Fraction("0.8"))
    )
    deduped_ids = {row.doc_id for row in deduped}
    assert not any(
        find_similar_pairs(
            [row[:2] for row in raw if row.doc_id in deduped_ids], 5, Fraction("0.8")
        )
    )
    assert len(deduped_ids) > 0.97 * len(trimmed)
    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_edge_case_rows(spark, sample):
    rows = [
        (doc_id and doc_id + 10_000, text) for doc_id, text in generate_corpus_rows()
    ]
    rows.append((20_000, "\n".join(f"long line w{number}" for number in range(30_000))))
    *_, mixed, chunks = run_pipeline_stages(
        spark, documents(spark, rows), sample.folder
    )
    assert len([chunk for chunk in chunks if chunk.piece == 0]) == len(mixed) > 20
    assert {None, rows[-1][1]} <= {row.text for row in mixed}


def test_pipeline_handles_empty_tables(spark, sample, tmp_path):
    for table in ("documents", "labels"):
        read_corpus_table(spark, sample.folder, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
