"""Tests for byte-level and word-level passage deduplication against a brute-force index of all windows."""

import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import passages
from rollbook.llm.arrays import SLICE_BYTES
from rollbook.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    DifferenceCoverMatcher,
    remove_repeated_words,
)
from rollbook.llm.suffix_dedup import SuffixMatcher, remove_repeated_bytes
from rollbook.llm.suffix_sort import PrefixHashes, SuffixSorter
from tests.llm.corpora import documents, generate_corpus_rows, words_of
from tests.support.frames import assert_same_rows, collect_tuples


def bytes_of(text):
    return (text or "").encode()


def reference_remove_passages(rows, tokenize, width, within_documents):
    """Yield the document ID, token count, removed spans as a string, and remaining tokens for each row."""

    def iter_windows(doc_id, text):
        tokens = tuple(tokenize(text)) if doc_id is not None else ()
        for start in range(len(tokens) - width + 1):
            yield tokens[start : start + width], start, (
                doc_id,
                start if within_documents else 0,
            )

    first_seen = {}
    for row in rows:
        for window, _, location in iter_windows(*row):
            first_seen[window] = min(location, first_seen.get(window, location))
    for doc_id, text in rows:
        tokens = tokenize(text)
        duplicate_starts = [
            start
            for window, start, location in iter_windows(doc_id, text)
            if first_seen[window] < location
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        spans = " ".join(f"{run[0]}-{run[-1] + 1}" for run in runs)
        yield doc_id, len(tokens), spans, [
            token for pos, token in enumerate(tokens) if pos not in removed
        ]


def format_spans_as_text(result):
    spans_expr = (
        "array_join(transform(removed, span -> span.start || '-' || span.end), ' ')"
    )
    return result.selectExpr(*result.columns[:2], spans_expr, result.columns[3])


@pytest.mark.parametrize(("width", "crowd"), [(50, 256), (50, 3), (7, 20)])
def test_remove_repeated_bytes_matches_reference(spark, width, crowd):
    rows = generate_corpus_rows(seed=crowd)
    expected = [
        (*row, bytes(tokens))
        for *row, tokens in reference_remove_passages(
            rows, bytes_of, width, within_documents=False
        )
    ]
    assert_same_rows(
        format_spans_as_text(
            remove_repeated_bytes(documents(spark, rows), width, crowd)
        ),
        expected,
    )


@pytest.mark.parametrize(("width", "crowd"), [(20, 256), (20, 3), (3, 20), (40, 256)])
def test_remove_repeated_words_matches_reference(spark, width, crowd):
    rows = generate_corpus_rows(seed=crowd)
    expected = [
        (*row, " ".join(tokens))
        for *row, tokens in reference_remove_passages(
            rows, words_of, width, within_documents=True
        )
    ]
    assert_same_rows(
        format_spans_as_text(
            remove_repeated_words(documents(spark, rows), width, crowd)
        ),
        expected,
    )


def test_finds_match_across_slice_boundary_in_long_text(spark):
    long_text = random.Random(0).randbytes(SLICE_BYTES * 5 // 4).hex()
    start = SLICE_BYTES - 30
    rows = [
        (1, long_text[start : start + 55]),
        (2, long_text),
        (3, "a" * 3 * SLICE_BYTES),
        (4, "b" + "a" * 50),
    ]
    result = format_spans_as_text(remove_repeated_bytes(documents(spark, rows)))
    assert sorted(row[::2] for row in collect_tuples(result)) == [
        (1, ""),
        (2, f"{start}-{start + 55}"),
        (3, ""),
        (4, "1-51"),
    ]


def test_removes_repeats_within_long_text(spark):
    result = remove_repeated_words(
        documents(spark, [(1, "a b c " * SLICE_BYTES + "end")])
    )
    assert collect_tuples(format_spans_as_text(result)) == [
        (1, 3 * SLICE_BYTES + 1, f"3-{3 * SLICE_BYTES}", "a b c end")
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_input_and_blank_texts(spark, remove, rows):
    assert_same_rows(
        remove(documents(spark, rows)).selectExpr("doc_id", "size(removed)"),
        [(n, 0) for n, _ in rows],
    )


def test_anchor_keys_are_evenly_distributed():
    matcher = SuffixMatcher(50)
    tokens = matcher.tokenize(pa.array([random.Random(0).randbytes(100_000).hex()]))
    bucket_sizes = np.bincount(
        (matcher.pieces(tokens, np.zeros(1, np.int64)).key >> 60) + 8, minlength=16
    )
    assert bucket_sizes.max() < 1.5 * bucket_sizes.min()


def test_builtin_difference_covers_are_perfect_and_invalid_covers_are_rejected():
    for period, cover in DIFFERENCE_COVERS.items():
        differences = sorted(
            (a - b) % period for a, b in product(cover, repeat=2) if a != b
        )
        assert differences == list(range(1, period))
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCoverMatcher(20, 13, (0, 1, 2, 3))


def test_prefix_hashes_find_longest_common_extensions():
    data = np.random.default_rng(0).integers(0, 2, 400, np.uint8)
    left, right = np.random.default_rng(1).integers(0, 390, (2, 2000))
    expected = [
        next((n for n in range(9) if data[a + n] != data[b + n]), 9)
        for a, b in zip(left, right)
    ]
    assert (
        PrefixHashes(data, 9, 1_000_003, 2**31 - 1)
        .common_extensions(left, right)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("modulus", [2**31 - 1, 1009], ids=["usual", "colliding"])
def test_suffix_sort_is_correct_despite_hash_collisions(modulus):
    data = np.random.default_rng(0).choice(np.array([0, 1, 200], np.uint8), 305)
    buckets = np.repeat(range(5), [1, 2, 37, 4, 256])
    order, is_duplicate = SuffixSorter(data, 6, modulus).sort(
        np.arange(300), np.diff(buckets, prepend=-1) > 0
    )

    entries = [(buckets[start], data[start : start + 6].tobytes()) for start in order]
    assert sorted(order) == list(range(300)) and entries == sorted(entries)
    assert is_duplicate.tolist() == [
        False,
        *(a == b for a, b in zip(entries, entries[1:])),
    ]


def test_identical_windows_in_a_document_are_emitted_as_one_row():
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    location_cols = {
        "home": [1],
        "doc_id": [1],
        "text_key": [1],
        "start": [0],
        "end": [20_000],
        "is_split": [True],
    }
    excerpt = pa.record_batch(
        {**location_cols, "text": [b"=" * 20_000], "copies": pa.nulls(1, spans_type)}
    )
    (emitted,) = (
        row
        for batch in passages._match_excerpts(SuffixMatcher(50), False, [excerpt])
        for row in batch.to_pylist()
    )
    assert (emitted["start"], emitted["text"], emitted["copies"]) == (
        0,
        b"=" * 50,
        [{"start": 1, "end": 20_000}],
    )


def test_removing_a_window_also_removes_its_copies(spark):
    passage = "a passage that is more than fifty bytes long, and so has windows"
    rows = [
        (1, "=" * 50 + passage),
        (2, "=" * 9000),
        (3, "".join(f"{passage} {i}" for i in range(200))),
    ]
    expected = [
        (*row, bytes(tokens))
        for *row, tokens in reference_remove_passages(
            rows, bytes_of, 50, within_documents=False
        )
    ]
    assert_same_rows(
        format_spans_as_text(
            remove_repeated_bytes(documents(spark, rows), 50, crowd=20)
        ),
        expected,
    )
