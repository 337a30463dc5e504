"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import jaccard_join
from rollbook.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from rollbook.llm.part_enum import PartEnum, ShingleSets, mark_prefix_signatures
from tests.llm.corpora import (
    documents,
    edited,
    generate_text,
    generate_corpus_rows,
    words_of,
)
from tests.support.frames import assert_same_rows, collect_tuples


def shingles(text, width):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and (similarity := Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
            >= threshold
        ):
            yield a, b, float(similarity)


def find_connected_components(rows, width, threshold):
    components = [{i} for i in range(len(rows))]
    for a, b, _ in find_similar_pairs(rows, width, threshold):
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    return components


def min_doc_id(rows, component):
    return min(
        (rows[member][0] for member in component if rows[member][0] is not None),
        default=None,
    )


def generate_near_duplicates(num_copies):
    """Generate edited copies of one text, with similarities above and below the typical thresholds."""
    rng = random.Random(1)
    original = generate_text(rng, 150)
    return [
        (1000 + i, edited(rng, original, rng.randrange(9))) for i in range(num_copies)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [(3, "0.9", 131_072), (5, "0.8", 2000), (1, "0.5", 5000)],
)
def test_components_match_brute_force(spark, width, threshold, block):
    rows = generate_corpus_rows(seed=width) + generate_near_duplicates(80)
    components = find_connected_components(rows, width, Fraction(threshold))
    expected = [
        (n, len(shingles(text, width)), min_doc_id(rows, members))
        for (n, text), members in zip(rows, components)
    ]
    assert_same_rows(
        find_jaccard_components(documents(spark, rows), width, float(threshold), block),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_near_duplicates(60)
    distinct = [
        (doc_id, text)
        for text, doc_id in {text: doc_id for doc_id, text in reversed(rows)}.items()
    ]
    pairs = find_similar_pairs(distinct, 5, Fraction("0.8"))
    expected = [
        (*sorted([distinct[a][0], distinct[b][0]]), similarity)
        for a, b, similarity in pairs
    ]
    assert_same_rows(
        find_jaccard_pairs(documents(spark, rows), block_shingles=4000), expected
    )


def test_keeps_one_row_per_component_with_all_columns(spark):
    rows = generate_corpus_rows()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    components = {
        frozenset(component)
        for component in find_connected_components(rows, 5, Fraction("0.8"))
    }
    assert deduped_df.columns == docs.columns and set(
        collect_tuples(deduped_df)
    ) <= set(collect_tuples(docs))
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(min_doc_id(rows, component),) for component in components],
    )


def test_drops_trimmed_near_duplicates_using_untrimmed_texts(spark):
    rng = random.Random(0)
    first, second = (generate_text(rng, 400) + "\n" for _ in range(2))
    untrimmed = [
        (n, f"{text}own line {n}") for n, text in enumerate([first] * 4 + [second] * 3)
    ]
    # Document 4 was dropped upstream, and document 3 is not a trimmed version of the untrimmed text with that ID.
    rows = [
        untrimmed[0],
        (1, "own line 1"),
        (2, None),
        (3, "unrelated"),
        untrimmed[5],
        (6, "own line 6"),
        (None, "x"),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), untrimmed=documents(spark, untrimmed)
    )
    assert_same_rows(deduped_df.select("doc_id"), [(0,), (2,), (3,), (5,), (None,)])


def test_prunes_templated_texts_and_compares_long_texts_in_full(spark, monkeypatch):
    rng, candidate_counts = random.Random(0), []

    def spy_check_in_blocks(
        texts, *args, original=jaccard_join._check_in_blocks, **kwargs
    ):
        candidate_counts.append(texts.count())
        return original(texts, *args, **kwargs)

    def make_templated_text(doc_id):
        unique_positions = rng.sample(range(400), 10)
        return " ".join(
            f"own{doc_id}-{pos}" if pos in unique_positions else f"w{pos}"
            for pos in range(400)
        )

    monkeypatch.setattr(jaccard_join, "_check_in_blocks", spy_check_in_blocks)
    rows = [(doc_id, make_templated_text(doc_id)) for doc_id in range(2000)]
    long_texts = [
        " ".join(map(str, range(num_words)))
        for num_words in (100_000, 105_000, 125_000)
    ]
    docs = documents(
        spark, [*rows, (2000, rows[7][1] + " end"), *enumerate(long_texts, 3000)]
    )
    duplicates_df = (
        find_jaccard_components(docs, 3, 0.9)
        .filter("doc_id != component_id")
        .drop("n_shingles")
    )
    assert_same_rows(duplicates_df, [(2000, 7), (3001, 3000)])
    assert candidate_counts[0] < 20


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " "), (3, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert_same_rows(
        find_jaccard_components(documents(spark, rows)),
        [(doc_id, 0, doc_id) for doc_id, _ in rows],
    )


@pytest.mark.parametrize("threshold", [*map(Fraction, ["1", "0.9", "0.8", "0.35"])])
def test_sets_at_threshold_share_a_prefix_signature(threshold):
    rng = np.random.default_rng(0)
    scheme = PartEnum(1, threshold)
    for union_size in [*range(1, 80), *range(120, 170), 1023, 1024, 1280] * 3:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        num_differences = int(union_size * (1 - threshold))
        num_first_only = rng.choice([0, num_differences // 2, num_differences])
        first = elements[: union_size - num_differences + num_first_only]
        second = elements[num_first_only:]

        signatures = scheme.signatures(
            ShingleSets(np.append(first, second), np.array([len(first), len(second)]))
        )
        keys, counts = signatures.keys.ravel(), Counter(signatures.keys.ravel())
        in_prefix = mark_prefix_signatures(
            signatures, np.array([counts[key] for key in keys])
        )
        assert set(keys[in_prefix & (signatures.owners == 0)]) & set(
            keys[in_prefix & (signatures.owners == 1)]
        )
