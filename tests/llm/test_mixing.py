"""Tests for mixing data sources according to target weights."""

import math
import re
from collections import Counter

import pytest

from rollbook.llm.mixing import mix_sources, plan_mixture
from tests.llm.corpora import documents, generate_corpus_rows, words_of
from tests.support.frames import get_final_plan, collect_tuples


def make_source_documents(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, "word") for doc_id in range(len(sources))], sources
    )


def get_targets_by_source(plan):
    return dict(collect_tuples(plan.select("document.source", "target").distinct()))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights are assigned in code point order: B=1, a=2, é=3, null=1. Capping é pushes a over its cap too.
    plan = plan_mixture(
        make_source_documents(spark, {"a": 1000, "B": 4000, None: 1900, "é": 100}),
        (1, 2, 3),
    )
    assert get_targets_by_source(plan) == pytest.approx(
        {"é": 300, "a": 3000, "B": 1850, None: 1850}
    )


def test_copy_count_is_stochastically_rounded_sampling_rate(spark):
    plan = plan_mixture(
        make_source_documents(spark, {"up": 2000, "down": 6000, "unnamed": 5}),
        {"up": 3, "down": 2},
    )
    copies = Counter(collect_tuples(plan.select("document.source", "copies")))
    assert copies.keys() == {
        ("up", 2),
        ("up", 3),
        ("down", 0),
        ("down", 1),
        ("unnamed", 0),
    }
    assert abs(copies["up", 3] - 803) < 4 * math.sqrt(2000 / 4) and abs(
        copies["down", 1] - 3202
    ) < 4 * math.sqrt(1500)


def test_mixing_preserves_rows_and_is_deterministic(spark):
    rows = [*generate_corpus_rows(), (1, "very long " * 300_000)]
    sources = [
        None if text == "" else "empty" if text is None else f"s{len(text) % 4}"
        for _, text in rows
    ]
    docs = documents(spark, rows, sources)
    plan = plan_mixture(docs, (1, 2, 3)).collect()
    assert all(
        row.size == len(words_of(row.document.text)) and 0 <= row.copies <= 3
        for row in plan
    )

    mixed_df = mix_sources(docs.repartition(7), (1, 2, 3))
    assert mixed_df.columns == docs.columns and not re.search(
        "Python|Pandas|Arrow", get_final_plan(mixed_df)
    )
    assert Counter(collect_tuples(mixed_df)) == Counter(
        tuple(row.document) for row in plan for _ in range(row.copies)
    )


def test_different_seeds_produce_different_samples(spark):
    docs = make_source_documents(spark, {"only": 200})
    first, second = (
        set(collect_tuples(mix_sources(docs, [1], budget=0.5, seed=seed)))
        for seed in (0, 1)
    )
    assert first != second and 70 < len(first) < 130


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), (1, 2)).isEmpty()
    with pytest.raises(ValueError, match="weight"):
        plan_mixture(documents(spark, []), (1, -1))
