"""Tests for recompression and periodic run detection against word-by-word comparison. All texts are synthetic."""

import random
from itertools import combinations, groupby

import numpy as np
import pytest

from rollbook.llm.periodic_runs import collapse_periodic_runs
from rollbook.llm.recompression import SENTINEL, Grammar
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words_of
from tests.support.frames import get_final_plan, collect_tuples


def find_periodic_runs(words, min_words=6, min_repeats=4):
    """Return `(start, length, period)` for every run by checking each period at each position."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def generate_nested_repeats(rng, depth):
    """Generate a word list with nested and overlapping repeats, both complete and truncated."""
    if not depth:
        return rng.choices(["a", "b", "A", "é"], k=rng.randrange(4))
    repeated = generate_nested_repeats(rng, depth - 1) * rng.randrange(1, 7)
    return repeated[rng.randrange(3) :] + generate_nested_repeats(rng, depth - 1)


def found_in(spark, rows, **kwargs):
    result = collect_tuples(collapse_periodic_runs(documents(spark, rows), **kwargs))
    return sorted(
        (
            (n, size, [tuple(run.values()) for run in runs], text)
            for n, size, runs, text in result
        ),
        key=repr,
    )


def test_longest_common_extensions_match_brute_force():
    rng = random.Random(0)
    texts = [
        [ord(word) for word in generate_nested_repeats(rng, depth)[:150]]
        for depth in [0, 1, 2, 3, 4] * 6
    ]
    symbols, pairs = [SENTINEL], []
    for text in [[], *texts, [], texts[-1]]:
        pairs += combinations(range(len(symbols), len(symbols) + len(text)), 2)
        symbols += [*text, SENTINEL]

    def reference_extension(left, right, step):
        return next(
            n
            for n in range(len(symbols))
            if symbols[left + n * step] != symbols[right + n * step]
        )

    grammar = Grammar(np.array(symbols, np.int32))
    for step in (1, -1):
        assert grammar.extensions(*np.array(pairs).T, step).tolist() == [
            reference_extension(*pair, step) for pair in pairs
        ]


def test_grammar_depth_and_total_size_are_bounded():
    text = np.random.default_rng(0).integers(1, 1000, 200_000, np.int32)
    levels = Grammar(np.pad(text, 1)).levels
    assert len(levels) < 100 and sum(len(level.symbols) for level in levels) < 8 * len(
        text
    )


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (1, 2), (25, 3)])
def test_runs_and_collapsed_texts_match_brute_force(
    spark, monkeypatch, min_words, min_repeats
):
    monkeypatch.setattr("rollbook.llm.periodic_runs._PROBES_AT_ONCE", 500)
    rng = random.Random(min_words)
    rows = [
        (n, rng.choice([" ", "\n\t"]).join(generate_nested_repeats(rng, n % 5)))
        for n in range(150)
    ]
    rows += [*EDGE_CASE_ROWS, rows[4], (None, rows[9][1])]
    expected = []
    for doc_id, text in rows:
        runs = find_periodic_runs(words := words_of(text), min_words, min_repeats)
        expected.append((doc_id, len(words), runs, collapse_runs(words, runs)))
    assert found_in(
        spark, rows, min_words=min_words, min_repeats=min_repeats
    ) == sorted(expected, key=repr)


def test_runs_match_hand_computed_examples(spark):
    rows = [
        (1, "a a a a a"),
        (2, "a a a a a a"),
        (3, "x a b a b a b a b a y"),
        (4, ("a " * 6 + "b ") * 4),
    ]
    assert [row[2:] for row in found_in(spark, rows)] == [
        ([], "a a a a a"),
        ([(0, 6, 1)], "a"),
        ([(1, 9, 2)], "x a b y"),
        ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b"),
    ]


def test_searches_long_texts_in_full_for_all_periods(spark):
    phrase = " ".join(map(str, range(50_000)))
    assert found_in(
        spark,
        [
            (1, "go " * 200_000 + "stop"),
            (2, f"lead {phrase} {phrase} {phrase} {phrase}"),
        ],
    ) == [
        (1, 200_001, [(0, 200_000, 1)], "go stop"),
        (2, 200_001, [(1, 200_000, 50_000)], f"lead {phrase}"),
    ]


def test_handles_empty_input_and_null_text_and_avoids_shuffle(spark):
    assert found_in(spark, []) == [] and found_in(spark, [(1, None)]) == [
        (1, 0, [], "")
    ]
    docs = spark.range(3).selectExpr("id AS doc_id", "'a' AS text")
    assert "Exchange" not in get_final_plan(collapse_periodic_runs(docs))
