"""Tests for diagonal voting against brute-force alignment of templates with full texts. All documents are synthetic."""

import random
import re

import pytest

from rollbook.llm.license_scan import iter_edit_distances, scan_licenses
from rollbook.llm.license_templates import NOTICES, Template
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support.frames import assert_same_rows, collect_tuples

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_edit_distances(pattern, words, anchored=False):
    """Return the last row of the standard dynamic programming matrix for edit distance."""
    row = [j * anchored for j in range(len(words) + 1)]
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[1:]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_removed] = ["other"] * num_added
    return words


@pytest.mark.parametrize("anchored", [False, True])
def test_bit_parallel_edit_distances_match_reference(anchored):
    rng = random.Random(0)
    for _ in range(300):
        pattern, words = (rng.choices("abc", k=rng.randrange(1, 90)) for _ in range(2))
        assert list(
            iter_edit_distances(pattern, words, anchored)
        ) == compute_edit_distances(pattern, words, anchored)


@pytest.mark.parametrize(
    ("gram_words", "broadcast_bytes"), [(2, 1 << 20), (3, 0), (4, 1 << 20)]
)
def test_voting_finds_all_matches_with_exact_spans(
    spark, monkeypatch, gram_words, broadcast_bytes
):
    monkeypatch.setattr(
        "rollbook.operators.partitioning._MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = random.Random(gram_words)
    vocabulary = [f"w{i}" for i in range(8)]
    pattern = rng.choices(vocabulary, k=30)

    def generate_noise():
        return rng.choices(vocabulary, k=rng.choice([0, 3, 80]))

    texts = [
        generate_noise()
        + apply_random_edits(rng, pattern, rng.randrange(12))
        + generate_noise()
        for _ in range(300)
    ]
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    result = collect_tuples(
        scan_licenses(docs, [Template("made-up", " ".join(pattern), 0.2)], gram_words)
    )
    assert len(result) == len(texts) and 100 < sum(bool(row[2]) for row in result) < 280
    for doc_id, _, matches, _, score in result:
        min_distance = min(compute_edit_distances(pattern, texts[doc_id]))
        assert score == (1 - min_distance / 30 if min_distance <= 6 else 0) and len(
            matches
        ) == (min_distance <= 6)
        assert all(
            compute_edit_distances(pattern, texts[doc_id][m["start"] : m["end"]], True)[
                -1
            ]
            == m["edits"]
            for m in matches
        )


def test_detects_notices_without_license_name(spark):
    commented = "\n".join(
        f" * {line.upper()}"
        for line in NOTICE_TEXT_BY_LABEL["mit"].replace("software", "work").split("\n")
    )
    rows = [
        (1, f"Some code.\n/*{commented}*/"),
        (
            2,
            NOTICE_TEXT_BY_LABEL["lgpl"]
            .replace("program", "library")
            .replace("3", "2.1"),
        ),
        (3, NOTICE_TEXT_BY_LABEL["gpl"]),
        (
            4,
            f"All rights reserved. {NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['isc']}",
        ),
        (5, "Licensed under CC BY-NC 4.0."),
        (
            6,
            "Permission is hereby granted to park here. Submit license plates; the general public is welcome.",
        ),
    ]
    result = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "array_join(matches.label, ' ')", "score = 1"
    )
    expected = [
        "mit",
        "lgpl lgpl gpl",
        "gpl gpl",
        "all-rights-reserved bsd bsd isc",
        "cc-by-nc",
        "",
    ]
    assert_same_rows(
        result,
        [(n, labels, n in (2, 3, 4, 5)) for n, labels in enumerate(expected, start=1)],
    )


def test_handles_edge_case_rows_and_long_text(spark):
    two_matches = "MIT-License,mit\nlicense; mité license"
    long_text = "word " * 300_000 + "mit license " * 2000
    rows = [
        *EDGE_CASE_ROWS,
        (1, two_matches),
        (1, two_matches),
        (None, two_matches),
        (1, "mit"),
        (2, "license"),
        (3, long_text),
    ]
    match_starts = {two_matches: [0, 2], long_text: list(range(300_000, 304_000, 2))}
    result = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "string(matches.start)", "score"
    )
    assert_same_rows(
        result,
        [
            (
                n,
                len(tokenize(t)),
                str(match_starts.get(t, [])),
                float(t in match_starts),
            )
            for n, t in rows
        ],
    )


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    for templates in ([], [Template("none", "...")]):
        with pytest.raises(ValueError, match="word"):
            scan_licenses(documents(spark, []), templates)
