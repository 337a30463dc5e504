"""Tests for Order MinHash fingerprints against a reference implementation, and for their similarity scores."""

import random
import re
import struct
from collections import Counter, defaultdict
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from rollbook.llm.fingerprints import OrderMinHash
from tests.llm.corpora import (
    documents,
    edited,
    generate_text,
    generate_corpus_rows,
    words_of,
)
from tests.support.frames import get_final_plan, make_df, collect_tuples


def xxhash64_low_32_bits(*parts):
    """Return the low 32 bits of Spark's `xxhash64`, which uses the running hash as the seed for each argument."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return struct.unpack("<ii", struct.pack("<Q", digest))[0]


def reference_signatures(text, minhash):
    """Return, for each signature, the ranks of its lowest-ranked (k-mer, occurrence number) pairs in text order."""
    words = words_of(text)
    kmer_counts = Counter()
    candidates_by_bin = defaultdict(list)
    for pos in range(len(words)):
        kmer = xxhash64_low_32_bits(
            *(
                word.encode()
                for word in reversed(words[max(pos - minhash.k + 1, 0) : pos + 1])
            )
        )
        rank = xxhash64_low_32_bits(
            struct.pack("<q", kmer), struct.pack("<i", kmer_counts[kmer])
        )
        kmer_counts[kmer] += 1
        candidates_by_bin[(rank + 2**31) >> 32 - minhash.signature_bits].append(
            (rank, pos)
        )
    bins = [
        sorted(candidates_by_bin[i])[: minhash.tuple_size]
        for i in range(2**minhash.signature_bits)
    ]
    selected = (
        bin_entries and sum(bins[i:] + bins[:i], [])[: minhash.tuple_size]
        for i, bin_entries in enumerate(bins)
    )
    return [
        tuple(rank for rank, _ in sorted(entries, key=lambda entry: entry[1]))
        for entries in selected
    ]


def likeness(spark, minhash, pairs):
    pairs_df = make_df(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], "n INT, a STRING, b STRING"
    )
    fingerprints_df = minhash.with_fingerprint(
        minhash.with_fingerprint(pairs_df, "a", "a"), "b", "b"
    )
    return [
        score
        for _, score in sorted(
            collect_tuples(fingerprints_df.select("n", minhash.likeness("a", "b")))
        )
    ]


def test_signatures_map_one_to_one_to_reference_tuples(spark):
    minhash = OrderMinHash()
    docs = documents(spark, [*generate_corpus_rows(), (1, "a b c " * 40_000)])
    result = minhash.with_fingerprint(docs)
    assert result.columns == [*docs.columns, "fingerprint"] and not re.search(
        "Python|Arrow", get_final_plan(result)
    )

    pairs = {
        pair
        for text, fingerprint in collect_tuples(result.select("text", "fingerprint"))
        for pair in zip(
            reference_signatures(text, minhash),
            re.findall(".{8}", fingerprint),
            strict=True,
        )
    }
    assert (
        len(pairs)
        == len({ranks for ranks, _ in pairs})
        == len({signature for _, signature in pairs})
    )
    assert ((), "--------") in pairs


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(0)
    text = generate_text(rng, 2000)
    variants = [
        text,
        *(edited(rng, text, num_edits) for num_edits in (20, 120, 500)),
        generate_text(rng, 2000),
    ]
    scores = likeness(spark, OrderMinHash(), [(text, variant) for variant in variants])
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and all(a > b for a, b in combinations(scores, 2))
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = [f"w{i}" for i in range(3000)]
    pairs = [
        (" ".join(words), " ".join(variant))
        for variant in (words[::-1], words + words[:1] * 9000)
    ]
    assert all(score < 0.25 for score in likeness(spark, OrderMinHash(k=1), pairs))


def test_similarity_is_sensitive_to_word_order_in_short_texts(spark):
    texts = [[f"w{i}" for i in range(length)] for length in (2, 20, 50)]
    pairs = [(" ".join(words), " ".join(reversed(words))) for words in texts]
    assert likeness(spark, OrderMinHash(k=1), pairs) == [0, 0, 0]


def test_handles_blank_texts_and_empty_input(spark):
    assert likeness(
        spark, OrderMinHash(), [(None, ""), (" ", "word"), ("word", " word\n")]
    ) == [1, 0, 1]
    assert (
        OrderMinHash()
        .with_fingerprint(documents(spark, []))
        .filter(F.col("fingerprint") != "")
        .isEmpty()
    )
