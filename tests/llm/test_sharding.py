"""Test sharding against a reference best-fit decreasing implementation that packs one group at a time."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm.ordered_set import OrderedSet
from rollbook.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)
from tests.llm.corpora import documents, generate_corpus_rows
from tests.support.frames import assert_same_rows, collect_tuples

SIZE_LISTS = st.lists(st.integers(1, 30), max_size=60)


def reference_best_fit_decreasing(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, shard) for shard, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(max(capacity, size))
        shard = min(candidates)[1] if candidates else len(free_space) - 1
        free_space[shard] -= size
        yield size, shard


def build_size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def compute_shard_loads(assignments):
    loads = Counter()
    for size, shard in assignments:
        loads[shard] += size
    return loads


@given(SIZE_LISTS, st.integers(1, 60))
def test_histogram_packing_matches_per_group_packing(sizes, capacity):
    placements = best_fit_decreasing(build_size_histogram(sizes), capacity)
    assignments = [
        (size, shard) for size, n_groups, shard in placements for _ in range(n_groups)
    ]
    assert assignments == list(reference_best_fit_decreasing(sizes, capacity))


@given(SIZE_LISTS, st.integers(1, 8))
def test_min_capacity_fits_within_shard_count(sizes, shards):
    assert (
        len(
            compute_shard_loads(
                reference_best_fit_decreasing(
                    sizes, find_min_capacity(build_size_histogram(sizes), shards)
                )
            )
        )
        <= shards
    )


def test_ordered_set_stays_balanced_on_sorted_keys():
    tree = OrderedSet()
    for number in range(20_000):
        tree.add((number * 2,))
    assert [tree.pop_at_least((bound,)) for bound in (7, 7, 39_998, 39_998)] == [
        (8,),
        (10,),
        (39_998,),
        None,
    ]


def test_fixed_shard_count_balances_remaining_shards_under_skew(spark):
    rows = [
        *generate_corpus_rows(),
        *[(1000 + number, "the same " * 100) for number in range(100)],
        (2000, "long" * 10**6),
    ]
    manifest = assign_shards(documents(spark, rows), shards=7)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(manifest.select("doc_id", "size", "text_crc32"), expected)

    slots = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in manifest.collect():
        slots[row.shard].append(row.slot)
        shards_by_text[row.size, row.text_crc32].add(row.shard)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    loads = compute_shard_loads(collect_tuples(manifest.select("size", "shard")))
    other_loads = [loads[shard] for shard in range(2, 7)]
    assert (
        len(loads) == 7
        and loads[1] == 908 * 100
        and max(other_loads) < 1.01 * min(other_loads)
    )


def test_fixed_capacity_shards_round_trip(spark, tmp_path):
    rows = generate_corpus_rows()
    sources = [
        None if number % 17 == 0 else f"s{number % 17}" for number in range(len(rows))
    ]
    docs = documents(spark, rows, sources)
    write_shards(docs, str(tmp_path / "out"), capacity=9000, group=F.col("source"))

    stored = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(stored.drop("shard"), collect_tuples(docs))
    assert "former_shard" in stored.columns
    group_sizes = compute_shard_loads(
        (len((text or "").encode()) + 8, source)
        for (_, text), source in zip(rows, sources)
    )
    shard_loads = compute_shard_loads(
        collect_tuples(stored.selectExpr("zeroifnull(octet_length(text)) + 8", "shard"))
    )
    assert shard_loads == compute_shard_loads(
        reference_best_fit_decreasing(group_sizes.values(), 9000)
    )


def test_empty_input_and_invalid_arguments(spark):
    assert assign_shards(documents(spark, []), shards=3).isEmpty()
    for kwargs in ({}, {"capacity": 5, "shards": 5}, {"shards": 0}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(documents(spark, []), **kwargs)
