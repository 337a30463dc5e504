"""Tests that line sorting uses more partitions, rather than larger ones, as the input grows. Schools are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook.operators import partitioning
from rollbook.operators.ordered import BLOCK_COLUMN
from rollbook.operators.pages import (
    _LINE_EXPANSION_FACTOR,
    PAGES_PER_BLOCK,
    _deduplicate_within_partitions,
    pages_in_order,
    text_parts,
)
from rollbook.plans import document_audits
from rollbook.workspace import materialize_as_table
from tests.support.frames import assert_same_rows, get_final_plan, make_pages_df

NAME = "Oak Hill Academy"
FIRST = "1 Oak St, Alton, IL 62002"
SECOND = "2 Elm St, Alton, IL 62002"


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "_BYTES_PER_TASK", 8_000, raising=False)


def make_stored_document(spark, num_pages):
    """Materialize a document where each page adds a second address to the previous record, then starts a new one."""
    return materialize_as_table(
        make_pages_df(
            spark, dict.fromkeys(range(1, num_pages + 1), [SECOND, NAME, FIRST])
        ).coalesce(1)
    )


def count_line_tasks(report_df):
    (num_tasks,) = set(
        re.findall(
            r"_block#\d+, (\d+)\), REPARTITION_BY_NUM", get_final_plan(report_df)
        )
    )
    return int(num_tasks)


def test_multi_page_records_partition_count_scales_with_input(spark):
    small_df, large_df = (
        document_audits.find_multi_page_records(make_stored_document(spark, num_pages))
        for num_pages in (100, 600)
    )
    assert (
        count_line_tasks(large_df)
        > count_line_tasks(small_df)
        > partitioning.get_shuffle_partitions(spark)
    )
    assert_same_rows(
        large_df, [(1, page, NAME, page, page + 1, 1, 0) for page in range(1, 600)]
    )


def test_conflicting_fields_partition_count_scales_with_input(spark, monkeypatch):
    partition_counts = []
    original_materialize = document_audits.materialize

    def materialize_spy(lines_df):
        materialized_df = original_materialize(lines_df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(document_audits, "materialize", materialize_spy)
    _, large_df = (
        document_audits.find_conflicting_fields(make_stored_document(spark, num_pages))
        for num_pages in (100, 600)
    )
    assert (
        partition_counts[1]
        > partition_counts[0]
        > partitioning.get_shuffle_partitions(spark)
    )
    assert_same_rows(
        large_df, [(1, page, "address", 2, 2, FIRST, SECOND) for page in range(1, 600)]
    )


@pytest.fixture
def joined_lines(monkeypatch):
    """Record how many lines each audit passes to its join, which uses the session's fixed shuffle partition count."""
    counts = []
    original_look_up = document_audits.look_up

    def look_up_spy(lines_df, *args):
        counts.append(lines_df.count())
        return original_look_up(lines_df, *args)

    monkeypatch.setattr(document_audits, "look_up", look_up_spy)
    return counts


def test_conflicting_fields_in_short_documents_are_found_without_joining_lines(
    spark, joined_lines
):
    documents = [{1: [NAME, FIRST], 2: [SECOND, NAME, FIRST]}] * 20
    conflicts_df = document_audits.find_conflicting_fields(
        make_pages_df(spark, *documents)
    )
    assert joined_lines == [0]
    assert_same_rows(
        conflicts_df,
        [(doc_id, 1, "address", 2, 2, FIRST, SECOND) for doc_id in range(1, 21)],
    )


def test_only_records_at_block_boundaries_are_joined(spark, joined_lines):
    num_pages = 3 * PAGES_PER_BLOCK - 1
    conflicts_df = document_audits.find_conflicting_fields(
        make_stored_document(spark, num_pages)
    )
    # Lines from the first record, the two that span a block boundary, and the last, which has no second address.
    assert joined_lines == [3 + 2 * 3 + 2]
    assert_same_rows(
        conflicts_df,
        [(1, page, "address", 2, 2, FIRST, SECOND) for page in range(1, num_pages)],
    )


@pytest.mark.parametrize("step", [1, PAGES_PER_BLOCK // 2, PAGES_PER_BLOCK])
def test_conflicting_fields_are_independent_of_block_boundaries(spark, step):
    label = "SQRP Rating:"
    schools = [
        [
            NAME,
            FIRST,
            label,
            label,
            "Level 1",
            SECOND,
            label,
            "Level 2",
            FIRST,
            "Level 1",
        ],
        [NAME, FIRST, FIRST, label, label],
        [NAME, "Level 1", "Level 2"],
        [NAME, "Level 2", label, FIRST],
    ]
    lines = [line for school in schools for line in school]
    assert_same_rows(
        document_audits.find_conflicting_fields(
            make_pages_df(
                spark, {n * step: [line] for n, line in enumerate(lines, start=1)}
            )
        ),
        [
            (1, 1, "address", 3, 2, FIRST, FIRST),
            (1, 1, "sqrp_rating", 4, 3, "Level 1", "Level 1"),
            (1, 4, "sqrp_rating", 2, 2, "Level 2", ""),
        ],
    )


@pytest.mark.parametrize("step", [pages_in_order, text_parts])
@pytest.mark.parametrize("session_tasks", [8, 500])
def test_page_text_partition_count_is_based_on_input_size(
    spark, configure, step, session_tasks
):
    configure({"spark.sql.shuffle.partitions": str(session_tasks)})
    pages_df = make_stored_document(spark, 600)
    result_df = step(pages_df)
    plan = get_final_plan(result_df).split("\n")
    shuffle_inputs = [
        next_line
        for line, next_line in zip(plan, plan[1:])
        if "ENSURE_REQUIREMENTS" in line
    ]
    assert shuffle_inputs and not any(
        "collect_set" in line or "text#" in line for line in shuffle_inputs
    )
    assert result_df.rdd.getNumPartitions() == partitioning.estimate_partitions(
        pages_df, _LINE_EXPANSION_FACTOR
    )


def test_duplicate_pages_are_deduplicated_in_parallel_and_counted_once(spark):
    duplicates_df = (
        spark.range(0, 4_000, numPartitions=20)
        .drop("id")
        .crossJoin(F.broadcast(make_stored_document(spark, 1)))
    )
    deduplicated_df = _deduplicate_within_partitions(
        duplicates_df.withColumn(BLOCK_COLUMN, F.lit(0)), "doc_id", 50
    )
    assert deduplicated_df.count() == 20
    assert deduplicated_df.select(F.spark_partition_id()).distinct().count() > 10
    assert_same_rows(
        pages_in_order(materialize_as_table(duplicates_df)).select("doc_id", "page_no"),
        [(1, 1)],
    )
