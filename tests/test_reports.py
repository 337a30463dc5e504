"""Tests for report results and side outputs, using synthetic schools and hand-computed expected values."""

import logging

from rollbook.plans.document_audits import (
    STAGE_COUNT_COLUMNS,
    audit_page_delivery,
    find_conflicting_fields,
    find_multi_page_records,
)
from rollbook.plans.extraction import extract_records, get_incomplete_records
from rollbook.plans.history import diff_consecutive_crawls, save_school_versions
from rollbook.plans.list_reports import (
    find_shared_addresses,
    quarantine_invalid_entries,
)
from rollbook.plans.print_job import summarize_records
from rollbook.plans.reconciliation import align_with_list, count_defects_by_field
from rollbook.queries.audits import document_stage_counts
from rollbook.sources.tables import read_table
from tests.support.frames import (
    assert_same_rows,
    at,
    make_df,
    make_pages_df,
    collect_tuples,
)

OAK, ELM = "Oak Hill Academy", "Elm Street Lyceum"
FIRST = "1 Oak St, Alton, IL 62002"
SECOND = "2 Elm St, Alton, IL 62002"
LOWEST, HIGHEST = -(2**31), 2**31 - 1


def entry(entry_id, name, address, phone=None):
    return entry_id, 1, name, address, phone, "Charter", None, None, None, None


def make_crawl_rows(run_id, day, *schools):
    """Build the archive rows for one crawl from `(link, name)` pairs."""
    return [
        (run_id, n, "u", at(days=day), name, link, *[None] * 5)
        for n, (link, name) in enumerate(schools, start=1)
    ]


def test_top_ten_grade_ranges_break_ties_lexicographically(spark):
    grades = [f"{low} - 12" for low in range(1, 12)] + ["K - 8"] * 2
    lines = [line for grade_range in grades for line in (OAK, FIRST, grade_range)]
    summary_df = summarize_records(extract_records(make_pages_df(spark, {1: lines})))
    ranked = [
        row.item
        for row in summary_df.filter("section = 'grade_levels'")
        .orderBy("place")
        .collect()
    ]
    assert ranked == [
        "K - 8",
        *[f"{low} - 12" for low in (1, 10, 11, 2, 3, 4, 5, 6, 7)],
    ]


def test_label_counts_as_overwrite_only_when_it_follows_its_value(spark):
    lines = [
        OAK,
        FIRST,
        "SQRP Rating:",
        "Level 1",
        ELM,
        FIRST,
        SECOND,
        FIRST,
        "Level 2",
        "SQRP Rating:",
    ]
    assert_same_rows(
        find_conflicting_fields(make_pages_df(spark, {1: lines})),
        [
            (1, 2, "address", 3, 2, FIRST, FIRST),
            (1, 2, "sqrp_rating", 2, 2, "Level 2", ""),
        ],
    )


def test_extreme_page_numbers_cause_no_overflow_or_row_explosion(spark):
    pages_df = make_pages_df(
        spark, {LOWEST: [ELM, OAK], 7: ["3/20"], HIGHEST: [FIRST, "K - 8"]}
    )
    assert collect_tuples(find_multi_page_records(pages_df)) == [
        (1, 2, OAK, LOWEST, HIGHEST, 2, 2**32 - 3)
    ]
    assert collect_tuples(
        get_incomplete_records(pages_df).select("page_no", "line_no")
    ) == [(LOWEST, 1)]
    printouts_df = make_df(spark, [(1, None, None, HIGHEST)], "printouts")
    assert collect_tuples(audit_page_delivery(pages_df, printouts_df)) == [
        (1, HIGHEST, 3, 0, 0, HIGHEST - 2, 1, "incomplete")
    ]


def test_run_totals_are_logged(spark, awkward, caplog):
    with caplog.at_level(logging.INFO, "rollbook"):
        counts = document_stage_counts(spark, awkward.folder).collect()
    totals = {"documents": len(counts)} | {
        stage: sum(row[stage] for row in counts) for stage in STAGE_COUNT_COLUMNS
    }
    assert str(totals) in caplog.text


def test_records_join_to_entries_on_address_and_occurrence(spark):
    lines = ["Hill Academy", FIRST, "(312) 555-0100Charter", ELM, FIRST, ELM, FIRST]
    entries = [
        entry(9, ELM, FIRST),
        entry(4, OAK, FIRST, "(312) 555-0100"),
        entry(5, OAK, None),
    ]
    input_dfs = (
        extract_records(make_pages_df(spark, {1: lines})),
        make_df(spark, [(1, 1, None, None)], "printouts"),
        make_df(spark, entries, "school_list"),
    )
    assert_same_rows(
        align_with_list(*input_dfs),
        [
            (1, FIRST, 1, 1, 4, "differs", 2),
            (1, FIRST, 2, 2, 9, "equal", 0),
            (1, FIRST, 3, 3, None, "only_extracted", None),
            (1, "", 1, None, 5, "only_listed", None),
        ],
    )
    defects_df = count_defects_by_field(*input_dfs).filter("outcome != 'equal'")
    assert_same_rows(
        defects_df,
        [("school_name", "tail_only", 1, 0.5), ("phone_number", "glued", 1, 0.5)],
    )


def test_every_entry_is_written_to_either_clean_or_quarantine(spark, sample, tmp_path):
    problems_df = quarantine_invalid_entries(
        read_table(spark, sample.folder, "school_list"), str(tmp_path)
    )
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.union(quarantine_df.drop("problems")), sample.rows("school_list")
    )
    assert_same_rows(
        quarantine_df.select("entry_id"),
        set(collect_tuples(problems_df.select("entry_id"))),
    )


def test_shared_addresses_ignore_case_and_surrounding_whitespace(spark):
    entries = [
        entry(1, OAK, "1 Große Str"),
        entry(2, " oak hill academy", "1 GROSSE STR\t"),
        entry(3, ELM, " "),
    ]
    shared_df = find_shared_addresses(make_df(spark, entries, "school_list"))
    assert collect_tuples(shared_df) == [("1 GROSSE STR", 2, 1, 1, 0, "repeated")]


def test_reverting_to_previous_name_saves_new_version(spark, tmp_path):
    rows = [
        row
        for day, name in enumerate([OAK, OAK, ELM, OAK])
        for row in make_crawl_rows(9 - day, day, ("/a", name)) * 2
    ]
    save_school_versions(make_df(spark, rows, "scrape_archive"), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(
            "version_no", "name", "valid_from", "valid_to", "sightings"
        ),
        [
            (1, OAK, at(), at(days=2), 2),
            (2, ELM, at(days=2), at(days=3), 1),
            (3, OAK, at(days=3), None, 1),
        ],
    )


def test_crawl_without_links_is_included_in_diff(spark):
    rows = (
        make_crawl_rows(3, 0, ("/a", OAK))
        + make_crawl_rows(1, 1, ("/a", ELM), ("/a", OAK), ("/b", ELM))
        + make_crawl_rows(2, 2, ("", OAK))
    )
    assert_same_rows(
        diff_consecutive_crawls(make_df(spark, rows, "scrape_archive")).drop("url"),
        [(1, "/a", 3, "changed", "name"), (1, "/b", 3, "added", "")]
        + [(2, link, 1, "removed", "") for link in ("/a", "/b")],
    )
