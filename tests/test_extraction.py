"""Tests for line classification and record extraction, using hand-computed cases. The schools are fictional."""

from dataclasses import replace

import pytest

from rollbook.operators.pages import PAGES_PER_BLOCK
from rollbook.plans.extraction import (
    get_classified_lines,
    extract_records,
    get_incomplete_records,
)
from rollbook.plans.print_job import convert_pages
from rollbook.presets import (
    DIRECTORY_REPAIR_RULES,
    LENIENT_DIRECTORY_RULES,
    PRINTED_DIRECTORY_RULES,
)
from rollbook.rules import (
    LineRule,
    NoiseRule,
    TextRules,
    equal_to,
    matching_fully,
    name_like,
    starting_with,
)
from tests.support.frames import assert_same_rows, make_pages_df, collect_tuples

OAK, ELM = "Oak Hill Academy", "Elm Street Lyceum"
FIRST = "1 Oak St, Alton, IL 62002"
SECOND = "2 Elm St, Alton, IL 62002"
URL = "https://www.schools.example/school/oak/"

LINE_CASES = {
    "3/20": None,
    "3/20/25": "unknown",
    "7/4/25, 9:00 AM": None,
    "7/5/25, 9:00 AM": "unknown",
    "Showing 12 Results": None,
    "Great Results Prep School": "start",
    "K - 8 Privacy - Terms": None,
    "privacy - terms": "start",
    "(312) 555-0100Charter": "phone",
    f"{FIRST} (312) 555-0100": "phone",
    "(312)555-0100": "start",
    f"{FIRST}-1234": "address",
    f"{FIRST}Charter": "start",
    "1 Elm St, Gary, IN 46402": "start",
    f"{URL} more": "url",
    f"see {URL}": "start",
    "\t Charter\r": "charter_type",
    "PK-5": "grade_levels",
    "N/A": "grade_levels",
    "2024-2025": "grade_levels",
    "K": "unknown",
    "Level 1+": "sqrp_rating",
    "Level 10": "unknown",
    "SQRP Rating:": "sqrp_rating_line",
    "School Profile: none": "profile_line",
    "West Annex": "unknown",
    "West Anne🍁": "unknown",
    "North Annex": "start",
    "NORTH ANNEX": "unknown",
    "12345678901": "start",
}

# Each case pairs a document's lines with the expected (name, address, rating) records.
RECORD_CASES = [
    ([OAK, FIRST, ELM, SECOND], [(OAK, FIRST, ""), (ELM, SECOND, "")]),
    ([OAK, "K - 8", ELM, SECOND], [(ELM, SECOND, "")]),
    ([FIRST, "Level 1", OAK, SECOND], [(OAK, SECOND, "")]),
    ([OAK, FIRST, SECOND], [(OAK, SECOND, "")]),
    ([OAK, FIRST, "Level 1", "SQRP Rating:"], [(OAK, FIRST, "")]),
    ([OAK, FIRST, "SQRP Rating:", "Level 1"], [(OAK, FIRST, "Level 1")]),
    ([OAK, FIRST, "SQRP Rating: SQRP Rating: x"], [(OAK, FIRST, "x")]),
    ([OAK, "North Annex", FIRST], [("North Annex", FIRST, "")]),
    ([OAK, "West Annex", FIRST], [(OAK, FIRST, "")]),
    ([OAK, FIRST, "NORTH ANNEX", SECOND], [(OAK, SECOND, "")]),
    ([OAK, FIRST, "some stray text", "Level 1"], [(OAK, FIRST, "")]),
    ([OAK, FIRST, OAK, FIRST], [(OAK, FIRST, ""), (OAK, FIRST, "")]),
    (
        [OAK, "", "3/20", "Privacy - Terms", FIRST, "2 Results", "Level 2"],
        [(OAK, FIRST, "Level 2")],
    ),
    ([OAK], []),
    ([FIRST], []),
]


def paginate(lines, per_page, page_step):
    return {
        1 + start * page_step: lines[start : start + per_page]
        for start in range(0, len(lines), per_page)
    }


parametrize_pagination = pytest.mark.parametrize(
    ("per_page", "page_step"),
    [(99, 1), (1, 1), (1, PAGES_PER_BLOCK), (2, PAGES_PER_BLOCK)],
    ids=["one page", "a page per line", "a block per line", "two lines per block"],
)


def test_lines_are_dropped_classified_or_marked_as_record_starts(spark):
    classified_lines = get_classified_lines(
        make_pages_df(spark, {1: LINE_CASES})
    ).collect()
    label_by_line_no = {
        row.line_no: "start" if row.is_start else row.line_type
        for row in classified_lines
    }
    assert {
        line: label_by_line_no.get(line_no)
        for line_no, line in enumerate(LINE_CASES, start=1)
    } == LINE_CASES


@parametrize_pagination
def test_records_do_not_depend_on_page_breaks(spark, per_page, page_step):
    records_df = extract_records(
        make_pages_df(
            spark, *[paginate(lines, per_page, page_step) for lines, _ in RECORD_CASES]
        )
    )
    expected = [
        (doc_id, *record, "Charter")
        for doc_id, (_, doc_records) in enumerate(RECORD_CASES, start=1)
        for record in doc_records
    ]
    assert_same_rows(
        records_df.select(
            "doc_id", "school_name", "address", "sqrp_rating", "charter_type"
        ),
        expected,
    )


@parametrize_pagination
def test_incomplete_records_account_for_gaps_in_record_numbers(
    spark, per_page, page_step
):
    pages_df = make_pages_df(
        spark,
        paginate(
            ["Charter", "K - 8", FIRST, OAK, "9 - 12", ELM, SECOND, OAK],
            per_page,
            page_step,
        ),
    )
    assert collect_tuples(
        extract_records(pages_df).select("record_no", "school_name")
    ) == [(2, ELM)]
    assert_same_rows(
        get_incomplete_records(pages_df).select(
            "record_no", "reason", "school_name", "address", "grade_levels"
        ),
        [
            (0, "no_name", "", FIRST, "K - 8"),
            (1, "no_address", OAK, "", "9 - 12"),
            (3, "no_address", OAK, "", ""),
        ],
    )


@parametrize_pagination
def test_repairs_apply_across_pages_and_are_disabled_by_default(
    spark, per_page, page_step
):
    name_prefix = "Juniper Community Charter School Alliance -"
    lines = [
        name_prefix,
        "3/20",
        "Lower School",
        FIRST + "Charter",
        "(312) 555-0100Charter",
        URL[:-1] + "-",
        "",
        "hill-1/",
    ]
    pages_df = make_pages_df(spark, paginate(lines, per_page, page_step))
    assert extract_records(pages_df).isEmpty()
    assert collect_tuples(
        extract_records(pages_df, repairs=DIRECTORY_REPAIR_RULES)
    ) == [
        (
            1,
            1,
            f"{name_prefix} Lower School",
            FIRST,
            "(312) 555-0100",
            "Charter",
            "",
            "",
            URL[:-1] + "-hill-1/",
        )
    ]


def test_concatenated_suffix_is_split_after_any_unicode_digit(spark):
    address = "1 Oak St, Alton, IL 6060\U0001d7d7"
    records_df = extract_records(
        make_pages_df(spark, {1: [OAK, address + "Charter"]}),
        repairs=DIRECTORY_REPAIR_RULES,
    )
    assert collect_tuples(records_df.select("address")) == [(address,)]


def test_lenient_rules(spark):
    pages_df = make_pages_df(
        spark,
        {
            1: [
                "NORTH ANNEX",
                "1/2/24, 9:00 am",
                "1 Elm St, Gary, IN 46402",
                "(312)555-0100",
            ]
        },
    )
    assert collect_tuples(
        extract_records(pages_df, LENIENT_DIRECTORY_RULES).select(
            "school_name", "address", "phone_number"
        )
    ) == [("NORTH ANNEX", "1 Elm St, Gary, IN 46402", "(312)555-0100")]


def test_custom_rules_support_other_document_types(spark, tmp_path):
    menu_rules = TextRules(
        noise=(NoiseRule("remark", starting_with("#")),),
        lines=(
            LineRule("price", matching_fully(r"\$\d+"), "price"),
            LineRule("side", starting_with("With:"), "side", label="With:"),
        ),
        opens_record=name_like(longer_than=2),
        fields=("dish", "price", "side"),
        required=("dish", "price"),
        defaults=(("side", "bread"),),
        rankings=(("side", 1),),
    )
    pages_df = make_pages_df(
        spark, {1: ["Soup", "# of the day", "$4", "Stew", "With: rice", "$9", "Cake"]}
    )
    result = convert_pages(pages_df, str(tmp_path), rules=menu_rules)
    assert_same_rows(
        result.records, [(1, 1, "Soup", "$4", "bread"), (1, 2, "Stew", "$9", "rice")]
    )
    assert_same_rows(
        result.summary, [("totals", "schools", 1, 2), ("side", "bread", 1, 1)]
    )


def test_invalid_rules_fail_fast():
    with pytest.raises(ValueError, match="fax"):
        PRINTED_DIRECTORY_RULES.edited(fax=equal_to("x"))
    with pytest.raises(ValueError, match="county"):
        replace(PRINTED_DIRECTORY_RULES, required=("county",))
