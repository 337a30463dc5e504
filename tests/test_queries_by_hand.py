"""Query tests on small synthetic inputs with hand-computed expected results."""

import pytest

from rollbook.queries import audits, crawls, school_list
from tests.support.frames import assert_same_rows, at, write_tables

OAK = "Oak Hill Academy"
ELM = "Elm Street Lyceum"
NOTICE = "Enrolment is open"
ADDRESS = "1 Oak St, Alton, IL 62002"
PROFILE = "https://www.schools.example/school/"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables).folder)


def page(doc_id, page_no, *lines, error=None):
    return doc_id, page_no, "\n".join(lines), error, at()


def entry(entry_id, region=1, address=None, grades=None, rating=None, url=None):
    return entry_id, region, OAK, address, None, None, grades, rating, url, None


def test_banner_count_uses_first_banner_from_valid_pages(run):
    pages = [
        page(1, 3, "9 Results", OAK, ADDRESS),
        page(1, 2, "5 results", " Showing 3 Results ", "4 Results"),
        page(1, 1, "7 Results", error="failed"),
        *[page(2, 1, "1 Results", OAK, ADDRESS, ELM, ADDRESS)] * 2,
        page(3, 1, "1234567890 Results", "About 5 Results"),
    ]
    expected = [(1, 3, 1, 2), (2, 1, 2, -1), (3, None, 0, None)]
    assert_same_rows(run(audits.banner_count_check, printout_pages=pages), expected)


def test_dropped_line_is_counted_under_first_matching_reason(run):
    concatenated_line = f"{PROFILE}oak/Privacy - Terms"
    pages = [
        *[
            page(
                1, 1, " ", concatenated_line, "7/4/25 Find a Charter School", "1/2", OAK
            )
        ]
        * 2,
        page(
            2,
            1,
            "",
            "",
            "Privacy - Terms",
            "7/4/25 (312) 555-0100",
            "2 Results",
            "So many more Results",
        ),
    ]
    expected = [("blank", 3, 2, 0), ("legal", 2, 2, 1), ("date", 1, 1, 1)]
    expected += [(reason, 1, 1, 0) for reason in ("title", "page_number", "banner")]
    assert_same_rows(run(audits.dropped_line_audit, printout_pages=pages), expected)


def test_noise_candidate_requires_rejection_in_three_documents(run):
    pages = [
        page(1, 1, NOTICE, NOTICE, ELM, ELM),
        page(2, 1, NOTICE, ELM),
        page(3, 1, NOTICE, ELM, ADDRESS),
    ]
    result_df = run(
        audits.noise_rule_candidates,
        printout_pages=[*pages, page(4, 1, NOTICE, ADDRESS), pages[0]],
    )
    assert_same_rows(result_df, [(NOTICE, 5, 4, 3, 0.8)])


def test_rule_change_impact_reports_added_removed_and_changed_records(run):
    date_prefixed_line = "1/2/24 in the morning"
    pages = [
        page(
            1,
            1,
            OAK,
            ADDRESS,
            "Level 1",
            "NORTH ANNEX",
            "2 Elm St, Alton, IL 62002",
            "Level 2",
            ELM,
            ADDRESS,
        ),
        page(2, 1, "", date_prefixed_line, ADDRESS),
    ]
    assert_same_rows(
        run(audits.rule_change_impact, printout_pages=pages),
        [
            (1, 1, 1, "changed", OAK, "address,sqrp_rating"),
            (1, 1, 4, "added", "NORTH ANNEX", ""),
            (2, 1, 2, "removed", date_prefixed_line, ""),
        ],
    )


def test_rating_transitions_are_ordered_by_print_time(run):
    def make_school_lines(slug, level):
        return OAK, ADDRESS, f"Level {level}", f"{PROFILE}{slug}/"

    pages = [
        page(1, 1, *make_school_lines("oak", 2), *make_school_lines("elm", 2)),
        page(
            2,
            1,
            *make_school_lines("oak", 1),
            *make_school_lines("oak", 3),
            *make_school_lines("elm", 1),
        ),
        page(3, 1, *make_school_lines("oak", 2)),
        page(4, 1, *make_school_lines("oak", 3)),
    ]
    printouts = [
        (1, 1, at(days=5), 1),
        (2, 1, at(), 1),
        (3, 1, at(days=5), 1),
        (4, 1, None, 1),
    ]
    result_df = run(
        crawls.rating_transitions, printout_pages=pages, printouts=printouts
    )
    assert_same_rows(
        result_df, [("Level 1", "Level 2", 2, 2), ("Level 2", "Level 2", 1, 1)]
    )


def test_school_is_counted_once_in_its_latest_network(run):
    crawled = [
        ("/a", "Old", 0),
        ("/a", "Oak", 1),
        ("/b", "Oak", 0),
        ("/c", "Oak", 0),
        ("/d", None, 0),
        ("", "Oak", 0),
    ]
    archive = [
        (-n, 1, "u", at(seconds), OAK, link, *[None] * 4, network)
        for n, (link, network, seconds) in enumerate(crawled)
    ]
    ratings = [("/a", "Level 1"), ("/a", "Level 3"), ("/b", None), ("/b", "Level 2")]
    entries = [
        entry(n, rating=rating, url=url) for n, (url, rating) in enumerate(ratings)
    ]
    result_df = run(
        crawls.network_rating_profile, scrape_archive=archive, school_list=entries
    )
    assert_same_rows(
        result_df,
        [
            ("Oak", "Level 1", 1, 3, 1 / 3),
            ("Oak", "", 2, 3, 2 / 3),
            ("", "", 1, 1, 1.0),
        ],
    )


def test_each_location_rollup_level_sums_to_grand_total(run):
    entries = [
        entry(1, address=ADDRESS, grades="9 - 12", rating="Level 1"),
        entry(2, address="2 Elm St, Suite 1, ALTON, IL 62003-1234", rating=""),
        entry(3, address=ADDRESS + " ", grades="2012"),
        entry(4),
    ]
    assert_same_rows(
        run(school_list.schools_by_place, school_list=entries),
        [
            ("zip", "IL", "ALTON", "62002", 1, 1, 1),
            ("zip", "IL", "ALTON", "62003", 1, 0, 0),
            ("zip", "", "", "", 2, 0, 1),
            ("city", "IL", "ALTON", None, 2, 1, 1),
            ("city", "", "", None, 2, 0, 1),
            ("state", "IL", None, None, 2, 1, 1),
            ("state", "", None, None, 2, 0, 1),
            ("all", None, None, None, 4, 1, 2),
        ],
    )


def test_grade_coverage_counts_only_valid_ranges(run):
    ranges = [
        "PK - 1",
        "K-2",
        "K-2",
        "11 -12",
        "5 - 3",
        "9 - 13",
        "k - 8",
        " 1 - 8",
        "7",
        "N/A",
        "2024-2025",
        None,
    ]
    entries = [
        *(entry(n, grades=grades) for n, grades in enumerate(ranges)),
        entry(99, None, grades="4 - 4"),
    ]
    school_counts = {
        (1, -1): 1,
        (1, 0): 3,
        (1, 1): 3,
        (1, 2): 2,
        (1, 11): 1,
        (1, 12): 1,
        (None, 4): 1,
    }
    expected = [
        (region, grade, school_counts.get((region, grade), 0))
        for region in (1, None)
        for grade in range(-1, 13)
    ]
    assert_same_rows(run(school_list.grade_coverage, school_list=entries), expected)
