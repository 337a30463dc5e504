"""Tests for list extraction and the web job, using synthetic pages."""

import hashlib
import random

import pytest

from rollbook.operators.listings import count_items
from rollbook.plans.web_job import (
    PageNotReadyError,
    convert_html_folder,
    convert_web_pages,
    publish_listings,
    scrape_records,
)
from rollbook.presets import WEB_DIRECTORY_RULES, WEB_FIELDS
from rollbook.sources.files import FILE_NOT_FOUND_MESSAGE
from tests.support import brute_force
from tests.support.awkward import HTML_FRAGMENTS
from tests.support.frames import (
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    write_files,
    written_bytes,
)

HEADER = b"name,link,address,phone,grades,charter,network\r\n"

# Maps the inner HTML of a school list to the non-empty fields of each expected record.
ITEM_CASES = {
    "<li></li>": [{}],
    '<li><a>Oak</a><a href="/b">Elm</a></li>': [{"name": "Oak"}],
    '<li><a href="/a?x=1&amp;y=2"> Oak <b> Hill </b></a></li>': [
        {"name": "OakHill", "link": "/a?x=1&y=2"}
    ],
    "<li><a href>A &amp; B<!-- c --><script>d</script></a></li>": [{"name": "A & B"}],
    '<li><div class="x address">1 Elm St<br>Alton</div></li>': [
        {"address": "1 Elm StAlton"}
    ],
    '<li><span class="phone">1</span><div class="phones">2</div><div class="Phone">3</div></li>': [
        {}
    ],
    '<LI><DIV class="phone">1</DIV><div class="phone">2</div></LI>': [{"phone": "1"}],
    '<li><div class="grades"><b>Grades Served:</b>&nbsp;K - 8</div></li>': [
        {"grades": "K - 8"}
    ],
    '<li><div class="network">Network: Oak Network:</div></li>': [{"network": "Oak"}],
    '<li><ul class="schools-list"><li><a>Oak</a></li></ul></li>': [
        {"name": "Oak"},
        {"name": "Oak"},
    ],
    '<li><a>Oak</a><li><div class="phone">1</div></li>': [
        {"name": "Oak", "phone": "1"},
        {"phone": "1"},
    ],
    "<li><a>Oak</span></li>Elm</a>": [{"name": "Oak"}],
    "</ul><li><a>Outside</a></li>": [],
    '<li><a>Cut short</a><div class="pho': [{"name": "Cut short"}],
}


def make_web_pages_df(spark, *html_pages):
    return make_df(spark, list(enumerate(html_pages)), "page_id BIGINT, html STRING")


def test_scrape_records_extracts_expected_fields(spark):
    pages_df = make_web_pages_df(
        spark, *[f'<ul class="schools-list">{inner_html}' for inner_html in ITEM_CASES]
    )
    expected = [
        (page_id, item_no, *[record.get(field, "") for field in WEB_FIELDS])
        for page_id, records in enumerate(ITEM_CASES.values())
        for item_no, record in enumerate(records, start=1)
    ]
    assert_same_rows(scrape_records(pages_df, "page_id"), expected)


def test_malformed_html_parsing_matches_standard_parser(spark):
    rng = random.Random(0)
    fragments = [
        *HTML_FRAGMENTS,
        "<a href=/x/>",
        "<a\nhref = 'y' >",
        "</li >",
        "</br>",
        "<p/>",
        "<SCRIPT a='>'>x</Script >",
    ]
    html_pages = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    expected = [
        (page_id, *item)
        for page_id, html in enumerate(html_pages)
        for item in brute_force.parse_school_items(html)
    ]
    assert_same_rows(
        scrape_records(make_web_pages_df(spark, *html_pages), "page_id"), expected
    )


def test_parses_deeply_nested_html(spark):
    records_df = scrape_records(
        make_web_pages_df(
            spark, "<ul class=schools-list>" + "<li></b>" * 30_000 + "<a>Oak"
        ),
        "page_id",
    )
    assert collect_tuples(records_df.groupBy("name").count()) == [("Oak", 30_000)]


def test_converts_html_folder_to_csv(spark, tmp_path):
    loaded_html = '<ul class="schools-list"><li><a href="/o">École, Oak</a></li><li></li></ul>'.encode()
    folder = write_files(
        tmp_path / "in",
        {
            "a/1.html": loaded_html,
            "2.HTM": b"<p>Loading",
            "3.html": b"",
            "4.txt": loaded_html,
        },
    )
    (tmp_path / "in/5.html").symlink_to(tmp_path / "nowhere")
    result = convert_html_folder(spark, folder, f"{tmp_path}/new/out")

    assert result.records_saved == 2
    assert written_bytes(tmp_path / "new/out/csv") == [
        HEADER + '"École, Oak",/o,,,,,\r\n,,,,,,\r\n'.encode()
    ]
    not_ready = [("2.HTM", None), ("3.html", None), ("5.html", FILE_NOT_FOUND_MESSAGE)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/new/out/not_ready"), not_ready)


def test_header_is_written_when_there_are_no_records(spark, tmp_path):
    assert (
        convert_web_pages(
            make_web_pages_df(spark, None, "<li>"), str(tmp_path)
        ).records_saved
        == 0
    )
    assert written_bytes(tmp_path / "csv") == [HEADER]


def test_strict_mode_fails_when_page_is_not_ready(spark, tmp_path):
    pages_df = make_web_pages_df(
        spark, "<ul class=schools-list><li>", "<ul class=loading><li>"
    )
    with pytest.raises(PageNotReadyError, match="page 1"):
        convert_web_pages(pages_df, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()
    with pytest.raises(Exception, match="No list items on page 1"):
        count_items(pages_df, WEB_DIRECTORY_RULES, strict=True).count()


def test_publishes_one_file_per_listing_from_latest_loaded_snapshot(spark, tmp_path):
    def publish(*snapshots):
        manifest = publish_listings(
            make_df(spark, snapshots, "web_snapshots"), f"{tmp_path}/new/out"
        ).collect()
        contents = {
            row.url: (tmp_path / "new/out" / row.file_name).read_bytes()
            for row in manifest
        }
        for row, content in zip(manifest, contents.values()):
            assert (row.byte_length, row.sha256) == (
                len(content),
                hashlib.sha256(content).hexdigest(),
            )
        return {
            row.url: (row.page_id, row.records, contents[row.url]) for row in manifest
        }

    def make_html(*names):
        return "<ul class=schools-list>" + "".join(
            f"<li><a>{name}</a></li>" for name in names
        )

    expected_csv = HEADER + '"Z,\né",,,,,,\r\n,,,,,,\r\nA,,,,,,\r\nA,,,,,,\r\n'.encode()
    initial_snapshots = [
        (1, "u", at(), make_html("Old")),
        (2, "u", at(), make_html("Z,\né", "", "A", "A")),
        (3, "u", at(9), None),
    ]
    assert publish(*initial_snapshots, (4, "U", at(), make_html("B"))) == {
        "u": (2, 4, expected_csv),
        "U": (4, 1, HEADER + b"B,,,,,,\r\n"),
    }
    assert publish((5, "u", at(), "Loading"), (6, "U", at(), make_html("C"))) == {
        "U": (6, 1, HEADER + b"C,,,,,,\r\n")
    }
    assert sorted(file.read_bytes() for file in tmp_path.glob("new/out/*.csv")) == [
        expected_csv,
        HEADER + b"C,,,,,,\r\n",
    ]
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/new/out/not_ready")) == [("u",)]
        and publish() == {}
    )
