"""Tests that column functions match Python's string methods, the `csv` module and RFC 3986."""

import csv
import io
import re
from datetime import UTC, date, datetime
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions import csv_text, links, text, times
from rollbook.presets import FIELD_FORMATS
from tests.support import brute_force
from tests.support.frames import apply_column_function, make_df, collect_tuples

EDGE_CASE_TEXTS = st.lists(
    st.text(text.WHITESPACE + "aZ9٣ßǅⒶª~!\0\u200b\ufeff🍁", max_size=6),
    min_size=100,
    max_size=100,
)
EDGE_CASE_LINKS = st.lists(
    st.sampled_from([*"/.?#x/", "..", "s:", "//"]), max_size=9
).map("".join)
CSV_ROWS = st.lists(
    st.lists(st.text('a,"\r\n\\ é\0', max_size=4), min_size=1, max_size=3),
    min_size=30,
    max_size=30,
)


@settings(max_examples=8)
@given(EDGE_CASE_TEXTS)
def test_strip_and_is_upper_match_python(spark, values):
    assert apply_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]
    assert apply_column_function(spark, text.is_upper, values) == [
        value.isupper() for value in values
    ]


def test_regex_semantics_match_python(spark):
    values = [
        "٣ A\rB IL\x1f62002",
        "1 A\nB IL 62002",
        "1 A IL 62002\n",
        "1 A IL 62002 ",
        "K - ８",
        "N/A ",
        "N/A",
        "",
    ]
    for pattern in [*FIELD_FORMATS.values(), r"\S+", r"[^\s]+", r"\\s"]:
        for spark_func, python_func in [
            (text.matches, re.search),
            (text.matches_fully, re.fullmatch),
        ]:
            expected = [bool(python_func(pattern, value)) for value in values]
            assert (
                apply_column_function(
                    spark, partial(spark_func, pattern=pattern), values
                )
                == expected
            )


def test_strip_label_removes_every_occurrence(spark):
    values = ["Network: Oak Network:", "Network:", "Network: Oak", None]
    assert apply_column_function(
        spark, lambda value: text.strip_label(value, "Network:"), values
    ) == ["Oak", "", "Oak", None]


def test_shape(spark):
    assert apply_column_function(
        spark, text.shape, ["(100)555-0100Charter", "École ٣🍁"]
    ) == ["(9)9-9a", "a 9🍁"]


def test_calendar_functions_use_utc(spark):
    timestamps = [
        (datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),),
    ]
    actual_df = make_df(spark, timestamps, "t TIMESTAMP").select(
        times.to_utc_date("t"),
        times.to_utc_week_start("t"),
        times.to_utc_month_start("t"),
    )
    assert collect_tuples(actual_df) == [
        (date(2024, 3, 31), date(2024, 3, 25), date(2024, 3, 1)),
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)),
    ]


def test_resolve_link_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/.": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "g;x?y#s": "http://a/b/c/g;x?y",
        "..": "http://a/b/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
    }
    resolve = partial(links.resolve_link, F.lit("http://a/b/c/d;p?q"))
    assert apply_column_function(spark, resolve, examples) == list(examples.values())


@settings(max_examples=6)
@given(
    st.sampled_from(["http://a", "http://a/b/c?q#f", "http://a/b//"]),
    st.lists(EDGE_CASE_LINKS, min_size=150, max_size=150),
)
def test_resolve_link_matches_rfc_3986_algorithm(spark, base_url, values):
    actual = apply_column_function(
        spark, lambda link: links.resolve_link(F.lit(base_url), link), values
    )
    assert actual == [brute_force.resolve_link(base_url, link)[0] for link in values]


def parse_csv_contents(spark, contents, opens_file=True):
    files_df = make_df(spark, [(content,) for content in contents], "content BINARY")
    return [
        records
        for (records,) in files_df.select(
            csv_text.parse_records(spark, files_df.content, opens_file)
        ).collect()
    ]


@settings(max_examples=8)
@given(
    CSV_ROWS,
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_rows_round_trip(spark, rows, quoting, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(rows)
    assert parse_csv_contents(spark, [buffer.getvalue().encode()]) == [rows]


def test_large_csv_field_does_not_overflow_stack(spark):
    [[fields]] = parse_csv_contents(
        spark, [b'"' + b'a""\n' * 200_000 + b'"' + b",x" * 100_000]
    )
    assert fields == ['a"\n' * 200_000, *"x" * 100_000]


def test_malformed_csv_preserves_text_and_subsequent_records(spark):
    # These files are intentionally malformed.
    examples = {
        b'a,"never closed\nb,c': [["a", '"never closed'], ["b", "c"]],
        b'"a,b"tail,"\n': [['"a,b"tail', '"']],
        b"a\rb,\r\r\n\r\n,": [["a\rb", "\r"], ["", ""]],
        b'\xe2\x82,"\xf0"\n\xff': [["\ufffd", "\ufffd"], ["\ufffd"]],
        b"\xef\xbb\xbf\r\n": [],
        b"": [],
        None: [],
    }
    assert parse_csv_contents(spark, examples) == list(examples.values())


def test_bom_is_stripped_only_at_start_of_file(spark):
    contents = ["\ufeffa\n\ufeffb".encode()]
    assert parse_csv_contents(spark, contents) == [[["a"], ["\ufeffb"]]]
    assert parse_csv_contents(spark, contents, opens_file=False) == [
        [["\ufeffa"], ["\ufeffb"]]
    ]
