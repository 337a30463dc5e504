"""Tests for web page encoding detection. All pages, including the corrupt ones, are synthetic."""

import random

import pytest

from rollbook.plans.web_job import convert_html_folder
from rollbook.sources.encodings import ENCODING_BY_LABEL, decode_html
from tests.support.frames import assert_same_rows, make_df, collect_tuples, write_files

KOI8_META_TAG = "<meta charset=koi8-r>"

# Maps the start of a page to its declared encoding, or None if it has no valid declaration.
CHARSET_DECLARATIONS = {
    KOI8_META_TAG: "koi8-r",
    "<META\nCharset = ' ISO-8859-1 '/>": "windows-1252",
    '<meta/name="a>b" charset="latin2">': "iso-8859-2",
    '<meta http-equiv="Content-Type" content="text/html; charset=windows-1251; x">': "windows-1251",
    """<meta content='charsets, charset = "sjis"' http-equiv=content-type>""": "shift_jis",
    '<meta content="text/html; charset=gbk">': None,
    '<meta http-equiv=content-type content="charset=gbk" charset=big5 charset=euc-kr>': "big5",
    "<meta charset=utf-16le>": "utf-8",
    f"<meta charset=nonsense><meta charset=''>{KOI8_META_TAG}<meta charset=gbk>": "koi8-r",
    f"<!-- > <meta charset=gbk> -->{KOI8_META_TAG}": "koi8-r",
    f"<!-->{KOI8_META_TAG}": "koi8-r",
    f"<!-- never closed {KOI8_META_TAG}": None,
    f'<a title="<meta charset=gbk>">{KOI8_META_TAG}': "koi8-r",
    f'<a title="never closed>{KOI8_META_TAG}': None,
    f"<?php <meta charset=gbk> ?><!DOCTYPE html>{KOI8_META_TAG}": "koi8-r",
    "<metadata charset=gbk><meta data-charset=gbk>": None,
    KOI8_META_TAG.rjust(1024): "koi8-r",
    KOI8_META_TAG.rjust(1025): None,
}


def decode_contents(spark, contents, **options):
    pages_df = decode_html(
        make_df(spark, list(enumerate(contents)), "n INT, content BINARY"), **options
    )
    return [
        row[1:]
        for row in sorted(
            collect_tuples(pages_df.select("n", "encoding", "decided_by", "html"))
        )
    ]


def test_meta_charset_detection_matches_browser_behavior(spark):
    expected = [
        (encoding or "utf-8", "meta" if encoding else "content", page)
        for page, encoding in CHARSET_DECLARATIONS.items()
    ]
    assert (
        decode_contents(spark, [page.encode() for page in CHARSET_DECLARATIONS])
        == expected
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16le", "utf-16be"])
def test_bom_overrides_meta_charset_and_is_stripped_once(spark, encoding):
    pages = [f"{KOI8_META_TAG}École 🍁\r\n", "", "\ufeff\ufffe twice"]
    actual = decode_contents(
        spark, [f"\ufeff{page}".encode(encoding) for page in pages]
    )
    assert actual == [(encoding, "bom", page) for page in pages]


def test_decoding_preserves_characters_across_scripts(spark):
    samples = [
        ("ISO-8859-1", "cp1252", "École “Saint‰Œuf” €5"),
        ("windows-1251", "cp1251", "Школа"),
        ("iso-8859-7", "iso8859-7", "Σχολείο"),
        ("Shift_JIS", "cp932", "学校①"),
        ("gb2312", "gbk", "學校"),
        ("euc-kr", "cp949", "학교똠"),
    ]
    pages = [(f"<meta charset={label}>{text}", codec) for label, codec, text in samples]
    assert [
        html
        for *_, html in decode_contents(
            spark, [page.encode(codec) for page, codec in pages]
        )
    ] == [*dict(pages)]


def test_every_label_maps_to_supported_charset(spark):
    pages = {
        f"<meta charset={label}>": encoding
        for label, encoding in ENCODING_BY_LABEL.items()
    }
    assert decode_contents(spark, [page.encode() for page in pages]) == [
        (encoding, "meta", page) for page, encoding in pages.items()
    ]


def test_undeclared_encoding_is_inferred_from_full_content(spark):
    padded_text = " " * 5000 + "é"
    assert decode_contents(
        spark, [padded_text.encode(), padded_text.encode("cp1252"), b"", None]
    ) == [
        ("utf-8", "content", padded_text),
        ("windows-1252", "content", padded_text),
        ("utf-8", "content", ""),
        (None, None, None),
    ]
    assert decode_contents(spark, ["Школа".encode("cp1251")], fallback="CP1251") == [
        ("windows-1251", "content", "Школа")
    ]
    with pytest.raises(ValueError, match="nonsense"):
        decode_contents(spark, [], fallback="nonsense")


def test_malformed_bytes_are_replaced_without_dropping_valid_characters(spark):
    rng = random.Random(0)
    malformed_contents = [
        bytes(rng.choices(b"<a\x80\x90\xa0\xbf\xc0\xc2\xe0\xef\xf0\xf4\xf5", k=30))
        for _ in range(200)
    ]
    pages = [b"\xef\xbb\xbf" + content for content in malformed_contents] + [
        b"\xff\xfe\x00\xd8<\x00\x00\xdca\x00b"
    ]
    expected = [
        content.decode("utf-8", "replace") for content in malformed_contents
    ] + ["\ufffd<\ufffda\ufffd"]
    assert [html for *_, html in decode_contents(spark, pages)] == expected


def test_web_job_preserves_accents_across_encodings(spark, tmp_path, mount):
    page = "<ul class=schools-list><li><a>École Saint-Œuf</a>"
    codecs = ["utf-8", "utf-8-sig", "utf-16", "cp1252"]
    write_files(
        tmp_path / "in", {f"{codec}.html": page.encode(codec) for codec in codecs}
    )
    result = convert_html_folder(spark, f"{mount}/in", f"{mount}/out")
    assert_same_rows(
        result.records.select("page_id", "name"),
        [(f"{codec}.html", "École Saint-Œuf") for codec in codecs],
    )
