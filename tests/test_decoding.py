"""Tests for decoding files into pages. The corrupt files are synthetic."""

import random
import subprocess
import sys
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from rollbook.operators import partitioning
from rollbook.plans.extraction import extract_records
from rollbook.queries.files import (
    extract_browser_pdfs,
    extract_free_layout_pdfs,
    extract_pdf_pages,
)
from rollbook.sources import pdf
from rollbook.sources.decoding import (
    decode_files,
    form_feed_pages,
    pdf_pages,
    pdf_pages_by_layout,
    pypdf_pages,
    make_python_decoder,
    read_pages,
)
from rollbook.sources.pdf_glyphs import canvases, drawing
from rollbook.workspace import materialize
from tests.support import brute_force
from tests.support.frames import assert_same_rows, make_df, collect_tuples
from tests.support.pdfs import (
    make_browser_pdf,
    make_pdf_from_streams,
    make_plain_pdf,
    stream,
)


def decode(spark, decoder, *contents, strict=False):
    rows = [(f"file{index:03}", content) for index, content in enumerate(contents)]
    files_df = make_df(spark, rows, "path STRING, content BINARY")
    return collect_tuples(
        decode_files(files_df, decoder, strict)
        .orderBy("path", "page_no")
        .select("page_no", "status", "text")
    )


def page_text(page):
    return pdf.shown_text(pdf.plain_stream(page))


def page_drawing(page):
    return drawing(canvases(page, {}))


def texts(content):
    return [page_text(page) for page in pdf.open_pages(content)]


@pytest.mark.parametrize("decoder", [pdf_pages, pdf_pages_by_layout])
def test_corrupt_page_keeps_its_number_and_does_not_affect_other_pages(spark, decoder):
    content = make_plain_pdf(
        ["One (1) \\ é€\nline two", None, "", "endstream 1 0 obj trailer"]
    )
    expected_pages = [
        (1, "ok", "One (1) \\ é€\nline two"),
        (2, "page_error", None),
        (3, "ok", ""),
    ]
    assert decode(spark, decoder, content, content[:-4], b"<html>", b"", None) == [
        *expected_pages,
        (4, "ok", "endstream 1 0 obj trailer"),
        *[(None, "file_error", None)] * 4,
    ]


def test_pdf_strings_and_line_operators():
    content = rb"""BT (a(b)\051\t\351) Tj <4 1 4> Tj T* () Tj
        0 -9 Td [(c) -20 (d)] TJ 5 0 Td (e) Tj (f) ' 0 0 (g) " ET"""
    assert texts(make_pdf_from_streams([stream(content)])) == [
        "a(b))\téA@\n\ncde\nf\ng"
    ]


def test_nested_page_trees_split_contents_and_incremental_updates():
    page_tree = {
        2: b"<< /Kids [7 0 R 10 0 R 7 0 R] >>",
        7: b"<< /Kids [8 0 R 2 0 R] >>",
        8: b"<< /Type /Page /Contents [9 0 R 11 0 R] >>",
        9: b"<< /Length 99 0 R >>\nstream\nBT (first) Tj ET\nendstream",
    }
    original = make_pdf_from_streams(
        [stream(b"BT (old) Tj ET")], extra_objects=page_tree
    )
    update = (
        b"11 0 obj\n%s\nendobj\ntrailer\n<< /Prev 0 >>\nstartxref\n0\n%%%%EOF"
        % stream(b"BT (new) Tj ET")
    )
    assert texts(original + update) == ["first\nnew", "new"]


def test_reads_object_streams():
    packed_objects = [
        b"<< /Pages 2 0 R >>".ljust(30),
        b"<< /Kids [3 0 R] >>".ljust(30),
        b"<< /Contents 4 0 R >>",
    ]
    objects = [
        stream(b"BT (packed) Tj ET"),
        stream(
            b"1 0 2 30 3 60 " + b"".join(packed_objects),
            True,
            b"/Type /ObjStm /N 3 /First 14",
        ),
        stream(b"", entries=b"/Type /XRef /Root 1 0 R"),
    ]
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % item for item in enumerate(objects, start=4)
    )
    assert texts(b"%PDF-1.5\n" + body + b"startxref\n0\n%%EOF") == ["packed"]


@pytest.mark.parametrize("read_page", [page_text, page_drawing])
def test_randomly_corrupted_pdf_always_yields_rows(read_page):
    rng = random.Random(0)
    original = make_plain_pdf(["a (b)\nc", "d"])
    for _ in range(500):
        corrupted = bytearray(original)
        for position in rng.sample(range(len(original)), 3):
            corrupted[position] = rng.choice(b"()<>[]/\\ 019R-")
        rows = list(read_pages(bytes(corrupted), pdf.open_pages, read_page))
        assert rows and all(
            (result is None) == bool(error) for _, result, error in rows
        )


def test_text_page_validation_matches_python_reference(spark):
    rng = random.Random(0)
    alphabet = b"a\x0c\x0c\r\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5"
    contents = [bytes(rng.choices(alphabet, k=300)) for _ in range(200)]
    expected = [
        page for content in contents for page in brute_force.form_feed_pages(content)
    ]
    assert decode(spark, form_feed_pages, *contents) == expected


def test_python_decoder_accepts_custom_functions(spark):
    decoder = make_python_decoder(
        lambda content: content.decode().split("|"), lambda page: str(10 // int(page))
    )
    assert decode(spark, decoder, b"1|0|5", b"\xff") == [
        (1, "ok", "10"),
        (2, "page_error", None),
        (3, "ok", "2"),
        (None, "file_error", None),
    ]


def test_missing_library_raises_instead_of_reporting_file_error(spark):
    with pytest.raises(Exception, match="no_such_library"):
        decode(
            spark,
            make_python_decoder(lambda content: __import__("no_such_library"), str),
            b"x",
        )


def test_pypdf_adapter_with_stubbed_package(spark, monkeypatch):
    def make_stub_reader(file):
        return SimpleNamespace(pages=[SimpleNamespace(extract_text=file.read().decode)])

    monkeypatch.setitem(
        sys.modules, "pypdf", SimpleNamespace(PdfReader=make_stub_reader)
    )
    assert decode(spark, pypdf_pages, b"text") == [(1, "ok", "text")]
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(ImportError):
        decode(spark, pypdf_pages)


def test_workers_do_not_need_rollbook_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (pdf.open_pages, pdf.plain_stream, pdf.shown_text, make_plain_pdf(["shipped"]))
    )
    worker_script = (
        "import pickle, sys; sys.modules['rollbook'] = None;"
        "pages, stream, text, content = pickle.load(sys.stdin.buffer); print(text(stream(pages(content)[0])))"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task, cwd=tmp_path
        ).strip()
        == b"shipped"
    )


def test_strict_mode_fails_on_file_errors_but_not_page_errors(spark):
    assert len(decode(spark, form_feed_pages, b"a\x0c\xff", strict=True)) == 2
    with pytest.raises(Exception, match="Cannot read file001"):
        decode(spark, form_feed_pages, b"a", b"\0", strict=True)


def make_school_lines(school_no):
    name = f"École {'Wide ' * (school_no % 3)}Academy {school_no}"
    return [name, f"{school_no} Oak St, Alton, IL 62002", "(312) 555-0100", "K - 8"]


@pytest.mark.parametrize("columns", [1, 2, 3])
def test_browser_pdfs_are_read_column_by_column(spark, columns):
    lines = [
        line for school_no in range(1, 16) for line in make_school_lines(school_no)
    ]
    header = (
        10,
        10,
        "7/4/25 Find a Charter School - Example League of Charter Schools" * 2,
    )
    pages = [[header] for _ in range(0, len(lines), 10 * columns)]
    for index, line in enumerate(lines):
        page, column, row = index // (10 * columns), index // 10 % columns, index % 10
        indent = 15 * (line == "K - 8")
        pages[page].append(
            (20 + 260 * column + indent, 40 + 16 * row + 5 * column, line)
        )
    files_df = make_df(
        spark,
        [("print.pdf", make_browser_pdf(pages, random.Random(0).shuffle))],
        "path STRING, content BINARY",
    )

    records_df = extract_records(
        materialize(decode_files(files_df, pdf_pages_by_layout)), key="path"
    )
    assert_same_rows(
        records_df.select(
            "record_no", "school_name", "address", "phone_number", "grade_levels"
        ),
        [(school_no, *make_school_lines(school_no)) for school_no in range(1, 16)],
    )
    assert {row.status for row in decode_files(files_df, pdf_pages).collect()} == {
        "page_error"
    }


@pytest.mark.parametrize("flush", ["left", "right"])
@pytest.mark.parametrize("grades", ["K - 8", "K"])
def test_side_column_details_are_assigned_to_correct_school(spark, flush, grades):
    page = []
    schools = [make_school_lines(school_no) for school_no in range(8)]
    schools[2][3] = schools[5][3] = grades
    for school_no in range(8):
        x, y = 20 + 500 * (school_no // 4), 40 + 48 * (school_no % 4)
        name, address, *details = schools[school_no]
        # The first line of a wrapped name starts a record, which the second line then replaces.
        main_text = ["Wrapped Alliance -"] * (school_no % 2) + [name, address]
        page += [(x, y + 16 * row, line) for row, line in enumerate(main_text)]
        page += [
            (x + 330 - 7 * len(line) * (flush == "right"), y + 16 * row, line)
            for row, line in enumerate(details)
        ]
    files_df = make_df(
        spark,
        [("print.pdf", make_browser_pdf([page], random.Random(0).shuffle))],
        "path STRING, content BINARY",
    )

    records_df = extract_records(
        materialize(decode_files(files_df, pdf_pages_by_layout)), key="path"
    ).orderBy("record_no")
    actual = collect_tuples(
        records_df.select("school_name", "address", "phone_number", "grade_levels")
    )
    # No rule classifies a standalone "K" as grade levels.
    assert actual == [
        (*lines[:3], "" if lines[3] == "K" else lines[3]) for lines in schools
    ]


def test_rotated_text_and_compression_bombs_are_page_errors_and_padding_is_ignored(
    spark,
):
    template = b"BT /F1 9 Tf %s 99 99 Tm (Oak) Tj ET"
    streams = [
        stream(template % matrix) for matrix in (b"0 1 -1 0", b"-1 0 0 -1", b"1 0 0 1")
    ]
    content = (
        make_pdf_from_streams(
            [*streams, stream(b" " * (pdf.MAX_STREAM_BYTES + 1), compress=True)]
        )
        + b"\n" * 5000
    )
    statuses = [status for _, status, _ in decode(spark, pdf_pages_by_layout, content)]
    assert statuses == ["page_error", "page_error", "ok", "page_error"]


def test_diagonal_watermark_is_ignored(spark):
    content = stream(
        b"BT /F1 40 Tf .7 .7 -.7 .7 90 90 Tm (DRAFT) Tj /F1 9 Tf 1 0 0 1 99 99 Tm (Oak) Tj ET"
    )
    assert decode(spark, pdf_pages_by_layout, make_pdf_from_streams([content])) == [
        (1, "ok", "Oak")
    ]


@pytest.mark.parametrize("decoder", [pdf_pages, pdf_pages_by_layout])
def test_max_stream_bytes_limits_decompressed_page_size(spark, decoder):
    content = make_pdf_from_streams(
        [
            stream(b"BT /F1 9 Tf (Oak) Tj ET".ljust(size), compress=True)
            for size in (900, 1100)
        ]
    )
    pages = decode(spark, partial(decoder, max_stream_bytes=1000), content)
    assert pages == [(1, "ok", "Oak"), (2, "page_error", None)]


@pytest.mark.parametrize("decoder", [pdf_pages, pdf_pages_by_layout])
def test_pages_of_single_file_are_decoded_in_parallel(spark, configure, decoder):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files_df = make_df(
        spark,
        [("long.pdf", make_plain_pdf([f"Page {n}" for n in range(1, 201)]))],
        "path STRING, content BINARY",
    )
    pages = collect_tuples(
        decode_files(files_df, decoder).select(
            "page_no", "text", F.spark_partition_id()
        )
    )
    assert sorted(page[:2] for page in pages) == [
        (n, f"Page {n}") for n in range(1, 201)
    ]
    assert len({partition_id for *_, partition_id in pages}) == 8


def test_sample_browser_pdfs_yield_mostly_complete_records(spark, sample):
    records = extract_browser_pdfs(spark, sample.folder).collect()
    assert len(records) > 200
    for field in ("phone_number", "grade_levels", "sqrp_rating", "school_profile_url"):
        assert sum(record[field] != "" for record in records) > 0.85 * len(records)


def test_layout_decoder_handles_form_xobjects_kerning_and_cmap_ranges(spark):
    font = b"<< /Subtype /Type0 /DescendantFonts [<< /W [1 3 500 4 [900 900]] >>] /ToUnicode 5 0 R >>"
    extra_objects = {
        5: stream(
            b"2 beginbfrange <0001> <0003> <0061> <0004> <0005> [<00660069> <D83CDF41>] endbfrange"
        ),
        6: stream(
            b"BT /F1 10 Tf <00040005> Tj ET",
            entries=b"/Subtype /Form /Matrix [1 0 0 1 0 50]",
        ),
    }
    content = stream(
        b"BT /F1 10 Tf 9 100 Td [<0001> 40 <0002> -400 <0003>] TJ ET q 1 0 0 1 9 100 cm /X1 Do Q"
    )
    assert decode(
        spark,
        pdf_pages_by_layout,
        make_pdf_from_streams([content], font, extra_objects),
    ) == [(1, "ok", "fi🍁\nab c")]


def test_layout_decoder_matches_plain_decoder_on_plain_pdfs(spark, data):
    expected_df = extract_records(extract_pdf_pages(spark, data.folder), key="path")
    assert_same_rows(
        extract_free_layout_pdfs(spark, data.folder), collect_tuples(expected_df)
    )


def test_layout_decoder_scales_beyond_default_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "_BYTES_PER_TASK", 20_000, raising=False)
    page_texts = [f"School {school_no}\n{school_no} Oak St" for school_no in range(200)]
    pages_df = pdf_pages_by_layout(
        make_df(
            spark, [("file", make_plain_pdf(page_texts))], "path STRING, content BINARY"
        )
    )
    pages_df = materialize(pages_df)
    assert pages_df.rdd.getNumPartitions() > partitioning.get_shuffle_partitions(spark)
    assert_same_rows(
        pages_df.select("page_no", "text"), list(enumerate(page_texts, start=1))
    )
