"""End-to-end tests for the print job, using directories of synthetic files."""

import csv
import hashlib

import pytest

from rollbook.operators.pages import compute_part_digests
from rollbook.plans.print_job import (
    convert_folder,
    save_and_preview,
    save_document_texts,
    save_report,
)
from rollbook.presets import PRINT_HEADER
from rollbook.queries.printouts import SCHOOL_RECORDS_SQL
from rollbook.sinks.files import merge_files
from rollbook.sources.csv_files import read_csv
from rollbook.sources.decoding import form_feed_pages
from rollbook.sources.files import PDF_GLOB, describe_files, list_files, scan_files
from rollbook.sources.tables import read_table
from tests.support.frames import (
    assert_same_rows,
    make_pages_df,
    collect_tuples,
    write_files,
    written_bytes,
)
from tests.support.pdfs import make_plain_pdf

NAME = 'Oak "Hill" Academy'
ADDRESS = "1 Oak St, Alton, IL 62002"
EXPECTED_RECORD = (NAME, ADDRESS, "", "Charter", "N/A", "Level 1", "")
DIRECTORY_PDF = make_plain_pdf(
    [f"1 Results\n{NAME}\n1/3", None, f"{ADDRESS}\nN/A\nSQRP Rating: Level 1"]
)


def test_convert_folder_outputs_records_csv_summary_and_errors(spark, tmp_path):
    files = {
        "a/one.pdf": DIRECTORY_PDF,
        "b=1/50% é+ copy.PDF": DIRECTORY_PDF,
        "b=1/no #bytes+.pdf": b"",
        "page.pdf": b"<html>",
    }
    run = convert_folder(
        spark, write_files(tmp_path / "in [1] 5%", files), f"{tmp_path}/new/out"
    )

    assert_same_rows(
        run.records,
        [
            ("a/one.pdf", 1, *EXPECTED_RECORD),
            ("b=1/50% é+ copy.PDF", 1, *EXPECTED_RECORD),
        ],
    )
    saved_df = read_csv(spark, f"{tmp_path}/new/out/csv")
    assert (saved_df.columns, collect_tuples(saved_df)) == (
        list(PRINT_HEADER),
        [EXPECTED_RECORD, EXPECTED_RECORD],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/new/out/summary"),
        [
            ("totals", "schools", 1, 2),
            ("totals", "with_phone", 2, 0),
            ("totals", "with_rating", 3, 2),
            ("grade_levels", "N/A", 1, 2),
            ("sqrp_rating", "Level 1", 1, 2),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/new/out/errors").drop("error"),
        [
            ("a/one.pdf", 2, "page_error"),
            ("b=1/50% é+ copy.PDF", 2, "page_error"),
            ("b=1/no #bytes+.pdf", None, "file_error"),
            ("page.pdf", None, "file_error"),
        ],
    )


def test_output_is_overwritten_only_when_run_produces_records(spark, tmp_path):
    files = {
        "good.pdf": DIRECTORY_PDF,
        "none.txt": b"0 Results",
        "elm.txt": b"Elm Street Lyceum\f1 E, IL 60601",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = f"{tmp_path}/out"
    assert (
        convert_folder(spark, f"{input_dir}/good.pdf", output_dir).records.first().path
        == "good.pdf"
    )
    original_bytes = written_bytes(f"{output_dir}/csv")

    run = convert_folder(
        spark, input_dir, output_dir, form_feed_pages, pattern="none.*"
    )
    assert run.records.isEmpty() and [row.schools for row in run.summary.collect()] == [
        0,
        0,
        0,
    ]
    assert written_bytes(f"{output_dir}/csv") == original_bytes

    convert_folder(spark, input_dir, output_dir, form_feed_pages, pattern="*.txt")
    assert [
        row.School_Name for row in read_csv(spark, f"{output_dir}/csv").collect()
    ] == ["Elm Street Lyceum"]


def test_missing_input_or_strict_mode_failure_writes_no_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        convert_folder(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
    input_dir = write_files(
        tmp_path / "in", {"good.pdf": DIRECTORY_PDF, "empty.pdf": b""}
    )
    with pytest.raises(Exception, match="Cannot read empty.pdf"):
        convert_folder(spark, input_dir, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_report_includes_every_file_regardless_of_name(spark, tmp_path, caplog):
    valid_pdf = make_plain_pdf([f"{NAME}\n{ADDRESS}\n{NAME}", ""])
    files = {
        "_b.pdf": DIRECTORY_PDF,
        "_2025/.c.pdf": valid_pdf,
        "print 10:30.pdf": valid_pdf,
        "a.pdf.gz": valid_pdf,
        "empty.pdf": b"",
    }
    run = convert_folder(spark, write_files(tmp_path / "in", files), f"{tmp_path}/out")
    with caplog.at_level("INFO", "rollbook"):
        report_df = save_report(run, f"{tmp_path}/out")

    ok_rows = [
        (path, "ok", 2, 0, 3, 1)
        for path, content in files.items()
        if content == valid_pdf
    ]
    assert_same_rows(
        report_df,
        [
            ("_b.pdf", "partial", 2, 1, 4, 1),
            ("empty.pdf", "unreadable", 0, 0, 0, 0),
            *ok_rows,
        ],
    )
    assert "'kept_lines': 13, 'records_kept': 4" in caplog.text


def test_parallel_recursive_listing_excludes_checksum_files(spark, tmp_path):
    files = {f"{n % 3}/{n % 4}/{n}.txt": b"x" * n for n in range(30)}
    input_dir = write_files(tmp_path, {**files, "0/0/.0.txt.crc": b"checksum"})
    listing_df = list_files(spark, input_dir, per_task=2).select("path", "length")
    assert_same_rows(
        listing_df, [(path, len(content)) for path, content in files.items()]
    )


@pytest.mark.parametrize("method", [None, "in_place", "concat", "stream"])
def test_merge_files_leaves_no_partial_output(
    spark, tmp_path, mount, monkeypatch, method
):
    monkeypatch.setattr("rollbook.sinks.files._COPY_BYTES", 3)
    write_files(
        tmp_path,
        {
            "a": b"o\nne\n,",
            "b": b"",
            "c": b"two",
            "not a file/x": b"",
            "new/joined": b"old" * 9,
        },
    )
    merge_files(
        spark,
        b"head:",
        [f"{mount}/{name}" for name in "abc"],
        f"{mount}/new/joined",
        method,
    )
    with pytest.raises(Exception, match="directory"):
        merge_files(
            spark,
            b"new",
            [f"{mount}/a", f"{mount}/not a file"],
            f"{mount}/new/joined",
            method,
        )
    assert [file.read_bytes() for file in (tmp_path / "new").iterdir()] == [
        b"head:o\nne\n,two"
    ]


def test_scan_files_filters_by_glob(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "x/a b.Pdf": DIRECTORY_PDF,
            "x/b.pdf": b"text",
            "x/c.pdf": b"",
            "x/d.txt": b"text",
        },
    )
    assert_same_rows(
        describe_files(scan_files(spark, input_dir, PDF_GLOB)),
        [
            (
                "x/a b.Pdf",
                len(DIRECTORY_PDF),
                hashlib.sha256(DIRECTORY_PDF).hexdigest(),
                True,
            ),
            ("x/b.pdf", 4, hashlib.sha256(b"text").hexdigest(), False),
        ],
    )


def test_single_csv_file_contains_all_records_in_source_order(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    save_and_preview(
        read_table(spark, awkward.folder, "printout_pages"), f"{tmp_path}/schools.csv"
    )
    with open(tmp_path / "schools.csv", newline="", encoding="utf-8") as file:
        saved_rows = list(map(tuple, csv.reader(file)))
    assert saved_rows == [
        PRINT_HEADER,
        *[row[2:] for row in sorted(collect_tuples(awkward.sql(SCHOOL_RECORDS_SQL)))],
    ]


def test_saved_parts_concatenate_to_full_document_text(spark, tmp_path):
    pages_df = make_pages_df(
        spark,
        {page_no: [f"page {page_no} 🍁", ""] for page_no in range(400, 0, -1)},
        {1: [""]},
    )
    full_text = "".join(f"page {page_no} 🍁\n\n" for page_no in range(1, 401))
    expected = [
        (1, 400, len(full_text), hashlib.sha256(full_text.encode()).hexdigest()),
        (2, 1, 1, hashlib.sha256(b"\n").hexdigest()),
    ]

    assert_same_rows(save_document_texts(pages_df, f"{tmp_path}/texts"), expected)
    parts = (
        spark.read.parquet(f"{tmp_path}/texts")
        .filter("doc_id = 1")
        .orderBy("part_no")
        .collect()
    )
    assert len(parts) > 1 and "".join(part.text for part in parts) == full_text


@pytest.mark.parametrize("size", [7, 4096])
def test_part_digests_ignore_page_and_character_boundaries(spark, awkward, size):
    texts = {}
    for doc_id, _, text, error, _ in sorted(
        set(awkward.rows("printout_pages")), key=lambda page: page[:2]
    ):
        texts[doc_id] = texts.get(doc_id, b"") + (
            b"" if text is None or error is not None else f"{text}\n".encode()
        )
    parts = [
        (doc_id, offset, text[offset : offset + size])
        for doc_id, text in texts.items()
        for offset in range(0, len(text) or 1, size)
    ]
    expected = [
        (
            doc_id,
            offset // size + 1,
            offset,
            len(part),
            hashlib.sha256(part).hexdigest(),
        )
        for doc_id, offset, part in parts
    ]
    assert_same_rows(
        compute_part_digests(read_table(spark, awkward.folder, "printout_pages"), size),
        expected,
    )
