"""Tests for running the print job on a table of conversion requests, using synthetic files."""

import csv
import hashlib
import io

import pytest

from rollbook.plans.work_list import convert_work_list
from rollbook.presets import PRINT_HEADER
from rollbook.sources.decoding import form_feed_pages
from tests.support.frames import assert_same_rows, make_df, collect_tuples, write_files
from tests.support.pdfs import make_plain_pdf

REQUESTS_SCHEMA = "input_path STRING, output_path STRING, ticket INT"
NAME = 'Oak "Hill" Académie'
ADDRESS = "1 Oak St, Alton, IL 62002"
DIRECTORY_PDF = make_plain_pdf(
    [f"{NAME}\n{ADDRESS}\nK - 8\n{NAME}", None, f"{ADDRESS}\nLevel 1"]
)


def csv_file(*records):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(
        [PRINT_HEADER, *records]
    )
    return buffer.getvalue().encode()


def test_every_request_has_an_outcome_and_only_saved_requests_write_output(
    spark, tmp_path, mount
):
    inputs = {
        "a.pdf": DIRECTORY_PDF,
        "b.pdf": DIRECTORY_PDF,
        "blank.pdf": make_plain_pdf([""]),
        "page.pdf": b"<html>",
        "dir/x": b"",
    }
    existing_outputs = {
        f"out/{name}.csv": b"old" for name in ("saved", "kept", "contested")
    }
    write_files(tmp_path, inputs | existing_outputs)
    cases = [
        (f"{mount}/a.pdf", f"{mount}/out/saved.csv", "saved"),
        (f"{mount}/a.pdf", f"{mount}/out/saved.csv", "saved"),
        (f"{mount}/a.pdf", f"{tmp_path}/out/new/_10:30.csv", "saved"),
        (f"{mount}/absent.pdf", f"{mount}/out/saved.csv", "missing"),
        (None, f"{mount}/out/kept.csv", "missing"),
        (f"{mount}/dir", f"{mount}/out/kept.csv", "unreadable"),
        (f"{mount}/page.pdf", f"{mount}/out/kept.csv", "unreadable"),
        (f"{mount}/blank.pdf", f"{mount}/out/kept.csv", "no_records"),
        (f"{mount}/a.pdf", f"{mount}/dir", "unwritable"),
        (f"{mount}/a.pdf", None, "unwritable"),
        (f"{mount}/a.pdf", f"{mount}/out/contested.csv", "unwritable"),
        (f"{mount}/b.pdf", f"{mount}/out/contested.csv", "unwritable"),
    ]
    requests_df = make_df(
        spark,
        [(*case[:2], ticket) for ticket, case in enumerate(cases)],
        REQUESTS_SCHEMA,
    )
    result = convert_work_list(requests_df, f"{mount}/report")

    expected_csv = csv_file(
        *[
            (NAME, ADDRESS, "", "Charter", *fields, "")
            for fields in (("K - 8", ""), ("", "Level 1"))
        ]
    )
    saved_metadata = (2, len(expected_csv), hashlib.sha256(expected_csv).hexdigest())
    unsaved_metadata = (0, None, None)
    assert_same_rows(
        result.outcomes.drop("error"),
        [
            (
                *paths,
                n,
                status,
                *(saved_metadata if status == "saved" else unsaved_metadata),
            )
            for n, (*paths, status) in enumerate(cases)
        ],
    )
    assert all(
        bool(row.error) != (row.status in ("saved", "no_records"))
        for row in result.outcomes.collect()
    )
    actual_outputs = {
        str(file.relative_to(tmp_path)): file.read_bytes()
        for file in tmp_path.glob("out/**/*.*")
    }
    assert actual_outputs == existing_outputs | {
        "out/saved.csv": expected_csv,
        "out/new/_10:30.csv": expected_csv,
    }
    summary_rows = [
        ("totals", "schools", 1, 2),
        ("totals", "with_phone", 2, 0),
        ("totals", "with_rating", 3, 1),
    ]
    summary_rows += [("grade_levels", "", 1, 1), ("grade_levels", "K - 8", 2, 1)]
    summary_rows += [("sqrp_rating", "", 1, 1), ("sqrp_rating", "Level 1", 2, 1)]
    assert_same_rows(
        result.summaries,
        [
            (output_path, *row)
            for _, output_path, _ in cases[1:3]
            for row in summary_rows
        ],
    )


def test_record_order_is_preserved_for_long_document_shared_by_many_requests(
    spark, tmp_path
):
    names = [f"Oak Hill Academy {number}" for number in range(700)]
    write_files(
        tmp_path,
        {"long.txt": "\f".join(f"{name}\n{ADDRESS}" for name in names).encode()},
    )
    requests_df = make_df(
        spark,
        [(f"{tmp_path}/long.txt", f"{tmp_path}/out/{n}.csv", n) for n in range(40)],
        REQUESTS_SCHEMA,
    )
    convert_work_list(requests_df, f"{tmp_path}/report", form_feed_pages)
    expected_csv = csv_file(
        *[(name, ADDRESS, "", "Charter", "", "", "") for name in names]
    )
    assert [file.read_bytes() for file in tmp_path.glob("out/*")] == [expected_csv] * 40


def test_strict_mode_fails_before_anything_is_written(spark, tmp_path):
    write_files(tmp_path, {"a.pdf": DIRECTORY_PDF})
    requests_df = make_df(
        spark,
        [
            (f"{tmp_path}/{n}.pdf", f"{tmp_path}/out/{n}.csv", 0)
            for n in ("a", "absent")
        ],
        REQUESTS_SCHEMA,
    )
    with pytest.raises(Exception, match="Cannot read .*absent.pdf"):
        convert_work_list(requests_df, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_accepts_empty_work_list_and_rejects_conflicting_columns(spark, tmp_path):
    result = convert_work_list(make_df(spark, [], REQUESTS_SCHEMA), str(tmp_path))
    assert collect_tuples(result.outcomes) == collect_tuples(result.summaries) == []
    with pytest.raises(ValueError, match="status"):
        convert_work_list(result.outcomes, str(tmp_path))
