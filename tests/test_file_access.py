"""Tests for listing, reading and writing files on a Hadoop-only file system. All test files are synthetic."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from rollbook.plans.print_job import convert_files, convert_folder
from rollbook.sinks.files import stream_files, write_files
from rollbook.sources.csv_files import read_csv
from rollbook.sources.decoding import form_feed_pages
from rollbook.sources.files import (
    FILE_NOT_FOUND_MESSAGE,
    repartition_by_size,
    list_files,
    list_paths,
    read_files,
    read_lines,
    scan_files,
)
from tests.support import frames
from tests.support.frames import (
    assert_same_rows,
    at,
    get_final_plan,
    make_df,
    collect_tuples,
)

LISTING = b"Oak Hill Academy\f1 Oak St, Alton, IL 62002"
EDGE_CASE_FILENAMES = [
    "_a.txt",
    ".b.txt",
    "print 10:30.txt",
    "x:y/[1] {2} 50%25 é+#?*.txt",
    "k=v/c.gz",
    "back\\slash",
    ".z.crc",
]


def test_scan_files_reads_any_filename_without_python_udfs(spark, tmp_path, mount):
    files = {
        **{name: name.encode() + bytes(range(256)) for name in EDGE_CASE_FILENAMES},
        "empty": b"",
    }
    frames.write_files(tmp_path, files)
    for name in files:
        os.utime(tmp_path / name, (at().timestamp(),) * 2)
    files_df = scan_files(spark, mount, include_empty=True)
    assert_same_rows(
        files_df, [(path, at(), content, None) for path, content in files.items()]
    )
    plan = get_final_plan(files_df)
    assert (
        not re.search("Python|Arrow", plan)
        and "Exchange" not in plan[: plan.index("read_file")]
    )
    assert collect_tuples(
        scan_files(spark, f"{mount}/print 10:30.txt").select("path")
    ) == [("print 10:30.txt",)]


def test_print_job_reads_and_writes_on_hadoop_file_system(spark, tmp_path, mount):
    frames.write_files(
        tmp_path / "in", {**dict.fromkeys(EDGE_CASE_FILENAMES, LISTING), "empty": b""}
    )
    run = convert_folder(spark, f"{mount}/in", f"{mount}/out", form_feed_pages)
    assert run.totals == {
        "good_pages": 14,
        "failed_pages": 0,
        "unreadable_files": 1,
        "records_kept": 7,
    }
    assert read_csv(spark, f"{mount}/out/csv").count() == len(EDGE_CASE_FILENAMES)


def test_list_files_splits_flat_directory_into_batches(spark, tmp_path, mount):
    frames.write_files(tmp_path, {f"{i}.txt": b"x" for i in range(1000)})
    listing_df = list_files(spark, mount, per_task=64)
    assert_same_rows(listing_df.select("path"), [(f"{i}.txt",) for i in range(1000)])
    batch_sizes = [
        count
        for _, count in collect_tuples(listing_df.groupBy(F.input_file_name()).count())
    ]
    assert len(batch_sizes) == 16 and max(batch_sizes) == 64


def test_repartition_by_size_balances_bytes_across_partitions(spark):
    rng = random.Random(0)
    sizes = [8 << 20] * 40 + [rng.randrange(1 << 16) for _ in range(3000)]
    listing_df = make_df(
        spark,
        [(str(i), size) for i, size in enumerate(sizes)],
        "path STRING, length BIGINT",
    )
    repartitioned_df = repartition_by_size(listing_df, bytes_per_task=16 << 20)
    partition_sizes = [
        size
        for _, size in collect_tuples(
            repartitioned_df.groupBy(F.spark_partition_id()).agg(F.sum("length"))
        )
    ]
    assert (
        sum(partition_sizes) == sum(sizes)
        and max(partition_sizes) <= (16 + 8) << 20
        and len(partition_sizes) >= sum(sizes) >> 24
    )


def test_adjacent_byte_ranges_read_each_line_exactly_once(spark, tmp_path, mount):
    content = b"a\n\nlong line without an end in sight\r\nb\nlast"
    frames.write_files(tmp_path, {"lines": content})
    for size in (1, 2, 5, 100):
        lines = read_lines(
            spark, F.lit(f"{mount}/lines"), F.col("id"), F.col("id") + size
        ).alias("lines")
        chunks = sorted(
            collect_tuples(
                spark.range(0, 60, size)
                .select(lines)
                .select("lines.offset", "lines.content")
            )
        )
        assert b"".join(chunk for _, chunk in chunks) == content
        assert all(
            offset == 0 or content[offset - 1] == 10
            for offset, chunk in chunks
            if chunk
        )


def test_read_errors_after_listing_fail_job_only_in_strict_mode(spark, tmp_path, mount):
    frames.write_files(
        tmp_path / "in",
        {"good": LISTING, "gone": LISTING, "turned": LISTING, "huge": LISTING * 9},
    )
    files_df = read_files(list_files(spark, f"{mount}/in"), max_bytes=100)
    (tmp_path / "in/gone").unlink()
    (tmp_path / "in/turned").unlink()
    (tmp_path / "in/turned").mkdir()

    run = convert_files(files_df, f"{mount}/out", form_feed_pages)
    assert collect_tuples(run.records.select("path")) == [("good",)]
    assert_same_rows(
        run.errors,
        [
            ("gone", None, "file_error", FILE_NOT_FOUND_MESSAGE),
            ("turned", None, "file_error", "the path is a directory"),
            ("huge", None, "file_error", "more than 100 bytes would be read at once"),
        ],
    )
    with pytest.raises(Exception, match=f"Cannot read gone: {FILE_NOT_FOUND_MESSAGE}"):
        convert_files(
            files_df.filter("path LIKE 'go%'"),
            f"{mount}/strict",
            form_feed_pages,
            strict=True,
        )
    assert not (tmp_path / "strict").exists()


def test_broken_symlink_produces_error_row(spark, tmp_path):
    (tmp_path / "link.pdf").symlink_to(tmp_path / "nowhere")
    files_df = scan_files(spark, str(tmp_path), include_empty=True)
    assert collect_tuples(files_df.drop("modified_at")) == [
        ("link.pdf", None, FILE_NOT_FOUND_MESSAGE)
    ]


def test_list_paths_handles_mixed_file_systems_and_invalid_paths(
    spark, tmp_path, mount
):
    frames.write_files(tmp_path, {"a": b"one"})
    readable_paths = [
        f"{mount}/a",
        f"{tmp_path}/a",
        f"file://{tmp_path}/a",
        os.path.relpath(tmp_path / "a"),
    ]
    missing_paths = [f"{mount}/b", f"{mount}x/a", "", None]
    paths_df = make_df(
        spark,
        [
            (path,)
            for path in [
                *readable_paths,
                *missing_paths,
                readable_paths[0],
                "nosuchstore://x/a",
            ]
        ],
        "path STRING",
    )
    results = {
        path: content or error
        for path, _, content, error in collect_tuples(read_files(list_paths(paths_df)))
    }
    assert "nosuchstore" in results.pop("nosuchstore://x/a")
    assert results == dict.fromkeys(readable_paths, b"one") | dict.fromkeys(
        missing_paths, FILE_NOT_FOUND_MESSAGE
    )


def test_write_files_accepts_any_filename_and_overwrites_existing_files(
    spark, tmp_path, mount
):
    frames.write_files(
        tmp_path / "out", {"_a.txt": b"old and longer", "other": b"stays"}
    )
    chunks = [
        (name, chunk)
        for name in EDGE_CASE_FILENAMES
        for chunk in (b"new ", None, name.encode())
    ]
    manifest_df = write_files(
        make_df(spark, chunks, "file_name STRING, content BINARY").coalesce(1),
        f"{mount}/out",
    )
    contents = {name: f"new {name}".encode() for name in EDGE_CASE_FILENAMES}
    assert_same_rows(
        manifest_df,
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in contents.items()
        ],
    )
    files = [file for file in (tmp_path / "out").rglob("*") if file.is_file()]
    actual = {
        str(file.relative_to(tmp_path / "out")): file.read_bytes() for file in files
    }
    assert actual == contents | {"other": b"stays"}


def test_task_failure_mid_write_preserves_existing_file_and_leaves_no_temp_file(
    spark, tmp_path, mount
):
    frames.write_files(tmp_path, {"a": b"old"})
    content = F.expr("IF(id = 9, raise_error('lost executor'), 'new') AS content")
    with pytest.raises(Exception, match="lost executor"):
        stream_files(
            spark.range(10, numPartitions=1).select(
                F.lit(f"{mount}/a").alias("target"), content
            )
        ).count()
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"old"]


def test_write_files_does_not_overwrite_directory(spark, tmp_path, mount):
    (tmp_path / "taken").mkdir()
    with pytest.raises(Exception, match="Cannot write .*taken"):
        write_files(
            make_df(spark, [("taken", b"x")], "file_name STRING, content BINARY"), mount
        ).collect()
    assert [entry.is_dir() for entry in tmp_path.rglob("*")] == [True]
