"""Tests that output is replaced only after a successful write, and that rows are counted during the write."""

from pathlib import Path

import pytest

from rollbook.plans.print_job import PrintJobResult, save_report
from rollbook.sinks import commit
from rollbook.sinks.csv_files import write_minimal_csv, write_quoted_csv
from rollbook.sinks.tables import replace_table
from rollbook.sources.files import list_files
from tests.support.frames import count_spark_jobs, written_bytes

parametrize_writers = pytest.mark.parametrize(
    "write", [write_quoted_csv, write_minimal_csv, replace_table]
)


def read_folder_contents(folder):
    return {
        str(file): file.read_bytes()
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


@parametrize_writers
def test_failed_write_preserves_output_and_leaves_no_temp_files(
    spark, tmp_path, mount, write
):
    write(spark.range(3), f"{mount}/out")
    before = read_folder_contents(tmp_path)
    failing_df = spark.range(80, numPartitions=1).selectExpr(
        "IF(id = 79, raise_error('lost executor'), id) AS id"
    )
    with pytest.raises(Exception, match="lost executor"):
        write(failing_df, f"{mount}/out")
    assert read_folder_contents(tmp_path) == before


@parametrize_writers
def test_failed_commit_rolls_back_to_previous_output(
    spark, tmp_path, monkeypatch, write
):
    def fail_staging_move(spark, source, target, move=commit.move):
        if source.endswith("draft"):
            raise OSError("the store refuses")
        move(spark, source, target)

    write(spark.range(3), f"{tmp_path}/out")
    before = read_folder_contents(tmp_path)
    monkeypatch.setattr(commit, "move", fail_staging_move)
    with pytest.raises(OSError, match="the store refuses"):
        write(spark.range(5), f"{tmp_path}/out")
    assert read_folder_contents(tmp_path) == before


def test_table_can_overwrite_its_source_and_retains_previous_versions(spark, tmp_path):
    folder = f"{tmp_path}/out [1]"
    df = replace_table(spark.range(3), folder)
    for _ in range(2):
        df = replace_table(df.union(df), folder)
    versions = [
        Path(version.removeprefix("file:"))
        for version in commit.list_previous_versions(spark, folder)
    ]
    assert df.count() == 12 and len(versions) == 2 and all(map(written_bytes, versions))
    assert all(
        row.path.startswith("out [1]/")
        for row in list_files(spark, str(tmp_path)).collect()
    )


def test_minimal_csv_part_files_have_final_names_before_commit(
    spark, tmp_path, monkeypatch
):
    moved_files = []

    def spy_move(spark, source, target, move=commit.move):
        moved_files.append(
            sorted(
                file.name for file in Path(source.removeprefix("file:")).glob("[!.]*")
            )
        )
        move(spark, source, target)

    monkeypatch.setattr(commit, "move", spy_move)
    write_minimal_csv(spark.range(9, numPartitions=3), f"{tmp_path}/out")
    assert moved_files == [
        ["_SUCCESS", *(f"part-{index:010}.csv" for index in range(3))]
    ]
    assert sorted(file.name for file in tmp_path.glob("out/[!.]*")) == moved_files[0]


@pytest.mark.parametrize("write", [write_quoted_csv, write_minimal_csv])
def test_rows_are_written_and_counted_in_one_job(spark, tmp_path, write):
    row_counts = []
    assert count_spark_jobs(
        spark, lambda: row_counts.append(write(spark.range(70), f"{tmp_path}/out"))
    ) == 1 and row_counts == [70]


def test_report_totals_trigger_no_extra_job(spark, tmp_path, caplog):
    report_df = spark.range(4).selectExpr("string(id) AS path", "id AS good_pages")
    with caplog.at_level("INFO", "rollbook"):
        assert (
            count_spark_jobs(
                spark,
                lambda: save_report(
                    PrintJobResult(None, None, {}, report=report_df), str(tmp_path)
                ),
            )
            == 1
        )
    assert "'documents': 4, 'good_pages': 6" in caplog.text
