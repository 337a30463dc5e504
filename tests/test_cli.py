"""Tests for the command-line interface."""

import pytest

from rollbook.cli import main
from rollbook.sources.csv_files import read_csv
from tests.support.frames import write_files


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("rollbook.cli.build_session", lambda: spark)


def test_print_command(spark, tmp_path, capsys):
    files = {
        "a.txt": b"OAK HILL ACADEMY\f1 Oak St, Gary, IN 46402Charter",
        "b.txt": b"\0",
    }
    input_dir = write_files(tmp_path / "in", files)
    main(
        [
            "print",
            input_dir,
            f"{tmp_path}/out",
            "--decoder",
            "text",
            "--lenient",
            "--repair",
        ]
    )
    assert (
        read_csv(spark, f"{tmp_path}/out/csv").first().Address
        == "1 Oak St, Gary, IN 46402"
    )
    assert "unreadable files: 1" in capsys.readouterr().out


def test_web_command_reads_parquet_table(spark, awkward, tmp_path, capsys):
    main(["web", f"{awkward.folder}/web_snapshots.parquet", str(tmp_path), "--packed"])
    assert (
        f"Records saved: {read_csv(spark, str(tmp_path / 'csv')).count()};"
        in capsys.readouterr().out
    )


def test_requests_command_reads_csv_manifest(spark, tmp_path, capsys):
    manifest = f"input_path,output_path\n{tmp_path}/a.txt,{tmp_path}/a.csv\n{tmp_path}/absent,{tmp_path}/b.csv\n"
    write_files(
        tmp_path,
        {
            "a.txt": b"Oak Hill Academy\f1 Oak St, Alton, IL 62002",
            "list.csv": manifest.encode(),
        },
    )
    main(
        ["requests", f"{tmp_path}/list.csv", f"{tmp_path}/report", "--decoder", "text"]
    )
    assert (
        b'"Oak Hill Academy"' in (tmp_path / "a.csv").read_bytes()
        and "missing" in capsys.readouterr().out
    )


def test_web_command_reads_ingest_output(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.html": "<ul class=schools-list><li><a>École’s".encode("cp1252")},
    )
    main(["ingest", input_dir, f"{tmp_path}/pages"])
    main(["web", f"{tmp_path}/pages", f"{tmp_path}/out", "--packed"])
    assert read_csv(spark, f"{tmp_path}/out/csv").first().name == "École’s"


def test_query_command(spark, awkward, tmp_path):
    main(["query", "field_completeness", awkward.folder, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/field_completeness").count() == 7


def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="Input path not found"):
        main(["print", f"{tmp_path}/absent", f"{tmp_path}/out"])
