"""Tests for table sinks and the shared workspace folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollbook.sinks.csv_files import write_minimal_csv, write_quoted_csv
from rollbook.sinks.tables import AppendTable, KeyedTable, replace_table
from rollbook.workspace import new_run_path, shared_folder
from tests.support.frames import assert_same_rows, make_df, collect_tuples, write_files

SCHEMA = "key INT, value STRING"


def get_input_folders(df):
    return {Path(file).parts[-3:-1] for file in df.inputFiles()}


def test_replace_table_is_idempotent(spark, tmp_path):
    df = make_df(spark, [(1, "a")], SCHEMA)
    assert [replace_table(df, f"{tmp_path}/table [1]").count() for _ in range(2)] == [
        1,
        1,
    ]


@pytest.mark.parametrize("write", [replace_table, write_quoted_csv, write_minimal_csv])
@pytest.mark.parametrize("target", ["", "/notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, write, target):
    folder = write_files(tmp_path, {"notes.txt": b"keep me"})
    with pytest.raises(FileExistsError):
        write(make_df(spark, [(1, "a")], SCHEMA), folder + target)
    assert (tmp_path / "notes.txt").read_bytes() == b"keep me"


def test_append_is_atomic_and_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/log [1]", SCHEMA)
    with pytest.raises(Exception, match="lost executor"):
        failing_expr = "IF(id = 7, raise_error('lost executor'), 'x') AS value"
        table.append(spark.range(8).selectExpr("int(id) AS key", failing_expr), 0)
    assert collect_tuples(table.read()) == []
    for batch_id, value in [(0, "a"), (0, "replayed"), (1, "b")]:
        table.append(make_df(spark, [(1, value)], SCHEMA), batch_id)
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])


def test_upserts_and_deletes_persist_across_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=2)
    expected = {}
    for step in range(7):
        upserts = {step % 4: f"v{step}", None: f"n{step}"}
        deleted_key = step * 3 % 4
        table.merge(
            make_df(spark, list(upserts.items()), SCHEMA),
            make_df(spark, [(deleted_key,)], "key INT"),
        )
        expected.pop(deleted_key, None)
        expected.update(upserts)
        assert_same_rows(table.read(), expected.items())

    active_folders = get_input_folders(table.read())
    superseded = {Path(folder).parts[-2:] for folder in table.superseded_folders()}
    assert len(active_folders) <= 2 and superseded and not active_folders & superseded
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).read(), expected.items()
    )
    assert collect_tuples(
        table.read(matching=make_df(spark, [(2,), (9,)], "key INT"))
    ) == [(2, "v6")]


def test_single_key_batch_reads_and_writes_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=8)
    table.merge(make_df(spark, [(key, "old") for key in range(200)], SCHEMA))
    folders_before = get_input_folders(table.read())
    batch_df = make_df(spark, [(7, "new")], SCHEMA)
    table.merge(batch_df)

    matched_df = table.read(matching=batch_df.selectExpr("bigint(key) AS key"))
    assert (
        collect_tuples(matched_df) == [(7, "new")]
        and len(get_input_folders(matched_df)) == 1
    )
    assert len(folders_before) == 8 and get_input_folders(
        table.read()
    ) - folders_before == get_input_folders(matched_df)


def test_emptied_bucket_stays_empty_and_failed_merge_leaves_table_unchanged(
    spark, tmp_path, mount
):
    table = KeyedTable(spark, f"{mount}/table", SCHEMA, ["key"], buckets=1)
    table.merge(make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(Exception, match="lost executor"):
        table.merge(
            spark.range(1).selectExpr(
                "1 AS key", "string(raise_error('lost executor')) AS value"
            )
        )
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.read.parquet(f"{tmp_path}/table/version=0/bucket=0"))
        == [(1, "a")]
    )
    table.merge(make_df(spark, [], SCHEMA), make_df(spark, [(1,)], "key INT"))
    assert collect_tuples(table.read()) == []


def test_upsert_failing_keep_condition_deletes_its_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(make_df(spark, [(1, "a"), (2, "b")], SCHEMA))
    table.merge(make_df(spark, [(1, ""), (3, "c")], SCHEMA), keep=F.col("value") != "")
    assert_same_rows(table.read(), [(2, "b"), (3, "c")])


def test_each_run_gets_unique_path_under_shared_folder(spark):
    first_path = new_run_path(spark, "job")
    second_path = new_run_path(spark, "job")
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/work"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
