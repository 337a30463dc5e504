"""Tests for CSV sinks and sources, compared byte for byte with Python's `csv` module."""

import csv
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from rollbook.plans.csv_imports import (
    parse_csv_records,
    import_csv_files,
    import_csv_folder,
)
from rollbook.plans.print_job import write_print_csv
from rollbook.sinks.csv_files import write_minimal_csv, write_quoted_csv
from rollbook.sources.csv_files import read_csv, read_data_lines, compute_record_ranges
from rollbook.sources.files import list_files
from rollbook.sources.tables import read_table
from tests.support import brute_force
from tests.support.frames import (
    assert_same_rows,
    get_final_plan,
    make_df,
    collect_tuples,
    write_files,
    written_bytes,
)

SCHEMA = "a STRING, b STRING, c STRING"
ROWS = [
    ('a"b', "", "x,y"),
    (None, " padded\t", "N/A"),
    ("one\ntwo", "one\r\ntwo", "one\rtwo"),
    ("#first", "back\\", '\\"'),
    (None, None, None),
    ("é🍁", '""', "\0"),
    ("a", "b", "c"),
]
EXPECTED_ROWS = [tuple(cell or "" for cell in row) for row in ROWS]


def make_reference_csv(**dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([("a", "b", "c"), *ROWS])
    return buffer.getvalue().encode()


def read_rows_in_file_order(spark, path, block_bytes):
    return collect_tuples(
        read_csv(spark, path, "place", block_bytes).orderBy("place").drop("place")
    )


def test_quoted_dialect(spark, tmp_path):
    assert write_quoted_csv(make_df(spark, ROWS, SCHEMA).coalesce(1), str(tmp_path))
    assert written_bytes(tmp_path) == [
        make_reference_csv(quoting=csv.QUOTE_ALL, lineterminator="\n")
    ]
    assert (
        collect_tuples(read_csv(spark, str(tmp_path)))
        == read_rows_in_file_order(spark, str(tmp_path), block_bytes=9)
        == EXPECTED_ROWS
    )


def test_minimal_dialect(spark, tmp_path):
    write_minimal_csv(
        make_df(spark, ROWS, SCHEMA).coalesce(1), f"{tmp_path}/new/folder"
    )
    assert written_bytes(tmp_path / "new/folder") == [make_reference_csv()]
    assert len(list(tmp_path.glob("new/folder/part-*.csv"))) == 1
    assert collect_tuples(read_csv(spark, f"{tmp_path}/new/folder")) == EXPECTED_ROWS


@pytest.mark.parametrize(
    ("write", "header"),
    [(write_quoted_csv, b'"a","b"\n'), (write_minimal_csv, b"a,b\r\n")],
)
def test_every_file_starts_with_header_even_with_empty_partitions(
    spark, tmp_path, configure, write, header
):
    configure({"spark.sql.files.maxRecordsPerFile": "3"})
    df = (
        spark.range(40, numPartitions=4)
        .filter("id >= 15")
        .select(F.col("id").alias("a"), F.lit("x").alias("b"))
    )
    write(df, str(tmp_path))
    files = written_bytes(tmp_path)
    assert len(files) >= 3 and all(
        content.startswith(header) and content.count(header) == 1 for content in files
    )


def test_data_rows_equal_to_header_are_preserved(spark, tmp_path):
    folder = write_files(
        tmp_path, {"1.csv": b'a,b\r\na,b\r\n"1\n\n2",3\r\na,b\r\n', "2.csv": b"a,b\r\n"}
    )
    assert_same_rows(
        read_data_lines(spark, folder, "a,b"),
        [("a,b",), ('"1',), ("",), ('2",3',), ("a,b",)],
    )


def test_known_columns_come_first_and_missing_columns_are_skipped(spark, tmp_path):
    df = make_df(
        spark,
        [(7, "1 Oak St", "n", "Oak")],
        "zone INT, address STRING, a.note STRING, school_name STRING",
    )
    write_print_csv(df.coalesce(1), str(tmp_path))
    assert written_bytes(tmp_path) == [
        b'"School_Name","Address","zone","a.note"\n"Oak","1 Oak St","7","n"\n'
    ]


def test_reads_header_only_and_bom_prefixed_files(spark, tmp_path):
    write_files(
        tmp_path,
        {"bare.csv": b"a,b\r\n", "marked.csv": b'\xef\xbb\xbf"a","b"\n"N/A",""\n'},
    )
    header_only_df, bom_df = (
        read_csv(spark, f"{tmp_path}/{name}.csv") for name in ("bare", "marked")
    )
    assert (
        header_only_df.columns,
        header_only_df.count(),
        bom_df.columns,
        collect_tuples(bom_df),
    ) == (["a", "b"], 0, ["a", "b"], [("N/A", "")])


def test_parsing_with_per_file_headers_matches_python_reference(spark, data):
    records_df = parse_csv_records(read_table(spark, data.folder, "csv_exports"))
    assert_same_rows(records_df, brute_force.csv_records(data.rows("csv_exports")))


def test_files_with_unknown_schema_are_quarantined(spark, tmp_path):
    # The last file is deliberately corrupt; it must not fail the import.
    files = {
        "a/web.csv": b"link,name\n/o,Oak",
        "blank": b"\xef\xbb\xbf,,\n,x,\n",
        "empty": b"",
        "bad": b'"\xff',
    }
    result = import_csv_folder(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert collect_tuples(result.records) == [
        ("a/web.csv", "web", "Oak", "", "", "", "", "", "/o", "")
    ]
    assert_same_rows(
        result.set_aside.drop("header"),
        [("blank", "unknown"), ("empty", "empty"), ("bad", "unknown")],
    )


def generate_edge_case_csv(rng, num_records):
    """Generate random CSV text with many line breaks, escaped and stray quotes, empty lines and byte order marks."""

    def generate_cell():
        if rng.random() < 0.4:
            return rng.choice(["", "x", '5" disk', 'a""', "é🍁", "\ufeff"])
        fragments = rng.choices(
            ['""', "\n", "\r\n", ",", "é", "\n\n", ',""', '\n""'],
            k=rng.choice([0, 1, 3, 40]),
        )
        return f'"{"".join(fragments)}"'

    lines = [
        '"a","b\nb",c',
        *(",".join(generate_cell() for _ in range(3)) for _ in range(num_records)),
    ]
    line_endings = [
        *rng.choices(["\n", "\r\n", "\n\r\n\n"], k=num_records),
        rng.choice(["", "\n"]),
    ]
    return (
        rng.choice(["", "\ufeff"])
        + "\r\n" * rng.choice([0, 0, 20])
        + "".join(map(str.__add__, lines, line_endings))
    )


@pytest.mark.parametrize("block_bytes", [3, 17, 250, 1 << 20])
def test_parsing_is_independent_of_block_boundaries(
    spark, tmp_path, mount, block_bytes
):
    rng = random.Random(block_bytes)
    files = {
        f"_{index:02} 10:30.csv": generate_edge_case_csv(rng, index).encode()
        for index in range(16)
    }
    write_files(tmp_path, {**files, "blank.csv": b"\xef\xbb\xbf" + b"\r\n" * 30})
    readers = [
        csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        for content in files.values()
    ]
    expected = [
        tuple(row) for reader in readers for row in list(filter(None, reader))[1:]
    ]
    assert read_rows_in_file_order(spark, mount, block_bytes) == expected


def test_large_file_is_read_in_parallel_in_jvm_without_shuffling_content(
    spark, tmp_path
):
    rows = [
        (str(index), "line\r\n" * (index % 7), 'say "hi"') for index in range(20_000)
    ]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        file.write('a,b,c\n0,a stray " quote,x\n')
        csv.writer(file).writerows(rows)
    df = read_csv(spark, f"{tmp_path}/large.csv", block_bytes=20_000)
    assert_same_rows(df, [("0", 'a stray " quote', "x"), *rows])

    partition_sizes = [
        count for _, count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism and max(
        partition_sizes
    ) < 2 * min(partition_sizes)
    plan = get_final_plan(df)
    assert (
        not re.search("Python|Arrow", plan)
        and "Exchange" not in plan[: plan.index("read_file")]
    )
    assert plan.count("read_file") == 1
    assert (
        compute_record_ranges(list_files(spark, str(tmp_path)), 20_000)
        .agg(F.max("length"))
        .first()[0]
        < 21_000
    )


def test_mismatched_headers_raise_error(spark, tmp_path):
    with pytest.raises(ValueError, match="Another header in 2.csv"):
        read_csv(
            spark, write_files(tmp_path, {"1.csv": b"a,b\n1,2", "2.csv": b"b,a\n"})
        )


def test_deleted_file_is_quarantined_but_never_partially_loaded(spark, tmp_path):
    files_df = list_files(
        spark,
        write_files(
            tmp_path / "in", {"gone.csv": b"name\nElm", "here.csv": b"name\nOak"}
        ),
    )
    (tmp_path / "in/gone.csv").unlink()
    result = import_csv_files(files_df, f"{tmp_path}/out")
    assert collect_tuples(result.records.select("school_name")) == [("Oak",)]
    assert collect_tuples(result.set_aside) == [("gone.csv", "unreadable", None)]
    (tmp_path / "in/here.csv").unlink()
    with pytest.raises(Exception, match="Cannot read here.csv"):
        result.records.collect()
