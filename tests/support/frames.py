"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds=0.0, days=0):
    """Return a timestamp offset from a base time one hour before a UTC month and week boundary."""
    return datetime(2024, 3, 31, 23, tzinfo=UTC) + timedelta(days=days, seconds=seconds)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples. `schema` is a flat DDL string or a table name in `SCHEMAS`."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[n] for row in rows], _ARROW_TYPES[dtype])
            for n, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_pages_df(spark, *documents):
    """Build a `printout_pages` DataFrame. Each document maps page numbers to lines; `doc_id` starts at 1."""
    rows = [
        (doc_id, page_no, "\n".join(lines), None, at())
        for doc_id, pages in enumerate(documents, start=1)
        for page_no, lines in pages.items()
    ]
    return make_df(spark, rows, "printout_pages")


def collect_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(result, expected):
    """Assert that a DataFrame contains exactly the expected tuples, including duplicates, in any order."""

    def to_multiset(rows):
        return Counter(
            tuple(f"{cell:.12g}" if isinstance(cell, float) else cell for cell in row)
            for row in rows
        )

    actual_counts = to_multiset(collect_tuples(result))
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def apply_column_function(spark, function, values):
    """Apply a column function to a list of strings and return the results in input order."""
    df = make_df(spark, list(enumerate(values)), "position INT, value STRING")
    return [
        value
        for _, value in sorted(
            collect_tuples(df.select("position", function(df["value"])))
        )
    ]


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark, action):
    """Call `action` and return the number of Spark jobs it triggered."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


@dataclass(frozen=True)
class DataSet:
    """A directory of Parquet tables."""

    folder: str

    def rows(self, table):
        return collect_tuples(pq.read_table(f"{self.folder}/{table}.parquet"))

    def sql(self, statement):
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.sql(
                    f"CREATE VIEW {table} AS SELECT * FROM '{self.folder}/{table}.parquet'"
                )
            return conn.sql(statement).to_arrow_table()

    def assert_query_matches(self, spark, query, expected_sql):
        result = query(spark, self.folder).toArrow()
        expected = self.sql(expected_sql)
        assert result.column_names == expected.column_names
        assert [dtype.id for dtype in result.schema.types] == [
            dtype.id for dtype in expected.schema.types
        ]
        assert_same_rows(result, collect_tuples(expected))


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(folder, tables):
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), name)
    return DataSet(str(folder))


def write_files(folder, files):
    """Write `files`, a dict of relative path to bytes, under `folder` and return the folder path as a string."""
    for path, content in files.items():
        target = Path(folder, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return str(folder)


def written_bytes(folder):
    """Return the contents of each part file that Spark wrote to `folder`."""
    return [path.read_bytes() for path in sorted(Path(folder).glob("part-*"))]
