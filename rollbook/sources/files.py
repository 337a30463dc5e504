"""Read files into `(path, modified_at, content, read_error)` DataFrames from any file system the session can access.

Listing and reading both run on the executors, in the JVM. Spark's built-in file source would hold the
listing on the driver, skip empty files and names that start with `_` or `.`, fail on names containing
a colon, and either fail on unreadable files or drop them silently.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import (
    STAGING_SUFFIX,
    BACKUP_SUFFIX,
    get_base_folder,
    qualify_path,
    require_path,
)
from rollbook.jvm import get_file_tasks, to_java_schema
from rollbook.operators.ordered import add_cumulative_offset
from rollbook.operators.partitioning import get_shuffle_partitions
from rollbook.sources.encodings import decode_html
from rollbook.workspace import materialize_as_table

PDF_GLOB = "*.[pP][dD][fF]"
HTML_GLOB = "*.{[hH][tT][mM],[hH][tT][mM][lL]}"

LISTING_SCHEMA = "root STRING, path STRING, modified_at TIMESTAMP, length BIGINT"

READ_ERROR_COLUMN = "read_error"
"""Name of the column holding the error message for an unreadable file; null if the read succeeded."""

FILE_NOT_FOUND_MESSAGE = "the file does not exist"

ENTRIES_PER_TASK = 10_000
"""Entries per stored listing file. A task that reaches this count defers its remaining folders to other tasks."""

BYTES_PER_TASK = 64 << 20

MAX_READ_BYTES = 1 << 30
"""Default file size limit. Each file is read into a single value, so larger files yield an error row to avoid OOM."""

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 16 << 10
_TEMP_FILE_PATTERN = rf"({re.escape(STAGING_SUFFIX)}|{re.escape(BACKUP_SUFFIX)})(/|\z)"
_ABSOLUTE_PATH_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.-]*:)?/"


def scan_files(
    spark: SparkSession,
    path: str,
    pattern: str = "*",
    include_empty: bool = False,
    max_bytes: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read the files found by `list_files`. Empty files are skipped unless `include_empty` is set."""
    listing = list_files(spark, path, pattern)
    return read_files(
        listing if include_empty else listing.filter("length > 0"), max_bytes
    )


def list_files(
    spark: SparkSession, path: str, pattern: str = "*", per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """List a single file, or recursively list the files whose names match the glob `pattern`, in `LISTING_SCHEMA`.

    Each `path` is relative to the folder `root`. Only Hadoop checksum files and this library's staging and
    backup outputs are excluded. Entries are streamed from the file system's iterator to the shared folder
    in files of `per_task` rows, so no machine holds a folder's full listing in memory.

    Raises:
        FileNotFoundError: `path` does not exist.
    """
    require_path(spark, path)
    root = get_base_folder(spark, path)
    file_tasks = get_file_tasks(spark)
    schema = to_java_schema(
        spark, "root STRING, path STRING, millis BIGINT, length BIGINT"
    )
    pending = spark.range(1, numPartitions=1).select(
        F.lit(root), F.lit(qualify_path(spark, path)[len(root) :])
    )
    batches = []
    while True:
        entries = DataFrame(
            file_tasks.list(pending._jdf, pattern, per_task, schema), spark
        )
        observation = Observation()
        entries = entries.filter(~F.col("path").rlike(_TEMP_FILE_PATTERN))
        entries = entries.select(
            "root", "path", F.timestamp_millis("millis").alias("modified_at"), "length"
        )
        entries = entries.observe(
            observation, F.count_if(F.isnull("length")).alias("folders")
        )
        batches.append(materialize_as_table(entries, rows_per_file=per_task))
        if not observation.get["folders"]:
            return reduce(DataFrame.union, batches).filter("length IS NOT NULL")
        folders = batches[-1].filter("length IS NULL").select("root", "path")
        pending = folders.repartition(
            min(observation.get["folders"], get_shuffle_partitions(spark)), "path"
        )


def list_paths(paths: DataFrame) -> DataFrame:
    """Build a listing from the `path` column, whose files may be in any location. Missing files have length 0."""
    spark = paths.sparkSession
    distinct_paths = (
        paths.select("path")
        .repartition(get_shuffle_partitions(spark), "path")
        .distinct()
    )
    with_root = distinct_paths.select(
        resolve_path_root(spark, F.col("path")).alias("root"), "path"
    )
    file_info = read_lines(spark, F.concat("root", "path"), end=0)
    null_modified_at = F.lit(None).cast("timestamp").alias("modified_at")
    return materialize_as_table(
        with_root.select(
            "*", null_modified_at, F.zeroifnull(file_info["length"]).alias("length")
        )
    )


def resolve_path_root(spark: SparkSession, path: Column) -> Column:
    """Return the prefix that makes `path` resolve identically on every node, or `''` if it is absolute or empty."""
    return F.when(path.rlike(_ABSOLUTE_PATH_PATTERN) | (path == ""), "").otherwise(
        qualify_path(spark, ".").rstrip("/") + "/"
    )


def repartition_by_size(
    listing: DataFrame, *split_keys: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Repartition a materialized listing so that each task reads about the same number of bytes.

    Each row represents `length` bytes. If a file has several rows, the `split_keys` columns distinguish them.
    """
    weight = F.col("length") + _FILE_OPEN_COST_BYTES
    with_offset, total_weight = add_cumulative_offset(
        listing, weight, ["path", *split_keys], "_before"
    )
    num_partitions = max(
        -(-total_weight // bytes_per_task),
        listing.sparkSession.sparkContext.defaultParallelism,
    )
    partition_id = F.floor(
        (F.col("_before") + weight / 2) * (num_partitions / max(total_weight, 1))
    ).cast("int")
    return with_offset.repartitionById(num_partitions, partition_id).drop("_before")


def read_files(listing: DataFrame, max_bytes: int = MAX_READ_BYTES) -> DataFrame:
    """Read the files in a listing as `(path, modified_at, content, read_error)`.

    A file that was deleted after listing, cannot be opened or exceeds `max_bytes` still produces a row,
    with null content. Each read is attempted up to three times before it is reported as an error.
    """
    read_result = read_lines(
        listing.sparkSession, F.concat("root", "path"), max_bytes=max_bytes
    )
    files = repartition_by_size(listing).select(
        "path", "modified_at", read_result.alias("file")
    )
    return files.select(
        "path",
        "modified_at",
        "file.content",
        F.col("file.error").alias(READ_ERROR_COLUMN),
    )


def read_lines(
    spark: SparkSession,
    path: Column,
    start: Column | int = 0,
    end: Column | int = 2**63 - 1,
    max_bytes: int = MAX_READ_BYTES,
) -> Column:
    """Read the lines of a file that begin in the byte range `[start, end)`; by default, the whole file.

    Adjacent ranges therefore cover a file with no gaps or overlap. Returns a struct of the file's `length`
    (null only if it does not exist), the `offset` and `content` of the lines, and an `error`.
    """
    bounds = [F.lit(bound).cast("long")._jc for bound in (start, end)]
    schema = to_java_schema(
        spark, "length BIGINT, offset BIGINT, content BINARY, error STRING"
    )
    return Column(
        get_file_tasks(spark).read(
            path._jc, *bounds, min(max_bytes, 2**31 - 64), schema
        )
    )


def select_file_contents(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns`, `content` and, if present, the `read_error` column from `read_files`."""
    return files.select(
        *passthrough_columns,
        "content",
        *{READ_ERROR_COLUMN}.intersection(files.columns),
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's size, SHA-256 digest and whether it has a PDF header; all null if it was not read."""
    return files.select(
        "path",
        F.length("content").cast("long").alias("byte_length"),
        F.sha2("content", 256).alias("sha256"),
        F.startswith("content", F.lit(b"%PDF-")).alias("has_pdf_header"),
    )


def scan_html_files(
    spark: SparkSession, path: str, pattern: str = HTML_GLOB
) -> DataFrame:
    """Read saved web pages, detecting the encoding of each, and add the `decode_html` columns.

    `page_id` is the relative path and `fetched_at` is the file's modification time.
    A page with a `read_error` has null `html`.
    """
    files = scan_files(spark, path, pattern, include_empty=True)
    return decode_html(
        files.withColumnsRenamed({"path": "page_id", "modified_at": "fetched_at"})
    )
