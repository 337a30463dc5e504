"""Read CSV in the JVM, preserving cell values exactly and splitting large files across tasks.

Spark's built-in reader assigns a whole file to one task in multiline mode, converts CRLF inside
a cell to LF, and applies one header to all files. This reader first splits files into byte *ranges*
aligned to record boundaries, then parses each range independently. No file content is shuffled.

A line break ends a record unless it is quoted, i.e. preceded by an odd number of quotes. Each block
of a file therefore counts its quotes, and a prefix sum over the counts determines whether a block
starts inside quotes. An odd-length run of quotes in the middle of a cell is either a closing quote or
an unescaped literal, so the parser is always outside quotes after it. The sum resets there, so a value
such as `5" disk` does not affect later record boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.filesystem import literal_path
from rollbook.functions.csv_text import (
    parse_first_record,
    parse_records,
    summarize_quotes,
)
from rollbook.functions.text import null_to_empty
from rollbook.operators.partitioning import get_shuffle_partitions
from rollbook.sources.files import (
    READ_ERROR_COLUMN,
    repartition_by_size,
    list_files,
    read_lines,
)
from rollbook.workspace import materialize

BLOCK_BYTES = 8 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    position_column: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read UTF-8 CSV files that share a header into string columns, with `''` for empty and missing cells.

    Records end in LF or CRLF. Byte order marks, empty lines and cells beyond the header are skipped.
    If `position_column` is set, append a column of that name that sorts the rows in source order.

    Raises:
        FileNotFoundError: `path` does not exist.
        OSError: A file cannot be read.
        ValueError: Two files have different headers.
    """
    listing = list_files(spark, path).filter(
        "length > 0 AND NOT path RLIKE '(^|/)(_SUCCESS$|_temporary/)'"
    )
    ranges = compute_record_ranges(listing, block_bytes)
    first_ranges = ranges.filter(
        f"opens_file AND (header IS NOT NULL OR {READ_ERROR_COLUMN} IS NOT NULL)"
    )
    headers = first_ranges.groupBy(READ_ERROR_COLUMN, "header").agg(
        F.min("path").alias("path")
    )
    headers = headers.orderBy(F.desc(READ_ERROR_COLUMN), "path").take(2)
    if headers and headers[0][READ_ERROR_COLUMN]:
        raise OSError(f"Cannot read {headers[0].path}: {headers[0][READ_ERROR_COLUMN]}")
    if len(headers) > 1:
        raise ValueError(
            f"Another header in {headers[1].path} than in {headers[0].path}"
        )

    columns = [
        cell(index).alias(name or f"_c{index}")
        for index, name in enumerate(headers[0].header if headers else [])
    ]
    if position_column:
        columns.append(F.struct("path", "start", "index").alias(position_column))
    return read_range_records(ranges).select(columns)


def read_first_records(spark: SparkSession, path: str, num_rows: int) -> DataFrame:
    """Read the first `num_rows` records of a single LF-terminated CSV file, adding a 1-based `row_no`.

    Spark's built-in reader preserves the cells of such a file, and scans it only until the limit is reached.
    """
    records = spark.read.csv(
        literal_path(path), header=True, escape='"', multiLine=True, lineSep="\n"
    ).fillna("")
    first_records = records.withColumn(
        "_position", F.monotonically_increasing_id()
    ).limit(num_rows)
    return first_records.select(
        F.row_number().over(Window.orderBy("_position")).alias("row_no"), "*"
    ).drop("_position")


def compute_record_ranges(
    listing: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split each listed file into record-aligned ranges of about `block_bytes` and materialize them.

    Each range has `root`, `path`, `start` and `length`; `opens_file` flags the first range of a file.
    Every range also carries its file's `header` cells (null if it has no records) and `read_error`, if any.
    """
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    quote_totals = _summarize_block_quotes(listing, block_bytes).withColumn(
        "total", F.zeroifnull(F.sum("quotes").over(preceding_window))
    )
    total_at_reset = F.zeroifnull(
        F.max(F.when(F.col("restarts"), F.col("total"))).over(preceding_window)
    )
    block_states = quote_totals.withColumns(
        {
            "in_quotes": (F.col("total") - total_at_reset) % 2 == 1,
            "error": F.max("error").over(file_window),
        }
    )
    # Skip blank blocks so the first range contains the header. Keep the last block so a blank file still has a range.
    range_starts = block_states.withColumn(
        "start", F.expr("offset + IF(in_quotes, nullif(rest, 0), 0)")
    ).filter(f"start IS NOT NULL AND (has_text OR block + {block_bytes} >= length)")
    ranges = range_starts.withColumns(
        {
            "length": F.ifnull(F.lead("start").over(ordered_window), "length")
            - F.col("start"),
            "opens_file": F.row_number().over(ordered_window) == 1,
        }
    )
    with_header = ranges.withColumn(
        "lines", F.when(F.col("opens_file"), _read_range_lines(listing.sparkSession))
    )
    header = parse_first_record(
        listing.sparkSession, F.col("lines.content"), F.col("start") == 0
    )
    range_columns = ["root", "path", "start", "length", "opens_file"]
    with_header = with_header.select(
        *range_columns,
        header.alias("header"),
        F.ifnull("error", "lines.error").alias(READ_ERROR_COLUMN),
    )
    file_columns = [
        F.max(name).over(file_window).alias(name)
        for name in ("header", READ_ERROR_COLUMN)
    ]
    return materialize(with_header.select(*range_columns, *file_columns))


def _summarize_block_quotes(listing: DataFrame, block_bytes: int) -> DataFrame:
    """Apply `summarize_quotes` to the lines that begin in each block, and include their byte `offset`.

    Single-block files are not read here, since a file always starts outside quotes.
    """
    spark = listing.sparkSession
    block = F.col("block")
    blocks = listing.withColumn(
        "block",
        F.expr(f"explode(sequence(0L, greatest(length - 1, 0L), {block_bytes}L))"),
    )
    lines = read_lines(spark, F.concat("root", "path"), block, block + block_bytes)
    with_lines = blocks.repartition(get_shuffle_partitions(spark), "path", "block")
    with_lines = with_lines.withColumn(
        "lines", F.when(F.col("length") > block_bytes, lines)
    )

    summary = F.inline(
        F.array(summarize_quotes(spark, F.col("lines.content"), block == 0))
    )
    offset = F.ifnull("lines.offset", block).alias("offset")
    summaries = with_lines.select(
        "root", "path", "length", "block", "lines.error", offset, summary
    )
    # The summaries are tiny, but file headers are read after this shuffle, so it must not be coalesced to one partition.
    return summaries.repartition(get_shuffle_partitions(spark), "path")


def read_range_records(ranges: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Read the data records in the ranges from `compute_record_ranges`.

    Each row has `path`, the range's `start`, an `index` within the range, the range's `passthrough_columns`
    and `cells`. Use `cell` to access the values. A file that has become unreadable fails the job,
    since other tasks may already have emitted some of its records.
    """
    range_columns = ["path", "start", "opens_file", *passthrough_columns]
    repartitioned = repartition_by_size(
        ranges.select("root", "length", *range_columns), "start"
    )
    with_lines = repartitioned.withColumn(
        "lines", _read_range_lines(ranges.sparkSession)
    )
    with_lines = with_lines.filter(
        "assert_true(lines.error IS NULL, concat('Cannot read ', path, ': ', lines.error)) IS NULL"
    )
    parsed = parse_records(
        ranges.sparkSession, F.col("lines.content"), F.col("start") == 0
    )
    records = with_lines.select(
        *range_columns, F.posexplode(parsed).alias("index", "cells")
    )
    return records.filter("index > 0 OR NOT opens_file").select(
        "path", "start", "index", *passthrough_columns, "cells"
    )


def cell(index: Column | int) -> Column:
    """Return the value at 0-based `index` in a row from `read_range_records`, or `''` if it is missing."""
    return null_to_empty(F.get("cells", index))


def _read_range_lines(spark: SparkSession) -> Column:
    return read_lines(
        spark,
        F.concat("root", "path"),
        F.col("start"),
        F.col("start") + F.col("length"),
    )


def split_csv_files(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into `header` cells (null if it has no records) and data `records`."""
    records = parse_records(files.sparkSession, F.col("content"))
    # The generator blocks predicate pushdown, which would make downstream filters parse the file again.
    return files.withColumn("records", F.explode(F.array(records))).withColumns(
        {
            "header": F.get("records", 0),
            "records": F.expr("slice(records, 2, size(records))"),
        }
    )


def read_data_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Return the physical lines of CSV output files as `csv_line`, excluding each file's `header` line."""
    lines = spark.read.text(literal_path(path)).selectExpr(
        "value AS csv_line", "_metadata.file_path AS file"
    )
    matches_header = F.col("csv_line") == header
    # A data line can equal the header, so drop exactly one matching line per file.
    duplicate_counts = (
        lines.filter(matches_header)
        .groupBy("file", "csv_line")
        .count()
        .filter("count > 1")
    )
    matching_data_lines = duplicate_counts.selectExpr(
        "csv_line", "explode(sequence(2, count))"
    )
    return (
        lines.filter(~matches_header)
        .select("csv_line")
        .union(matching_data_lines.select("csv_line"))
    )
