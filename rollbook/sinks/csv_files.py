"""Write fully or minimally quoted CSV. Values are written unchanged, in UTF-8.

Each writer evaluates its input once, counts rows during the write, and preserves the existing output on failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.filesystem import glob_paths, locate
from rollbook.functions.csv_text import format_record_quote_minimal
from rollbook.sinks.commit import commit_folder, draft_folder
from rollbook.sinks.files import execute_writes, merge_files, write_files
from rollbook.workspace import scratch_folder

_QUOTED_CSV_OPTIONS = {
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_FIRST_IN_PARTITION_CONDITION = f"monotonically_increasing_id() & {2**33 - 1} = 0"
_PART_FILE_NAME_EXPR = (
    "concat('part-', lpad(spark_partition_id(), 10, '0'), '.csv') AS file_name"
)


def format_quoted_header(columns: Sequence[str]) -> str:
    """Return the header line of a fully quoted CSV file."""
    return ",".join('"' + name.replace('"', '""') + '"' for name in columns)


def write_quoted_csv(rows: DataFrame, folder: str) -> int:
    """Overwrite `folder` with fully quoted CSV files, each with a header and LF line endings.

    Empty input leaves the folder unchanged, so a failed extraction cannot overwrite the last good
    output. Returns the row count.
    """
    rows, observation = _observe_row_count(rows)
    with draft_folder(rows.sparkSession, folder) as staging_path:
        rows.write.csv(staging_path, header=True, **_QUOTED_CSV_OPTIONS)
        if observation.get["rows"]:
            commit_folder(rows.sparkSession, staging_path, folder)
    return observation.get["rows"]


def write_ordered_csv_file(rows: DataFrame, path: str, order: Sequence[str]) -> int:
    """Like `write_quoted_csv`, but write a single file sorted by the `order` columns, which are then dropped.

    The executors sort the rows, write part files and merge them. The file becomes visible only once it is complete.
    """
    spark, (sorted_df, observation) = rows.sparkSession, _observe_row_count(
        rows.orderBy(*order).drop(*order)
    )
    with scratch_folder(spark) as temp_dir:
        sorted_df.write.option("maxRecordsPerFile", 0).csv(
            f"{temp_dir}/parts", **_QUOTED_CSV_OPTIONS
        )
        if observation.get["rows"]:
            part_paths = sorted(
                glob_paths(spark, f"{temp_dir}/parts", "part-*"),
                key=lambda part: (len(part), part),
            )
            merge_files(
                spark,
                (format_quoted_header(sorted_df.columns) + "\n").encode(),
                part_paths,
                path,
            )
    return observation.get["rows"]


def write_minimal_csv(rows: DataFrame, folder: str) -> int:
    """Overwrite `folder` with minimally quoted CSV files, each with a header and CRLF line endings.

    Empty input produces a header-only file. Missing parent folders are created. Returns the row count.

    With a CRLF line separator, Spark's CSV writer also rewrites LFs inside values. To avoid that, each task
    streams its records directly to a `part-*.csv`, and the folder is committed with all part files and `_SUCCESS`.
    """
    spark, (rows, observation) = rows.sparkSession, _observe_row_count(rows)
    header = format_record_quote_minimal([F.lit(name) for name in rows.columns])
    rows = rows.toDF(*map(str, range(len(rows.columns))))
    record = format_record_quote_minimal([rows[name] for name in rows.columns])

    def write_parts(source_df: DataFrame, *lines) -> None:
        content = F.concat_ws("\r\n", *lines, F.lit("")).alias("content")
        execute_writes(
            write_files(
                source_df.select(F.expr(_PART_FILE_NAME_EXPR), content), staging_path
            )
        )

    with draft_folder(spark, folder) as staging_path:
        write_parts(rows, F.when(F.expr(_FIRST_IN_PARTITION_CONDITION), header), record)
        if not observation.get["rows"]:
            write_parts(spark.range(1, numPartitions=1), header)
        fs, success_marker = locate(spark, f"{staging_path}/_SUCCESS")
        fs.create(success_marker).close()
        commit_folder(spark, staging_path, folder)
    return observation.get["rows"]


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation
