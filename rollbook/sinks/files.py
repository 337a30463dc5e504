"""Write files with caller-specified names to any file system accessible to the session.

Only the executors handle file contents. A file is renamed to its target, replacing any existing file, only
once it is complete, so failed tasks leave no partial files and retries are idempotent.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.filesystem import locate, make_folder, qualify_path
from rollbook.jvm import get_file_tasks, to_java_schema
from rollbook.sinks.commit import draft_beside
from rollbook.sources.files import read_lines

MergeMethod = Literal["in_place", "concat", "stream"]

_COPY_BYTES = 16 << 20


def stream_files(chunks_df: DataFrame, strict: bool = True) -> DataFrame:
    """Write the `content` of consecutive rows that share an absolute `target` path to one file.

    Writes are lazy and run when the result is evaluated. The result has one row per file: the non-content
    columns of its first chunk, plus the `byte_length` and `sha256` of the written data. Each task holds one
    chunk in memory at a time. A failed write fails the job if `strict`, and is otherwise reported in `write_error`.
    """
    spark = chunks_df.sparkSession
    metadata_columns = [f"`{name}`" for name in chunks_df.columns if name != "content"]
    input_df = chunks_df.select(
        "target",
        F.col("content").cast("binary"),
        F.struct(*metadata_columns).alias("note"),
    )
    status_schema = StructType.fromDDL(
        "byte_length BIGINT, sha256 STRING, write_error STRING"
    )
    schema = to_java_schema(
        spark, StructType([input_df.schema["note"], *status_schema])
    )
    files_df = DataFrame(
        get_file_tasks(spark).write(input_df._jdf, schema), spark
    ).select("note.*", *status_schema.names)
    if not strict:
        return files_df
    is_written = "assert_true(write_error IS NULL, concat_ws(' ', 'Cannot write', target, write_error)) IS NULL"
    return files_df.filter(is_written).drop("write_error")


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write rows to `<folder>/<file_name>` using `stream_files`. Other files in the folder are left unchanged."""
    make_folder(files_df.sparkSession, folder)
    target = F.concat(
        F.lit(qualify_path(files_df.sparkSession, folder) + "/"), "file_name"
    )
    return stream_files(files_df.withColumn("target", target)).drop("target")


def execute_writes(writes_df: DataFrame) -> None:
    """Trigger the file writes in `writes_df` by evaluating it with the no-op sink."""
    writes_df.write.save(format="noop", mode="append")


def merge_files(
    spark: SparkSession,
    header: bytes,
    part_paths: Sequence[str],
    path: str,
    method: MergeMethod | None = None,
) -> None:
    """Concatenate `header` and the part files into `path`, by default using the best `method` its file system supports.

    Mounted file systems are written `in_place`, with one task per part. On HDFS the parts are copied in
    parallel and `concat` then links their blocks. Other stores allow only one writer per file, so a
    single task must `stream` the parts.
    """
    folder, _, name = qualify_path(spark, path).rpartition("/")
    make_folder(spark, folder + "/")
    file_tasks = get_file_tasks(spark)
    parent_path = file_tasks.resolve(locate(spark, folder + "/")[1])
    fs = file_tasks.system(parent_path)
    path = f"{parent_path.toString().rstrip('/')}/{name}"
    if method is None:
        can_concat = fs.hasPathCapability(parent_path, "fs.capability.paths.concat")
        method = (
            "in_place"
            if path.startswith("file:")
            else "concat" if can_concat else "stream"
        )

    if method == "stream":
        execute_writes(
            stream_files(
                _read_chunks(spark, header, part_paths, tasks=1).withColumn(
                    "target", F.lit(path)
                )
            )
        )
        return
    chunks_df = _read_chunks(spark, header, part_paths, tasks=len(part_paths) + 1)
    with draft_beside(spark, path) as staging_path:
        merged_path = locate(spark, f"{staging_path}/joined")[1]
        fs.create(merged_path).close()
        if method == "in_place":
            columns = (F.lit(merged_path.toString()), F.col("offset"), F.col("content"))
            execute_writes(
                chunks_df.select(
                    Column(file_tasks.writeAt(*(column._jc for column in columns)))
                )
            )
        else:
            non_empty_df = chunks_df.filter("length(content) > 0").selectExpr(
                "string(part) AS file_name", "part", "content"
            )
            part_ids = sorted(
                part_id
                for (part_id,) in write_files(non_empty_df, staging_path)
                .select("part")
                .collect()
            )
            source_paths = spark.sparkContext._gateway.new_array(
                spark._jvm.org.apache.hadoop.fs.Path, len(part_ids)
            )
            source_paths[:] = [
                locate(spark, f"{staging_path}/{part_id}")[1] for part_id in part_ids
            ]
            if part_ids:
                fs.concat(merged_path, source_paths)
        file_tasks.publish(merged_path, locate(spark, path)[1])


def _read_chunks(
    spark: SparkSession, header: bytes, part_paths: Sequence[str], tasks: int
) -> DataFrame:
    """Read the header and part files as rows of `part`, output `offset` and `content`, sorted within each partition."""
    lengths = [
        fs.getFileStatus(hadoop_path).getLen()
        for fs, hadoop_path in (locate(spark, path) for path in part_paths)
    ]
    part_metadata = {
        "part": pa.array(range(len(part_paths) + 1), pa.int32()),
        "source": pa.array([None, *part_paths], pa.string()),
        "length": [0, *lengths],
        "before": [0, *accumulate(lengths, initial=len(header))][:-1],
    }
    split_start = F.expr(
        f"explode(sequence(0L, greatest(length - 1, 0L), {_COPY_BYTES}L))"
    )
    splits_df = spark.createDataFrame(pa.table(part_metadata)).withColumn(
        "start", split_start
    )
    splits_df = splits_df.repartitionById(tasks, "part").sortWithinPartitions(
        "part", "start"
    )
    lines = read_lines(
        spark, F.col("source"), F.col("start"), F.col("start") + _COPY_BYTES
    )
    chunks_df = splits_df.withColumn("lines", F.when(F.col("part") > 0, lines))
    chunks_df = chunks_df.filter(
        "assert_true(lines.error IS NULL, concat('Cannot read ', source, ': ', lines.error)) IS NULL"
    )
    content = F.ifnull("lines.content", F.lit(header)).alias("content")
    return chunks_df.select(
        "part",
        (F.col("before") + F.zeroifnull("lines.offset")).alias("offset"),
        content,
    )
