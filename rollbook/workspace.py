"""Helpers for storing intermediate results in the shared directory set by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.filesystem import literal_path, locate
from rollbook.session import session_setting

Store = Callable[[DataFrame], DataFrame]
"""Writes rows to the shared folder and returns them as read from there."""


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a run's output."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, rows_per_file: int | None = None
) -> DataFrame:
    """Like `materialize`, but round-trips through Parquet so that the optimizer sees the actual size.

    A checkpoint retains the size estimate, which each join in a loop would inflate further.
    """
    return _write_table(rows, new_run_path(rows.sparkSession, "table"), rows_per_file)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory under the shared directory and delete it on exit."""
    scratch_dir = new_run_path(spark, "scratch")
    fs, hadoop_path = locate(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize_as_table` whose tables are deleted on exit."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows: _write_table(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


def with_target_file_size(
    store: Store, rows: int, rows_per_file: int = 500_000
) -> Store:
    """Wrap `store` to coalesce tables of about `rows` rows, avoiding small files when there are many partitions."""

    def coalesce_and_store(df: DataFrame) -> DataFrame:
        return store(
            df.coalesce(
                max(
                    rows // rows_per_file,
                    df.sparkSession.sparkContext.defaultParallelism,
                )
            )
        )

    return coalesce_and_store


def _write_table(
    rows: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    # Stages upstream of a written table are never recomputed, so their shuffle files can be deleted immediately.
    with session_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. The first action populates the cache; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle. Return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
