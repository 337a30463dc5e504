"""Replace an output folder only after the new version is fully written.

Spark's `overwrite` mode clears a folder before writing, so a failed job loses the existing data. Here the
new version is written to a hidden sibling staging folder and swapped in with two renames. The previous
version is never deleted: it is kept as a hidden backup, to be restored or expired by a retention policy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rollbook.filesystem import (
    BACKUP_SUFFIX,
    make_staging_name,
    exists,
    glob_paths,
    literal_path,
    locate,
    qualify_path,
    require_replaceable,
)


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to `path`. Anything left at the staging path is deleted on exit."""
    staging_path = (
        f"{qualify_path(spark, path).rpartition('/')[0]}/{make_staging_name()}"
    )
    try:
        yield staging_path
    finally:
        fs, hadoop_path = locate(spark, staging_path)
        fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Check that `folder` can be replaced, then yield a staging path for its next version (see `draft_beside`)."""
    require_replaceable(spark, folder)
    with draft_beside(spark, folder) as staging_path:
        yield staging_path


def commit_folder(spark: SparkSession, draft: str, folder: str) -> None:
    """Replace `folder` with the fully written staging folder `draft`, rolling back on failure."""
    if not exists(spark, folder):
        move(spark, draft, folder)
        return
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    backup_path = f"{parent}/.{name}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}{BACKUP_SUFFIX}"
    move(spark, folder, backup_path)
    try:
        move(spark, draft, folder)
    except BaseException:
        move(spark, backup_path, folder)
        raise


def list_previous_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the backup paths of the previous versions of `folder`, oldest first."""
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    return sorted(
        glob_paths(spark, parent, f".{literal_path(name)}.{'?' * 30}{BACKUP_SUFFIX}")
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    fs, target_path = locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Another writer has made {target}.")
    if not fs.rename(locate(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}.")
