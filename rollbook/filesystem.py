"""Path utilities for job planning, backed by the session's Hadoop file systems."""

import re
import uuid

from pyspark.sql import SparkSession

STAGING_SUFFIX = ".rollbook-draft"
BACKUP_SUFFIX = ".rollbook-replaced"

_SPARK_OUTPUT_GLOB = f"{{part-*,_SUCCESS,_temporary,.*.crc,.*{STAGING_SUFFIX}}}"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop file system of `path` and the fully qualified Hadoop path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with its scheme, so it resolves identically on every node."""
    return locate(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input path not found: {path}")


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if `folder` exists and contains anything that does not look like Spark output.

    New output overwrites the entire folder, so this check keeps a mistyped path from deleting unrelated data.
    """
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return
    spark_files = fs.globStatus(
        locate(spark, f"{literal_path(folder)}/{_SPARK_OUTPUT_GLOB}")[1]
    )
    if len(fs.listStatus(hadoop_path)) > len(spark_files or ()):
        raise FileExistsError(
            f"Will not overwrite {folder}, which holds more than the output of an earlier run."
        )


def get_base_folder(spark: SparkSession, path: str) -> str:
    """Return the qualified `path` if it is a folder, otherwise its parent, with a trailing slash."""
    fs, hadoop_path = locate(spark, path)
    folder = (
        hadoop_path
        if fs.getFileStatus(hadoop_path).isDirectory()
        else hadoop_path.getParent()
    )
    return folder.toString().rstrip("/") + "/"


def literal_path(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match the glob `pattern`."""
    fs, hadoop_path = locate(spark, f"{literal_path(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def make_staging_name() -> str:
    """Return a unique staging name for a file or folder that is still being written."""
    return f".{uuid.uuid4().hex}{STAGING_SUFFIX}"
