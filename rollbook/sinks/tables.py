"""Parquet tables that are either fully overwritten or updated in crash-safe batches.

Each batch is written to a new folder, which readers use only once it is committed. Batches are never
overwritten or deleted, so readers never see partial data. A table supports one writer at a time.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.filesystem import glob_paths, literal_path, make_folder
from rollbook.operators.partitioning import (
    broadcast_if_small,
    look_up,
    estimate_total_bytes,
)
from rollbook.session import session_setting
from rollbook.sinks.commit import commit_folder, draft_beside, draft_folder, move
from rollbook.workspace import materialize

BUCKETS_CONFIG_KEY = "spark.rollbook.table.buckets"
"""Config key for the default bucket count of a new `KeyedTable`. If unset, the default is one bucket per core."""

_SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LISTING_PARALLELISM_CONFIG_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def build_string_columns_ddl(column_names: Sequence[str]) -> str:
    """Return a DDL schema that declares each of `column_names` as a string column."""
    return ", ".join(f"`{name}` STRING" for name in column_names)


def replace_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` and read it back. A failed write preserves the existing table."""
    with draft_folder(rows.sparkSession, folder) as staging_path:
        rows.write.parquet(staging_path)
        commit_folder(rows.sparkSession, staging_path, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(folder))


def _read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    # By default, Spark launches one listing task per folder, regardless of the number of cores.
    with session_setting(
        spark, _LISTING_PARALLELISM_CONFIG_KEY, spark.sparkContext.defaultParallelism
    ):
        return spark.read.schema(schema).parquet(*map(literal_path, folders))


class AppendTable:
    """An append-only table of numbered batches. Appends are idempotent per batch ID and scan no other batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write `rows` as batch `batch_id`, unless an earlier attempt already committed it."""
        if not self._finished(batch_id):
            attempt_path = f"{self.folder}/{batch_id}/{uuid.uuid4().hex}"
            rows.to(self.schema).write.option(_SUCCESS_MARKER_CONFIG_KEY, True).parquet(
                attempt_path
            )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the rows of all committed batches, or only those of `batch_id` if given."""
        return _read_folders(
            self.spark,
            self.schema,
            self._finished("*" if batch_id is None else batch_id),
        )

    def _finished(self, batch_glob: int | str) -> list[str]:
        return [
            marker.rpartition("/")[0]
            for marker in glob_paths(
                self.spark, self.folder, f"{batch_glob}/*/_SUCCESS"
            )
        ]


class KeyedTable:
    """A table with one row per key, stored as plain Parquet partitioned by `version=<n>/bucket=<b>`.

    Rows are hash-partitioned into `buckets` on `bucket_by`, which are key columns or expressions over them;
    use about one bucket per gigabyte of expected table size. A merge joins its batch to the affected buckets
    and rewrites them as the next version (copy-on-write). Each bucket is read from its latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[Column | str] | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self._bucket_by = list(bucket_by or keys)
        self._new_buckets = buckets or int(
            spark.conf.get(
                BUCKETS_CONFIG_KEY, str(spark.sparkContext.defaultParallelism)
            )
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return all rows, or their semi-join with `matching`, whose key columns are used for bucket pruning."""
        versions = self._versions()
        num_buckets = self._buckets(versions)
        if matching is None or not versions:
            return self._stored(versions, range(num_buckets))
        keys_df = matching.to(
            StructType([self.schema[name] for name in matching.columns])
        ).distinct()
        bucket_ids, size_bytes = keys_df.agg(
            F.collect_set(self._bucket(num_buckets)), estimate_total_bytes()
        ).first()
        return look_up(
            self._stored(versions, bucket_ids),
            broadcast_if_small(keys_df, size_bytes),
            keys_df.columns,
            "semi",
        )

    def merge(
        self,
        upserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
        version: int | None = None,
        keep: Column | None = None,
    ) -> None:
        """Delete the keys in `deletes_df`, then upsert `upserts_df`, in one atomic commit.

        An upsert row that does not satisfy the `keep` condition is treated as a delete.

        Streaming jobs pass their batch ID as `version`. Versions up to and including the latest committed
        one are skipped, so a batch replayed after a restart is applied exactly once.
        """
        versions = self._versions()
        latest_version = max(versions, default=-1)
        num_buckets = self._buckets(versions)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        batch_df = upserts_df.select(
            *self.columns, F.lit(True if keep is None else keep).alias("_stays")
        )
        if deletes_df is not None:
            batch_df = batch_df.unionByName(
                deletes_df.select(*self.keys), allowMissingColumns=True
            )
        batch_df = batch_df.to(StructType([*self.schema]).add("_stays", "boolean"))
        observation = Observation()
        metrics = F.collect_set(self._bucket(num_buckets)).alias(
            "touched"
        ), estimate_total_bytes(*self.keys).alias("key_bytes")
        batch_df = materialize(batch_df.observe(observation, *metrics))

        changed_keys_df = broadcast_if_small(
            batch_df.select(*self.keys), observation.get["key_bytes"]
        )
        unchanged_df = look_up(
            self._stored(versions, observation.get["touched"]),
            changed_keys_df,
            self.keys,
            "anti",
        )
        merged_df = unchanged_df.unionByName(
            batch_df.filter("_stays").drop("_stays").dropDuplicates(self.keys)
        )
        merged_df = merged_df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        with draft_beside(self.spark, self._folder_of(version)) as staging_path:
            merged_df.write.partitionBy("bucket").parquet(staging_path)
            # Spark does not create partition folders for empty buckets.
            for bucket_id in (
                observation.get["touched"] if versions else range(num_buckets)
            ):
                make_folder(self.spark, f"{staging_path}/bucket={bucket_id}")
            move(self.spark, staging_path, self._folder_of(version))

    def superseded_folders(self) -> list[str]:
        """Return the bucket folders that new reads no longer need, so a retention job can delete their files."""
        versions = self._versions()
        active_folders = set(
            self._newest_folders(versions, range(self._buckets(versions)))
        )
        return [
            folder
            for version in versions
            for folder in self._written(version).values()
            if folder not in active_folders
        ]

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.hash(*self._bucket_by), buckets)

    def _folder_of(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _versions(self) -> list[int]:
        return sorted(_list_partition_folders(self.spark, self.folder, "version"))

    def _written(self, version: int) -> dict[int, str]:
        return _list_partition_folders(self.spark, self._folder_of(version), "bucket")

    def _buckets(self, versions: Sequence[int]) -> int:
        """Return the bucket count, which is fixed by the number of bucket folders in the first version."""
        return len(self._written(versions[0])) if versions else self._new_buckets

    def _newest_folders(
        self, versions: Sequence[int], buckets: Iterable[int]
    ) -> list[str]:
        remaining_buckets, folders = set(buckets), []
        for version in reversed(versions):
            if remaining_buckets:
                folders_by_bucket = self._written(version)
                folders += [
                    folders_by_bucket[bucket_id]
                    for bucket_id in remaining_buckets & folders_by_bucket.keys()
                ]
                remaining_buckets -= folders_by_bucket.keys()
        return folders

    def _stored(self, versions: Sequence[int], buckets: Iterable[int]) -> DataFrame:
        return _read_folders(
            self.spark, self.schema, self._newest_folders(versions, buckets)
        )


def _list_partition_folders(
    spark: SparkSession, parent: str, partition_column: str
) -> dict[int, str]:
    return {
        int(folder.rpartition("=")[2]): folder
        for folder in glob_paths(spark, parent, f"{partition_column}=*")
    }
