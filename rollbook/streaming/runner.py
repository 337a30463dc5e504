"""Streaming sources and the base class for all streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.filesystem import literal_path, require_path
from rollbook.session import session_setting
from rollbook.sinks.tables import AppendTable, KeyedTable
from rollbook.sources.files import LISTING_SCHEMA, list_files, read_files
from rollbook.sources.tables import SCHEMAS

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, the file source ignores files more than a week older than the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}


@dataclass(frozen=True)
class WatchedFolder:
    """A directory tree that a `StreamJob` polls for new files."""

    spark: SparkSession
    folder: str
    pattern: str

    def ticks(self) -> DataFrame:
        """Return a stream with one row per micro-batch, used to trigger a directory listing."""
        return self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def batch(self, ledger_dir: str, batch_id: int) -> DataFrame:
        """List the files not seen by earlier batches, logging them in `ledger_dir` so that replays are deterministic."""
        arrivals_table = AppendTable(
            self.spark, f"{ledger_dir}/arrivals", LISTING_SCHEMA
        )
        seen_table = KeyedTable(
            self.spark, f"{ledger_dir}/seen", "path STRING", ["path"]
        )
        arrivals_table.append(
            list_files(self.spark, self.folder, self.pattern).join(
                seen_table.read(), "path", "anti"
            ),
            batch_id,
        )
        seen_table.merge(arrivals_table.read(batch_id), version=batch_id)
        return arrivals_table.read(batch_id)


def watch_files(spark: SparkSession, folder: str, pattern: str = "*") -> WatchedFolder:
    """Return a source of new files in a directory tree, of any name or size, as `(path, modified_at, content)`.

    Each path is read only once, so move files in only after they are fully written.
    """
    require_path(spark, folder)
    return WatchedFolder(spark, folder, pattern)


def watch_table(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream rows from new Parquet files in a directory, using the declared schema of `table_name`."""
    reader = spark.readStream.options(
        **_FILE_SOURCE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(SCHEMAS[table_name]).parquet(literal_path(folder))


class StreamJob(ABC):
    """Base class for jobs that update the tables in `folder` from a stream. The checkpoint is stored alongside them."""

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def follow(
        self, source: DataFrame | WatchedFolder, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one.

        With a `trigger_interval` such as `"1 minute"`, the query keeps running; otherwise it stops once it has caught up.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        if isinstance(source, WatchedFolder):
            stream_df = source.ticks()
            batch_handler = partial(self._store_arrivals, source)
        else:
            stream_df = self.prepare(source)
            batch_handler = self.store_batch
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        with session_setting(
            stream_df.sparkSession, _STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER
        ):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def _store_arrivals(
        self, source: WatchedFolder, _tick_df: DataFrame, batch_id: int
    ) -> None:
        new_files_df = source.batch(f"{self.folder}/ledger", batch_id)
        if not new_files_df.isEmpty():
            self.store_batch(read_files(new_files_df), batch_id)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any stateful streaming transformations. Returns the stream unchanged by default."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the tables. Must be idempotent, since Spark replays the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""
