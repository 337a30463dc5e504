"""Incremental ingestion of printout files, given as rows of `(path, modified_at, content)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import to_utc_month_start
from rollbook.operators.partitioning import filter_by_keys
from rollbook.plans.extraction import extract_records
from rollbook.presets import PRINT_FIELDS
from rollbook.sinks.tables import AppendTable, KeyedTable, build_string_columns_ddl
from rollbook.sources.decoding import (
    PageDecoder,
    get_decode_errors,
    decode_files,
    form_feed_pages,
)
from rollbook.sources.files import select_file_contents
from rollbook.streaming.editions import upsert_latest_editions
from rollbook.streaming.runner import StreamJob
from rollbook.workspace import cached

_FILE_KEY_SCHEMA = "path STRING, modified_at TIMESTAMP"
_ERRORS_SCHEMA = f"{_FILE_KEY_SCHEMA}, page_no INT, status STRING, error STRING"


def _decode(files_df: DataFrame, decoder: PageDecoder) -> DataFrame:
    return decode_files(select_file_contents(files_df, "path", "modified_at"), decoder)


def _extract_file_records(pages_df: DataFrame) -> DataFrame:
    """Extract records with their file's path and modification time, packed into the document key to avoid a join."""
    records_df = extract_records(
        pages_df.withColumn("file", F.struct("path", "modified_at")), key="file"
    )
    return records_df.select("file.*", "record_no", *PRINT_FIELDS)


class PrintoutLog(StreamJob):
    """Appends each file's `records` and decoding `errors` exactly once."""

    def __init__(
        self, spark: SparkSession, folder: str, decoder: PageDecoder = form_feed_pages
    ):
        super().__init__(folder)
        self.decoder = decoder
        schema = f"path STRING, record_no BIGINT, modified_at TIMESTAMP, {build_string_columns_ddl(PRINT_FIELDS)}"
        self.records = AppendTable(spark, f"{folder}/records", schema)
        self.errors = AppendTable(spark, f"{folder}/errors", _ERRORS_SCHEMA)

    def store_batch(self, files_df: DataFrame, batch_id: int) -> None:
        """Append the records and decoding errors from a batch of files."""
        with cached(_decode(files_df, self.decoder)) as pages_df:
            self.errors.append(get_decode_errors(pages_df).hint("rebalance"), batch_id)
            self.records.append(_extract_file_records(pages_df), batch_id)

    def read(self) -> DataFrame:
        """Return the records from all files processed so far."""
        return self.records.read()


class MonthlyRatings(StreamJob):
    """Counts records by month and rating. A late file counts toward the month of its modification time."""

    _KEYS = ("month_start", "sqrp_rating")

    def __init__(
        self, spark: SparkSession, folder: str, decoder: PageDecoder = form_feed_pages
    ):
        super().__init__(folder)
        self.decoder = decoder
        schema = (
            "month_start DATE, sqrp_rating STRING, schools BIGINT, with_phone BIGINT"
        )
        self.counts = KeyedTable(spark, f"{folder}/counts", schema, self._KEYS)

    def store_batch(self, files_df: DataFrame, batch_id: int) -> None:
        """Increment the stored counts with a batch of files."""
        agg_exprs = map(
            F.expr,
            [
                "sum(schools) AS schools",
                "sum(with_phone) AS with_phone",
                "any(is_new) AS grew",
            ],
        )
        with cached(_decode(files_df, self.decoder)) as pages_df:
            increments_df = _extract_file_records(pages_df).select(
                to_utc_month_start("modified_at").alias("month_start"),
                "sqrp_rating",
                F.lit(1).alias("schools"),
                F.expr("CAST(phone_number != '' AS INT) AS with_phone"),
                F.lit(True).alias("is_new"),
            )
            totals_df = (
                increments_df.unionByName(self.counts.read(), allowMissingColumns=True)
                .groupBy(*self._KEYS)
                .agg(*agg_exprs)
            )
            self.counts.merge(totals_df.filter("grew"), version=batch_id)

    def read(self) -> DataFrame:
        """Return the current counts by month and rating."""
        return self.counts.read()


class CurrentDirectories:
    """Maintains the records of each printout folder's latest file, ignoring files without records."""

    def __init__(
        self, spark: SparkSession, folder: str, decoder: PageDecoder = form_feed_pages
    ):
        self.decoder = decoder
        schema = f"folder STRING, record_no BIGINT, {_FILE_KEY_SCHEMA}, {build_string_columns_ddl(PRINT_FIELDS)}"
        self.records = KeyedTable(
            spark,
            f"{folder}/records",
            schema,
            ["folder", "record_no"],
            bucket_by=["folder"],
        )
        self.errors = KeyedTable(
            spark,
            f"{folder}/errors",
            _ERRORS_SCHEMA,
            ["path", "modified_at", "page_no"],
        )
        self.finished = KeyedTable(
            spark, f"{folder}/finished", _FILE_KEY_SCHEMA, ["path", "modified_at"]
        )

    def refresh(self, files_df: DataFrame) -> None:
        """Ingest the files that no previous run has finished processing.

        Files are marked as finished last and all earlier steps are idempotent,
        so an interrupted run can be recovered by rerunning it with the same files.
        """
        file_keys_df = files_df.select("path", "modified_at")
        pending_keys_df = file_keys_df.subtract(
            self.finished.read(matching=file_keys_df)
        )
        with cached(
            _decode(filter_by_keys(files_df, pending_keys_df), self.decoder)
        ) as pages_df:
            self.errors.merge(get_decode_errors(pages_df).hint("rebalance"))
            parent_folder = F.regexp_extract("path", "(?s)^(.*)/", 1)
            with cached(
                _extract_file_records(pages_df).withColumn("folder", parent_folder)
            ) as records_df:
                upsert_latest_editions(
                    self.records, records_df, "folder", ["modified_at", "path"]
                )
            self.finished.merge(pages_df.select("path", "modified_at").distinct())

    def read(self) -> DataFrame:
        """Return the current records of every folder."""
        return self.records.read()
