"""Streaming jobs over decoded pages, which may arrive late, out of order or more than once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.times import to_utc_date
from rollbook.operators.lines import (
    LINE_POSITION_EXPR,
    PAGE_AND_LINE_EXPRS,
    count_kept_lines,
    map_lines_to_fields,
)
from rollbook.operators.ordered import BLOCK_COLUMN, SPLIT_COLUMN
from rollbook.operators.pages import is_valid_page, page_block_id
from rollbook.operators.records import (
    fill_defaults,
    aggregate_within_parts,
    is_complete,
    assign_record_numbers,
)
from rollbook.plans.extraction import get_classified_lines
from rollbook.presets import PRINTED_DIRECTORY_RULES
from rollbook.rules import TextRules
from rollbook.sinks.tables import KeyedTable, build_string_columns_ddl
from rollbook.streaming.runner import StreamJob
from rollbook.workspace import materialize, run_concurrently

_POSITION_COLUMNS = ("doc_id", "page_no", "line_no")
_POSITION_SCHEMA = "doc_id BIGINT, page_no INT, line_no INT"


class AssembledRecords(StreamJob):
    """Incrementally assembles records from pages, keyed by the position of each record's name line.

    Each page is aggregated independently. A record between two name lines on the same page is final.
    Other pages can only affect a page's boundary fragments: the lines before its first name, and its
    last record. These are stored in `open_ends`, and a batch recomputes only the records that its own
    fragments start, extend or truncate. Pages can therefore be arbitrarily late, and no text is reparsed.

    Rows are bucketed by page block, which spreads a long document over many buckets. A small index
    table tracks which blocks contain a name line, so a batch reads only the blocks around its pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TextRules = PRINTED_DIRECTORY_RULES,
    ):
        super().__init__(folder)
        self.rules = rules
        record_schema = f"{_POSITION_SCHEMA}, {build_string_columns_ddl(rules.fields)}"
        fragment_schema = f"{_POSITION_SCHEMA}, {BLOCK_COLUMN} INT, is_start BOOLEAN, {build_string_columns_ddl(rules.line_fields)}"
        block_schema = f"doc_id BIGINT, {BLOCK_COLUMN} INT, is_start BOOLEAN"
        self.records = KeyedTable(
            spark,
            f"{folder}/records",
            record_schema,
            _POSITION_COLUMNS,
            ["doc_id", page_block_id()],
        )
        self.open_ends = KeyedTable(
            spark,
            f"{folder}/open_ends",
            fragment_schema,
            [*_POSITION_COLUMNS, BLOCK_COLUMN],
            ["doc_id", BLOCK_COLUMN],
        )
        self.blocks = KeyedTable(
            spark,
            f"{folder}/blocks",
            block_schema,
            ["doc_id", BLOCK_COLUMN, "is_start"],
            ["doc_id"],
        )

    def store_batch(self, pages_df: DataFrame, batch_id: int) -> None:
        """Insert, update and delete the records affected by a batch of pages."""
        rules = self.rules
        boundary_cols = self.open_ends.columns
        aggregated_df = aggregate_within_parts(
            map_lines_to_fields(get_classified_lines(pages_df, rules), rules),
            rules,
            ["doc_id", "page_no"],
        )
        is_boundary_expr = "record_no IN (0, max(record_no) OVER (PARTITION BY doc_id, page_no)) AS _is_open"
        fragments_df = aggregated_df.selectExpr(
            "doc_id",
            *PAGE_AND_LINE_EXPRS,
            "record_no > 0 AS is_start",
            *rules.line_fields,
            is_boundary_expr,
        )

        fragments_df = materialize(
            fragments_df.withColumn(BLOCK_COLUMN, page_block_id())
        )
        new_boundaries_df = fragments_df.filter("_is_open").select(*boundary_cols)
        final_df = fragments_df.filter("NOT _is_open")
        recomputed_df = self._touched_records(new_boundaries_df)
        records_df = fill_defaults(
            recomputed_df.union(final_df.select(*recomputed_df.columns)), rules
        )
        # If only some of these merges commit before a failure, the replayed batch still produces the same records.
        run_concurrently(
            pages_df.sparkSession,
            lambda: self.records.merge(
                records_df, keep=is_complete(rules), version=batch_id
            ),
            lambda: self.open_ends.merge(new_boundaries_df, version=batch_id),
            lambda: self.blocks.merge(
                new_boundaries_df.select(*self.blocks.columns).distinct(),
                version=batch_id,
            ),
        )

    def ends_around(self, new_blocks_df: DataFrame) -> DataFrame:
        """Read the boundary fragments of these blocks and their neighbors, up to the nearest block with a name line on each side."""
        stored_df = self.blocks.read(matching=new_blocks_df.select("doc_id"))
        blocks_df = new_blocks_df.selectExpr(
            "doc_id", BLOCK_COLUMN, "true AS is_new"
        ).unionByName(stored_df, allowMissingColumns=True)
        blocks_df = blocks_df.groupBy("doc_id", BLOCK_COLUMN).agg(
            F.expr("any(is_new) AS is_new"), F.expr("any(is_start) AS named")
        )
        preceding_window = Window.partitionBy("doc_id").rowsBetween(
            Window.unboundedPreceding, -1
        )
        range_marker = F.expr("CASE WHEN is_new THEN true WHEN named THEN false END")

        def is_in_range(sort_order: Column) -> Column:
            return F.last(range_marker, ignorenulls=True).over(
                preceding_window.orderBy(sort_order)
            )

        is_near = (
            F.col("is_new")
            | is_in_range(F.asc(BLOCK_COLUMN))
            | is_in_range(F.desc(BLOCK_COLUMN))
        )
        nearby_blocks_df = (
            blocks_df.withColumn("is_near", is_near)
            .filter("is_near")
            .select("doc_id", BLOCK_COLUMN)
        )
        return self.open_ends.read(matching=materialize(nearby_blocks_df))

    def _touched_records(self, new_boundaries_df: DataFrame) -> DataFrame:
        """Recompute the records that contain a new fragment or end at a new name line, including their stored fragments."""
        stored_df = self.ends_around(new_boundaries_df).join(
            new_boundaries_df, list(_POSITION_COLUMNS), "anti"
        )
        boundaries_df = materialize(
            new_boundaries_df.selectExpr("*", "true AS is_new").unionByName(
                stored_df, allowMissingColumns=True
            )
        )
        # A new name line also flags the previous record for recomputation, using a marker row with a null position.
        position_expr = f"IF(told = record_no, {LINE_POSITION_EXPR}, NULL)"
        fields = self.rules.line_fields
        last_values = [
            F.expr(f"max_by({name}, nvl2({name}, {position_expr}, NULL)) AS {name}")
            for name in fields
        ]
        return (
            assign_record_numbers(boundaries_df.withColumn(SPLIT_COLUMN, F.lit(True)))
            .selectExpr(
                "*",
                "explode(sequence(record_no - IF(is_new AND is_start, 1, 0), record_no)) AS told",
            )
            .groupBy("doc_id", "told")
            .agg(
                F.expr(f"min({position_expr}) AS place"),
                F.bool_or("is_new").alias("is_touched"),
                *last_values,
            )
            .filter("is_touched AND told > 0")
            .selectExpr("doc_id", *PAGE_AND_LINE_EXPRS, *fields)
        )

    def read(self) -> DataFrame:
        """Return the complete records assembled from the pages received so far."""
        return self.records.read()


class DecodeHealth(StreamJob):
    """Counts received pages, failed pages and usable lines per decode date.

    Redelivered pages are deduplicated however late they arrive, so the streaming state holds every page
    key and has no watermark. State is kept on disk in RocksDB unless the session configures another store.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TextRules = PRINTED_DIRECTORY_RULES,
    ):
        super().__init__(folder)
        self.rules = rules
        schema = "decode_date DATE, received_pages BIGINT, failed_pages BIGINT, failure_rate DOUBLE, kept_lines BIGINT"
        self.days = KeyedTable(
            spark, f"{folder}/days", schema, ["decode_date"], buckets=1
        )

    def prepare(self, pages_df: DataFrame) -> DataFrame:
        """Compute per-page metrics, deduplicate redelivered pages and aggregate running totals per day."""
        kept_lines = count_kept_lines(
            F.when(is_valid_page(), F.col("text")), self.rules
        )
        return (
            pages_df.withColumns(
                {"decode_date": to_utc_date("decoded_at"), "kept_lines": kept_lines}
            )
            .select("doc_id", "page_no", "decode_date", "kept_lines")
            .dropDuplicates(["doc_id", "page_no"])
            .groupBy("decode_date")
            .agg(
                F.count("*").alias("received_pages"),
                F.count_if(F.isnull("kept_lines")).alias("failed_pages"),
                F.zeroifnull(F.sum("kept_lines")).alias("kept_lines"),
            )
            .withColumn("failure_rate", F.expr("failed_pages / received_pages"))
        )

    def store_batch(self, daily_totals_df: DataFrame, batch_id: int) -> None:
        """Upsert the daily totals updated by a batch."""
        # Merge replayed batches instead of skipping them: the streaming state only commits when the batch is computed.
        self.days.merge(daily_totals_df)

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self.days.read()
