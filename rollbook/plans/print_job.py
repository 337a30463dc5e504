"""The print job: convert files or decoded pages into records, a fully quoted CSV and a summary.

Each job writes to subfolders of its output folder and leaves any other contents untouched.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import any_of
from rollbook.operators.lines import count_kept_lines
from rollbook.operators.ordered import add_global_row_number
from rollbook.operators.pages import compute_text_digests, text_parts
from rollbook.operators.profiling import sum_counts_with_zero_fill
from rollbook.operators.records import reorder_columns
from rollbook.plans.document_audits import observe_totals
from rollbook.plans.extraction import extract_records, get_incomplete_records
from rollbook.presets import PRINT_FIELDS, PRINT_HEADER, PRINTED_DIRECTORY_RULES
from rollbook.rules import RepairRules, TextRules
from rollbook.sinks.csv_files import write_ordered_csv_file, write_quoted_csv
from rollbook.sinks.tables import replace_table
from rollbook.sources.csv_files import read_first_records
from rollbook.sources.decoding import (
    PageDecoder,
    get_decode_errors,
    decode_files,
    pdf_pages,
)
from rollbook.sources.files import select_file_contents, scan_files
from rollbook.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PrintJobResult:
    """The materialized outputs of a print job run. Reading them does not rerun decoding or extraction."""

    records: DataFrame
    summary: DataFrame
    totals: dict[str, int]
    """Metrics observed during the run: `records_kept` and, for files, `good_pages`, `failed_pages` and `unreadable_files`."""
    errors: DataFrame | None = None
    report: DataFrame | None = None
    """The output of `build_file_report`. Only set for runs on files."""


def convert_folder(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    decoder: PageDecoder = pdf_pages,
    *,
    pattern: str = "*",
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    repairs: RepairRules | None = None,
    strict: bool = False,
) -> PrintJobResult:
    """Run `convert_files` on a single file, or on the files in a folder tree that match `pattern`.

    Raises:
        FileNotFoundError: `input_path` does not exist. Raised before any processing starts.
    """
    files = scan_files(spark, input_path, pattern, include_empty=True)
    return convert_files(
        files, output_folder, decoder, rules=rules, repairs=repairs, strict=strict
    )


def convert_files(
    files: DataFrame,
    output_folder: str,
    decoder: PageDecoder = pdf_pages,
    *,
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    repairs: RepairRules | None = None,
    strict: bool = False,
) -> PrintJobResult:
    """Decode `(path, content)` rows, one per document, and run `convert_pages` on the result.

    Failed pages and unreadable files are written to the `errors` table. With `strict`, an unreadable
    file fails the job before anything is written.
    """
    statuses = {
        "good_pages": "ok",
        "failed_pages": "page_error",
        "unreadable_files": "file_error",
    }
    observation = Observation()
    metrics = [
        F.count_if(F.col("status") == status).alias(name)
        for name, status in statuses.items()
    ]
    pages = materialize(
        decode_files(select_file_contents(files, "path"), decoder, strict).observe(
            observation, *metrics
        )
    )
    result, errors = run_concurrently(
        files.sparkSession,
        lambda: convert_pages(
            pages, output_folder, rules=rules, repairs=repairs, key="path"
        ),
        lambda: replace_table(
            get_decode_errors(pages).hint("rebalance"), f"{output_folder}/errors"
        ),
    )
    return PrintJobResult(
        result.records,
        result.summary,
        observation.get | result.totals,
        errors,
        build_file_report(pages, result.records, rules),
    )


def build_file_report(
    pages: DataFrame, records: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Return one row per file with its `status` and counts of good pages, failed pages, kept lines and kept records."""
    line_counts = pages.select(
        "path", "status", count_kept_lines(F.col("text"), rules).alias("lines")
    )
    status_expr = "IF(any(status = 'file_error'), 'unreadable', IF(any(status = 'page_error'), 'partial', 'ok'))"
    return (
        line_counts.unionByName(
            records.select("path", "record_no"), allowMissingColumns=True
        )
        .groupBy("path")
        .agg(
            F.expr(status_expr).alias("status"),
            F.expr("count_if(status = 'ok') AS good_pages"),
            F.expr("count_if(status = 'page_error') AS failed_pages"),
            F.zeroifnull(F.sum("lines")).alias("kept_lines"),
            F.count("record_no").alias("records_kept"),
        )
    )


def save_report(result: PrintJobResult, output_folder: str) -> DataFrame:
    """Write the file report of a run on files to `report`, log its totals, and return the stored table."""
    report, totals = observe_totals(result.report)
    report = replace_table(report, f"{output_folder}/report")
    logger.info("Totals of the run: %s", totals.get)
    return report


def convert_pages(
    pages: DataFrame,
    output_folder: str,
    *,
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    repairs: RepairRules | None = None,
    key: str = "doc_id",
) -> PrintJobResult:
    """Extract records from decoded pages, then write their fields to `csv` and their summary to `summary`.

    If there are no records, neither is written and the output of any previous run is preserved.
    """
    records = materialize(extract_records(pages, rules, key, repairs))
    records_written, summary = run_concurrently(
        pages.sparkSession,
        lambda: write_print_csv(records.select(*rules.fields), f"{output_folder}/csv"),
        lambda: summarize_records(records, rules),
    )
    summary = (
        replace_table(summary, f"{output_folder}/summary")
        if records_written
        else summary
    )
    return PrintJobResult(records, summary, {"records_kept": records_written})


def with_print_header(df: DataFrame) -> DataFrame:
    """Order and rename the record fields to match `PRINT_HEADER`, placing any extra columns last."""
    return reorder_columns(df, PRINT_FIELDS).withColumnsRenamed(
        dict(zip(PRINT_FIELDS, PRINT_HEADER))
    )


def write_print_csv(df: DataFrame, folder: str) -> int:
    """Write records as fully quoted CSV with the print header and return the row count. Writes nothing if `df` is empty."""
    return write_quoted_csv(with_print_header(df), folder)


def summarize_records(
    records: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Return `(section, item, place, schools)` rows with the record count and the totals and rankings in `rules`.

    The records are scanned once. Totals and rankings on fields that are not in `rules.fields` are skipped.
    """
    zero_fill_keys = [("totals", item) for item in _get_total_conditions(rules)]
    counts = sum_counts_with_zero_fill(
        _get_summary_contributions(records, rules), ["section", "item"], zero_fill_keys
    )
    ranked = add_global_row_number(
        counts, ["section", *_get_section_sort_order(rules)], "row", materialize
    )
    section_offsets = F.broadcast(
        ranked.groupBy("section").agg(F.min("row").alias("first"))
    )
    ranked = ranked.join(section_offsets, "section").selectExpr(
        "section", "item", "int(row - first + 1) AS place", "schools"
    )
    return ranked.filter(_is_within_rank_limit(rules))


def summarize_records_by_file(
    records: DataFrame, key: str, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Return the `summarize_records` summary for each file that has records, identified by the `key` column."""
    counts = (
        _get_summary_contributions(records, rules, key)
        .groupBy(key, "section", "item")
        .agg(F.sum("schools").alias("schools"))
    )
    rank = F.row_number().over(
        Window.partitionBy(key, "section").orderBy(*_get_section_sort_order(rules))
    )
    return counts.select(key, "section", "item", rank.alias("place"), "schools").filter(
        _is_within_rank_limit(rules)
    )


def _get_total_conditions(rules: TextRules) -> dict[str, str]:
    """Map each total to the SQL predicate that a record must satisfy to be counted."""
    return {
        "schools": "true",
        **{
            item: f"{field} != ''"
            for item, field in rules.totals
            if field in rules.fields
        },
    }


def _get_summary_contributions(
    records: DataFrame, rules: TextRules, *keys: str
) -> DataFrame:
    """Unpivot each record into its contribution to the `schools` count of each `section` and `item`."""
    stack_rows = [
        f"'totals', '{item}', IF({condition}, 1, 0)"
        for item, condition in _get_total_conditions(rules).items()
    ]
    stack_rows += [
        f"'{field}', {field}, 1" for field, _ in rules.rankings if field in rules.fields
    ]
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (section, item, schools)"
    )
    return records.selectExpr(*keys, stack_expr).filter("item IS NOT NULL")


def _get_section_sort_order(rules: TextRules) -> list[Column]:
    totals_order = F.when(
        F.col("section") == "totals",
        F.array_position(F.lit(list(_get_total_conditions(rules))), F.col("item")),
    )
    return [totals_order, F.desc("schools"), F.col("item")]


def _is_within_rank_limit(rules: TextRules) -> Column:
    return ~any_of(
        (F.col("section") == field) & (F.col("place") > limit)
        for field, limit in rules.rankings
        if limit
    )


def save_and_preview(pages: DataFrame, csv_file: str, num_rows: int = 20) -> DataFrame:
    """Write all records to a single CSV file in source order, then read back and return the first `num_rows` rows."""
    records = materialize(extract_records(pages))
    if write_ordered_csv_file(
        with_print_header(records), csv_file, order=["doc_id", "record_no"]
    ):
        preview = read_first_records(pages.sparkSession, csv_file, num_rows)
        return preview.select("row_no", *PRINT_HEADER).toDF("row_no", *PRINT_FIELDS)
    return records.select(F.lit(1).alias("row_no"), *PRINT_FIELDS)


def quarantine_incomplete(
    pages: DataFrame, folder: str, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Write and return the records that fail the completeness check, with the rejection reason."""
    return replace_table(get_incomplete_records(pages, rules), folder)


def save_document_texts(pages: DataFrame, folder: str) -> DataFrame:
    """Write each document's full text as ordered parts, and return its good page count, length and SHA-256 digest."""
    parts = replace_table(text_parts(pages), folder)
    doc_stats = (
        pages.select("doc_id")
        .unionByName(
            parts.select("doc_id", "good_pages", "text_length"),
            allowMissingColumns=True,
        )
        .unionByName(compute_text_digests(parts), allowMissingColumns=True)
    )
    return doc_stats.groupBy("doc_id").agg(
        F.zeroifnull(F.sum("good_pages")).alias("good_pages"),
        F.zeroifnull(F.sum("text_length")).alias("text_length"),
        F.ifnull(F.max("text_sha256"), F.sha2(F.lit(""), 256)).alias("text_sha256"),
    )
