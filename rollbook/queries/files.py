"""Queries on binary files stored in tables with the schema `(path, modified_at, content)`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.csv_imports import audit_csv_files
from rollbook.plans.extraction import extract_records
from rollbook.presets import DIRECTORY_REPAIR_RULES, LENIENT_DIRECTORY_RULES
from rollbook.sources.decoding import (
    PageDecoder,
    get_decode_errors,
    decode_files,
    form_feed_pages,
    pdf_pages,
    pdf_pages_by_layout,
)
from rollbook.sources.tables import read_table
from rollbook.workspace import materialize


def _decode_table(
    spark: SparkSession, data_dir: str, table: str, decoder: PageDecoder
) -> DataFrame:
    return decode_files(
        read_table(spark, data_dir, table).select("path", "content"), decoder
    )


def extract_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the PDFs into one row per page, with an error row for each failed page or unreadable file."""
    return _decode_table(spark, data_dir, "pdf_files", pdf_pages)


def decode_printout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the text printouts into one row per page, with an error row for each failed page or unreadable file."""
    return _decode_table(spark, data_dir, "printout_files", form_feed_pages)


def isolate_decode_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed pages and unreadable files from both PDF and text printouts."""
    return get_decode_errors(
        extract_pdf_pages(spark, data_dir).union(decode_printout_files(spark, data_dir))
    )


def extract_free_layout_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract school records from PDFs by text position, regardless of fonts and column layout."""
    return extract_records(
        materialize(_decode_table(spark, data_dir, "pdf_files", pdf_pages_by_layout)),
        key="path",
    )


def extract_browser_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract school records from browser-printed PDFs, accepting any print date and merging wrapped lines."""
    decoder = partial(pdf_pages_by_layout, rules=LENIENT_DIRECTORY_RULES)
    pages = materialize(_decode_table(spark, data_dir, "browser_pdfs", decoder))
    return extract_records(
        pages, LENIENT_DIRECTORY_RULES, key="path", repairs=DIRECTORY_REPAIR_RULES
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each submitted CSV file for missing or extra columns, ragged rows and missing data rows."""
    return audit_csv_files(read_table(spark, data_dir, "csv_exports"))
