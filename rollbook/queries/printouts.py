"""Extraction queries on the decoded pages in `printout_pages`."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.pages import compute_part_digests
from rollbook.plans import extraction, print_job
from rollbook.presets import DIRECTORY_REPAIR_RULES, LENIENT_DIRECTORY_RULES
from rollbook.queries.shared_sql import (
    EXTRACTION_CTE,
    PRINT_COLUMNS_SQL,
    build_extraction_cte,
)
from rollbook.sources.tables import read_table
from rollbook.workspace import new_run_path

_LINE_KEY_COLUMNS = ("doc_id", "page_no", "line_no")


def extract_school_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every complete school record, write the CSV and the summary, and return the records."""
    pages = read_table(spark, data_dir, "printout_pages")
    return print_job.convert_pages(pages, new_run_path(spark, "school-records")).records


SCHOOL_RECORDS_SQL = EXTRACTION_CTE + "SELECT * FROM records"


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the extracted schools: totals, the ten most frequent grade ranges and counts per rating."""
    return print_job.summarize_records(
        extraction.extract_records(read_table(spark, data_dir, "printout_pages"))
    )


EXTRACTION_SUMMARY_SQL = f"""{EXTRACTION_CTE}
SELECT 'totals' AS section, 'schools' AS item, 1 AS place, count(*) AS schools FROM records
UNION ALL SELECT 'totals', 'with_phone', 2, count(*) FILTER (phone_number != '') FROM records
UNION ALL SELECT 'totals', 'with_rating', 3, count(*) FILTER (sqrp_rating != '') FROM records
UNION ALL (SELECT 'grade_levels', grade_levels, row_number() OVER (ORDER BY count(*) DESC, grade_levels)::INT AS place,
                  count(*) FROM records GROUP BY grade_levels QUALIFY place <= 10)
UNION ALL SELECT 'sqrp_rating', sqrp_rating, row_number() OVER (ORDER BY count(*) DESC, sqrp_rating)::INT,
                 count(*) FROM records GROUP BY sqrp_rating"""


def extract_reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records to a single CSV file in source order, read it back and return the first 20 rows."""
    pages = read_table(spark, data_dir, "printout_pages")
    return print_job.save_and_preview(
        pages, f"{new_run_path(spark, 'preview')}/schools.csv"
    )


RELOAD_PREVIEW_SQL = f"""{EXTRACTION_CTE}
SELECT row_number() OVER (ORDER BY doc_id, record_no)::INT AS row_no, {PRINT_COLUMNS_SQL}
FROM records QUALIFY row_no <= 20"""


def extract_with_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records with lenient rules: any state or print date, unspaced phone numbers and uppercase names."""
    return extraction.extract_records(
        read_table(spark, data_dir, "printout_pages"), LENIENT_DIRECTORY_RULES
    )


CUSTOM_RULE_RECORDS_SQL = build_extraction_cte(lenient=True) + "SELECT * FROM records"


def extract_repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records after stripping concatenated charter type suffixes and merging wrapped URLs and names."""
    return extraction.extract_records(
        read_table(spark, data_dir, "printout_pages"), repairs=DIRECTORY_REPAIR_RULES
    )


REPAIRED_RECORDS_SQL = build_extraction_cte(repaired=True) + "SELECT * FROM records"


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with no address, and fields that precede a document's first school name."""
    return print_job.quarantine_incomplete(
        read_table(spark, data_dir, "printout_pages"), new_run_path(spark, "rejected")
    )


REJECTED_RECORDS_SQL = f"""{EXTRACTION_CTE}
SELECT doc_id, record_no, IF(record_no = 0, 'no_name', 'no_address') AS reason, first_page AS page_no,
    first_line AS line_no, school_name, address, phone_number, grade_levels, sqrp_rating, school_profile_url
FROM assembled WHERE record_no = 0 OR address = ''"""


def concat_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's full text and return its decoded page count, length and SHA-256 digest."""
    return print_job.save_document_texts(
        read_table(spark, data_dir, "printout_pages"), new_run_path(spark, "texts")
    )


DOCUMENT_TEXT_SQL = f"""{EXTRACTION_CTE},
texts AS (
    SELECT doc_id, count(text) AS good_pages, coalesce(string_agg(text || chr(10), '' ORDER BY page_no), '') AS whole
    FROM (SELECT DISTINCT doc_id FROM printout_pages) LEFT JOIN good USING (doc_id) GROUP BY doc_id)
SELECT doc_id, good_pages, length(whole) AS text_length, sha256(whole) AS text_sha256 FROM texts"""


def document_part_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's full text in 4,096-byte chunks so that a saved copy can be verified chunk by chunk."""
    return compute_part_digests(
        read_table(spark, data_dir, "printout_pages"), part_bytes=4096
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed lines, excluding blanks, headers, footers, page numbers, print dates and banners."""
    return extraction.get_cleaned_lines(
        read_table(spark, data_dir, "printout_pages")
    ).select(*_LINE_KEY_COLUMNS, "line")


CLEAN_LINES_SQL = EXTRACTION_CTE + "SELECT * FROM cleaned"


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cleaned line by type, and flag the lines that start a record."""
    lines = extraction.get_classified_lines(
        read_table(spark, data_dir, "printout_pages")
    )
    return lines.select(*_LINE_KEY_COLUMNS, "line", "line_type", "is_start")


CLASSIFIED_LINES_SQL = EXTRACTION_CTE + "SELECT * FROM classified"


def segment_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to its record and field so that any value can be traced to its source line."""
    lines = extraction.get_record_lines(read_table(spark, data_dir, "printout_pages"))
    return lines.select(*_LINE_KEY_COLUMNS, "record_no", "field", "value")


RECORD_LINES_SQL = EXTRACTION_CTE + "SELECT * FROM routed WHERE record_no > 0"
