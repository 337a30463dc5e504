"""Data quality audits for the documents in `printout_pages` and the extraction rules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import document_audits, rule_tuning
from rollbook.presets import LENIENT_DIRECTORY_RULES, PRINTED_DIRECTORY_RULES
from rollbook.queries.shared_sql import (
    EXTRACTION_CTE,
    build_extraction_cte,
    build_line_type_sql,
)
from rollbook.sources.tables import read_table, read_tables
from rollbook.workspace import materialize

logger = logging.getLogger(__name__)


def document_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pages, lines and records at every extraction stage, and log the run totals."""
    counts = document_audits.stage_counts(read_table(spark, data_dir, "printout_pages"))
    counts, totals = document_audits.observe_totals(counts)
    counts = materialize(counts)
    logger.info("Extraction totals: %s", totals.get)
    return counts


STAGE_COUNTS_SQL = f"""{EXTRACTION_CTE}
SELECT doc_id,
    (SELECT count(*) FROM good WHERE doc_id = d.doc_id) AS good_pages,
    pages - (SELECT count(*) FROM good WHERE doc_id = d.doc_id) AS failed_pages,
    (SELECT count(*) FROM pieces WHERE doc_id = d.doc_id) AS raw_lines,
    (SELECT count(*) FROM cleaned WHERE doc_id = d.doc_id) AS kept_lines,
    (SELECT count(*) FROM classified WHERE doc_id = d.doc_id AND is_start) AS records_opened,
    (SELECT count(*) FROM records WHERE doc_id = d.doc_id) AS records_kept
FROM (SELECT doc_id, count(DISTINCT page_no) AS pages FROM printout_pages GROUP BY doc_id) d"""


def page_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the received pages with the printout catalog to find documents that need to be decoded again."""
    pages, catalog = read_tables(spark, data_dir, "printout_pages", "printouts")
    return document_audits.audit_page_delivery(pages, catalog)


PAGE_DELIVERY_SQL = """WITH
received AS (
    SELECT doc_id, count(*) AS deliveries, list(DISTINCT page_no) AS numbers, max(page_no) AS highest,
        count(DISTINCT page_no) FILTER (error IS NOT NULL OR text IS NULL) AS failed
    FROM printout_pages GROUP BY doc_id),
documents AS (
    SELECT *, p.doc_id IS NOT NULL AS catalogued,
        [n FOR n IN range(1, coalesce(page_count, highest, 0) + 1)
         IF NOT list_contains(coalesce(numbers, []), n)] AS gaps
    FROM printouts p FULL JOIN received USING (doc_id))
SELECT doc_id, page_count AS expected_pages, coalesce(len(numbers), 0) AS received_pages,
    coalesce(deliveries - len(numbers), 0) AS repeated_rows, coalesce(failed, 0) AS failed_pages,
    len(gaps) AS missing_pages, gaps[1]::INT AS first_missing_page,
    CASE WHEN NOT catalogued THEN 'uncatalogued' WHEN numbers IS NULL THEN 'undelivered'
         WHEN len(gaps) > 0 OR failed > 0 THEN 'incomplete' WHEN highest > page_count THEN 'surplus'
         ELSE 'complete' END AS status
FROM documents"""


def banner_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the result count in each printout's banner with the number of extracted records."""
    return document_audits.compare_banner_counts(
        read_table(spark, data_dir, "printout_pages")
    )


BANNER_COUNT_SQL = f"""{EXTRACTION_CTE},
banners AS (
    SELECT doc_id, first(regexp_extract(line, '[0-9]+') ORDER BY page_no, line_no)::BIGINT AS announced
    FROM lines WHERE regexp_matches(line, '^(Showing )?[0-9]{{1,9}} Results$') GROUP BY doc_id)
SELECT doc_id, announced, count(record_no) AS extracted, announced - count(record_no) AS shortfall
FROM (SELECT DISTINCT doc_id FROM printout_pages) LEFT JOIN banners USING (doc_id) LEFT JOIN records USING (doc_id)
GROUP BY doc_id, announced"""


def overwritten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record fields that a later line overwrote with a different value."""
    return document_audits.find_conflicting_fields(
        read_table(spark, data_dir, "printout_pages")
    )


OVERWRITTEN_FIELDS_SQL = f"""{EXTRACTION_CTE},
counting AS (
    SELECT * FROM routed SEMI JOIN records USING (doc_id, record_no) WHERE field IS NOT NULL
    QUALIFY bool_or(value != '') OVER (PARTITION BY doc_id, record_no, field ORDER BY page_no, line_no))
SELECT doc_id, record_no, field, count(*) AS assignments, count(DISTINCT value) AS distinct_values,
    first(value ORDER BY page_no, line_no) AS earliest_value, last(value ORDER BY page_no, line_no) AS kept_value
FROM counting GROUP BY doc_id, record_no, field HAVING distinct_values > 1"""


def record_page_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that span multiple pages, with the number of missing or failed pages in each span."""
    return document_audits.find_multi_page_records(
        read_table(spark, data_dir, "printout_pages")
    )


RECORD_PAGE_SPANS_SQL = f"""{EXTRACTION_CTE},
spans AS (
    SELECT doc_id, record_no, school_name, min(page_no) AS first_page, max(page_no) AS last_page, list(page_no) AS pages
    FROM records JOIN routed USING (doc_id, record_no) WHERE field IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (pages), len([p FOR p IN pages IF p > first_page]) AS lines_after_break,
    last_page - first_page - 1 - (
        SELECT count(*) FROM good WHERE doc_id = s.doc_id AND page_no > first_page AND page_no < last_page
    ) AS skipped_pages
FROM spans s WHERE last_page > first_page"""


def dropped_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each noise rule, and how many of them match a field pattern."""
    return rule_tuning.count_noise_by_reason(
        read_table(spark, data_dir, "printout_pages")
    )


DROPPED_LINES_SQL = f"""{EXTRACTION_CTE}
SELECT reason, count(*) AS dropped_lines, count(DISTINCT doc_id) AS documents,
    count(*) FILTER ({build_line_type_sql()} != 'unknown') AS typed_lines
FROM lines WHERE reason IS NOT NULL GROUP BY reason"""


def noise_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely noise lines: those that start a record with no address in three or more documents."""
    return rule_tuning.find_noise_candidates(
        read_table(spark, data_dir, "printout_pages")
    )


NOISE_CANDIDATES_SQL = f"""{EXTRACTION_CTE}
SELECT school_name AS line, count(*) AS opened, count(*) FILTER (address = '') AS rejected,
    count(DISTINCT doc_id) FILTER (address = '') AS documents, rejected / opened AS rejected_share
FROM assembled WHERE record_no > 0 GROUP BY school_name HAVING documents >= 3"""


def unknown_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unrecognized lines by character pattern to find formats that the rules do not cover."""
    return rule_tuning.group_unrecognised_lines_by_shape(
        read_table(spark, data_dir, "printout_pages")
    )


UNKNOWN_SHAPES_SQL = rf"""{EXTRACTION_CTE}
SELECT regexp_replace(regexp_replace(line, '\pL+', 'a', 'g'), '\p{{Nd}}+', '9', 'g') AS shape, count(*) AS line_count,
    count(*) FILTER (is_start) AS record_starts, count(DISTINCT doc_id) AS documents, min(line) AS example
FROM classified WHERE line_type = 'unknown' GROUP BY shape"""


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the lenient rules would add, remove or change."""
    pages = read_table(spark, data_dir, "printout_pages")
    return rule_tuning.compare_rule_sets(
        pages, PRINTED_DIRECTORY_RULES, LENIENT_DIRECTORY_RULES
    )


RULE_CHANGES_SQL = f"""WITH
a AS ({EXTRACTION_CTE} SELECT * FROM assembled SEMI JOIN records USING (doc_id, record_no)),
b AS ({build_extraction_cte(lenient=True)} SELECT * FROM assembled SEMI JOIN records USING (doc_id, record_no))
SELECT doc_id, first_page AS page_no, first_line AS line_no,
    CASE WHEN a.address IS NULL THEN 'added' WHEN b.address IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    coalesce(a.school_name, b.school_name) AS school_name,
    concat_ws(',', IF(a.address != b.address, 'address', NULL),
                   IF(a.phone_number != b.phone_number, 'phone_number', NULL),
                   IF(a.grade_levels != b.grade_levels, 'grade_levels', NULL),
                   IF(a.sqrp_rating != b.sqrp_rating, 'sqrp_rating', NULL),
                   IF(a.school_profile_url != b.school_profile_url, 'school_profile_url', NULL)) AS changed_fields
FROM a FULL JOIN b USING (doc_id, first_page, first_line)
WHERE change_type != 'changed' OR changed_fields != ''"""


def approx_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which lines make up at least 0.2% of the corpus, and flag those dropped as noise."""
    return rule_tuning.find_frequent_lines(
        read_table(spark, data_dir, "printout_pages")
    )


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six approximate quantiles of line length for each line type."""
    return rule_tuning.compute_line_length_quantiles(
        read_table(spark, data_dir, "printout_pages")
    )


LINE_LENGTH_QUANTILES_SQL = f"""{EXTRACTION_CTE}
SELECT line_type, pct, len(lengths) AS line_count, lengths[(len(lengths) * pct + 99) // 100]::INT AS length_estimate
FROM (SELECT line_type, list_sort(list(length(line))) AS lengths, unnest([5, 25, 50, 75, 95, 99]) AS pct
      FROM classified GROUP BY line_type)"""
