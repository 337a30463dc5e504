"""Queries that reconcile and merge printouts, web pages and the manually maintained school list."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import reconciliation
from rollbook.plans.extraction import extract_records
from rollbook.plans.web_job import scrape_records
from rollbook.presets import DIRECTORY_REPAIR_RULES, PRINT_FIELDS
from rollbook.queries.shared_sql import EXTRACTION_CTE, PRINT_COLUMNS_SQL
from rollbook.sinks.tables import replace_table
from rollbook.sources.tables import read_tables
from rollbook.workspace import new_run_path


def _load_print_and_list_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    pages, catalog, entries = read_tables(
        spark, data_dir, "printout_pages", "printouts", "school_list"
    )
    return extract_records(pages), catalog, entries


def _load_print_and_web_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    pages, catalog, snapshots = read_tables(
        spark, data_dir, "printout_pages", "printouts", "web_snapshots"
    )
    return (
        extract_records(pages),
        catalog,
        scrape_records(snapshots, "page_id", "fetched_at"),
    )


_ALIGNED_CTE = f"""{EXTRACTION_CTE},
extracted AS (
    SELECT doc_id, address, record_no, [{PRINT_COLUMNS_SQL}] AS found,
        row_number() OVER (PARTITION BY doc_id, address ORDER BY record_no)::INT AS occurrence
    FROM records JOIN printouts USING (doc_id) WHERE region_id IS NOT NULL),
listed AS (
    SELECT doc_id, coalesce(s.address, '') AS address, entry_id, [coalesce(v, '') FOR v IN [{PRINT_COLUMNS_SQL}]] AS wanted,
        row_number() OVER (PARTITION BY doc_id, coalesce(s.address, '') ORDER BY entry_id)::INT AS occurrence
    FROM school_list s JOIN printouts USING (region_id)),
aligned AS (SELECT * FROM extracted FULL JOIN listed USING (doc_id, address, occurrence))"""


def reconcile_with_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each printout's records with its region's school list to find missing, extra and mismatched schools."""
    return reconciliation.align_with_list(*_load_print_and_list_inputs(spark, data_dir))


RECONCILIATION_SQL = f"""{_ALIGNED_CTE}
SELECT doc_id, address, occurrence, record_no, entry_id,
    CASE WHEN wanted IS NULL THEN 'only_extracted' WHEN found IS NULL THEN 'only_listed'
         WHEN found = wanted THEN 'equal' ELSE 'differs' END AS status,
    list_sum([(found[i] != wanted[i])::INT FOR i IN range(1, 8)])::INT AS differing_fields
FROM aligned"""


def field_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure field accuracy against the school list, by mismatch type (concatenated, truncated, missing, etc.)."""
    return reconciliation.count_defects_by_field(
        *_load_print_and_list_inputs(spark, data_dir)
    )


FIELD_DEFECTS_SQL = f"""{_ALIGNED_CTE},
matched AS (SELECT * FROM aligned WHERE found IS NOT NULL AND wanted IS NOT NULL)
SELECT field,
    CASE WHEN a = b THEN 'equal' WHEN a = '' THEN 'lost' WHEN b = '' THEN 'unlisted'
         WHEN a = b || 'Charter' THEN 'glued' WHEN starts_with(b, a) THEN 'head_only'
         WHEN ends_with(b, a) THEN 'tail_only' ELSE 'other' END AS outcome,
    count(*) AS pairs, count(*) / (SELECT count(*) FROM matched) AS share
FROM (SELECT unnest({list(PRINT_FIELDS)}) AS field, unnest(found) AS a, unnest(wanted) AS b FROM matched)
GROUP BY field, outcome"""


def closest_listed_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each extracted name that is not in the school list to the closest listed name in its region."""
    return reconciliation.suggest_listed_names(
        *_load_print_and_list_inputs(spark, data_dir)
    )


def unified_school_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all printed and scraped records as one table, and return it."""
    return reconciliation.publish_all_records(
        *_load_print_and_web_inputs(spark, data_dir), new_run_path(spark, "all-records")
    )


def compare_print_and_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's latest printed and latest scraped record to cross-check the two extractors."""
    return reconciliation.compare_printed_and_scraped(
        *_load_print_and_web_inputs(spark, data_dir)
    )


def consolidated_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one golden record per school, merged field by field from printouts, crawls and the list."""
    pages, *other_tables = read_tables(
        spark, data_dir, "printout_pages", "printouts", "scrape_archive", "school_list"
    )
    directory = reconciliation.consolidate_school_records(
        extract_records(pages, repairs=DIRECTORY_REPAIR_RULES), *other_tables
    )
    return replace_table(directory, new_run_path(spark, "directory"))
