"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

FILES_SCHEMA = "path STRING, modified_at TIMESTAMP, content BINARY"
SNAPSHOTS_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING"

SCHEMAS = {
    "pdf_files": FILES_SCHEMA,
    "browser_pdfs": FILES_SCHEMA,
    "printout_files": FILES_SCHEMA,
    "csv_exports": FILES_SCHEMA,
    "printouts": "doc_id BIGINT, region_id BIGINT, printed_at TIMESTAMP, page_count INT",
    "printout_pages": "doc_id BIGINT, page_no INT, text STRING, error STRING, decoded_at TIMESTAMP",
    "web_snapshots": SNAPSHOTS_SCHEMA,
    "redesigned_snapshots": SNAPSHOTS_SCHEMA,
    "pages": "page_id BIGINT, url STRING, html STRING",
    "scrape_archive": (
        "run_id BIGINT, item_no INT, url STRING, scraped_at TIMESTAMP, name STRING, link STRING,"
        " address STRING, phone STRING, grades STRING, charter STRING, network STRING"
    ),
    "school_list": (
        "entry_id BIGINT, region_id BIGINT, school_name STRING, address STRING, phone_number STRING,"
        " charter_type STRING, grade_levels STRING, sqrp_rating STRING, school_profile_url STRING, notes STRING"
    ),
    "line_labels": "doc_id BIGINT, page_no INT, line_no INT, line_role STRING",
    "match_reviews": "pair_id BIGINT, run_id BIGINT, item_no INT, entry_id BIGINT, same_school BOOLEAN",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same data directory."""
    return [read_table(spark, data_dir, name) for name in names]
