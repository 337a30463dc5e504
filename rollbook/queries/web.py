"""Extraction queries over web page snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.listings import count_items
from rollbook.plans import web_job
from rollbook.presets import NAVIGATION_MENU_RULES, WEB_DIRECTORY_RULES
from rollbook.sources.tables import read_table
from rollbook.workspace import new_run_path


def web_directory_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per item from each listing snapshot, write the records to CSV, and return them."""
    snapshots_df = read_table(spark, data_dir, "web_snapshots")
    return web_job.convert_web_pages(
        snapshots_df, new_run_path(spark, "web-records")
    ).records


def publish_listing_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's latest loaded snapshot as one ordered CSV file, and return a manifest of the files."""
    return web_job.publish_listings(
        read_table(spark, data_dir, "web_snapshots"), new_run_path(spark, "listings")
    )


def web_page_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot contains a loaded school list, along with its item count."""
    return count_items(
        read_table(spark, data_dir, "web_snapshots").select("page_id", "url", "html"),
        WEB_DIRECTORY_RULES,
    )


def web_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scraped field's weekly fill rate, to detect markup changes that break the extraction."""
    return web_job.compute_weekly_fill_rates(
        read_table(spark, data_dir, "web_snapshots")
    )


def extract_navigation_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation menu links from arbitrary web pages, reusing the list extractor."""
    return web_job.scrape_records(
        read_table(spark, data_dir, "pages"), "page_id", rules=NAVIGATION_MENU_RULES
    )
