"""The web job: convert saved listing pages into records and a minimally quoted CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.csv_text import format_record_quote_minimal
from rollbook.functions.text import is_non_empty
from rollbook.functions.times import to_utc_week_start
from rollbook.operators.listings import count_items, extract_list_items
from rollbook.presets import WEB_DIRECTORY_RULES, WEB_FIELDS
from rollbook.rules import ListRules
from rollbook.sinks.csv_files import write_minimal_csv
from rollbook.sinks.files import write_files
from rollbook.sinks.tables import replace_table
from rollbook.sources.files import READ_ERROR_COLUMN, scan_html_files
from rollbook.workspace import materialize, materialize_as_table

logger = logging.getLogger(__name__)


class PageNotReadyError(RuntimeError):
    """Raised when a page was saved before its list had loaded."""


@dataclass(frozen=True)
class WebJobResult:
    """The materialized outputs of a web job run. Reading them does not parse the pages again."""

    records: DataFrame
    not_ready: DataFrame
    records_saved: int


def scrape_records(
    pages: DataFrame, *passthrough_cols: str, rules: ListRules = WEB_DIRECTORY_RULES
) -> DataFrame:
    """Return one record per list item, including empty items, with the page's `passthrough_cols`."""
    return extract_list_items(pages.select(*passthrough_cols, "html"), rules)


def convert_html_folder(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    *,
    rules: ListRules = WEB_DIRECTORY_RULES,
    strict: bool = False,
) -> WebJobResult:
    """Run `convert_web_pages` on the HTML files in a folder tree."""
    return convert_web_pages(
        scan_html_files(spark, input_path), output_folder, rules=rules, strict=strict
    )


def ingest_html_folder(
    spark: SparkSession, input_path: str, table_folder: str
) -> DataFrame:
    """Load the HTML files in a folder tree into a page table for `convert_web_pages`, detecting each file's encoding.

    Returns the stored table, which has one row per file with the schema of `scan_html_files`.
    """
    observation = Observation()
    encoding_sources = ("bom", "meta", "content")
    metrics = [
        F.count_if(F.col("decided_by") == source).alias(source)
        for source in encoding_sources
    ]
    pages = scan_html_files(spark, input_path).observe(
        observation, *metrics, F.count(READ_ERROR_COLUMN).alias("unreadable")
    )
    page_table = replace_table(pages, table_folder)
    logger.info("Pages by what decided their encoding: %s", observation.get)
    return page_table


def convert_web_pages(
    pages: DataFrame,
    output_folder: str,
    *,
    rules: ListRules = WEB_DIRECTORY_RULES,
    strict: bool = False,
) -> WebJobResult:
    """Write the records scraped from `(page_id, html)` rows to `csv`, and pages with no records to `not_ready`.

    The CSV header is written even if there are no records. For pages read from files, `not_ready` includes `read_error`.

    Raises:
        PageNotReadyError: `strict` is set and a page has no list items. Raised before any output is written.
    """
    page_cols = ["page_id", *{READ_ERROR_COLUMN}.intersection(pages.columns)]
    items = materialize(
        extract_list_items(
            pages.select(*page_cols, "html"), rules, keep_empty_pages=True
        )
    )
    records = items.filter("item_no IS NOT NULL").drop(READ_ERROR_COLUMN)
    not_ready = items.filter("item_no IS NULL").select(*page_cols)
    if strict and (page := not_ready.head()):
        raise PageNotReadyError(
            "No list items on page "
            + ": ".join(str(value) for value in page if value is not None)
        )

    records_saved = write_minimal_csv(
        records.select(*rules.field_names), f"{output_folder}/csv"
    )
    result = WebJobResult(
        records,
        replace_table(not_ready.hint("rebalance"), f"{output_folder}/not_ready"),
        records_saved,
    )
    logger.info("Saved %d records to %s/csv", result.records_saved, output_folder)
    return result


def write_web_csv(df: DataFrame, folder: str) -> None:
    """Write the `WEB_FIELDS` columns of `df` as minimally quoted CSV."""
    write_minimal_csv(df.select(*WEB_FIELDS), folder)


def publish_listings(
    snapshots: DataFrame, output_folder: str, rules: ListRules = WEB_DIRECTORY_RULES
) -> DataFrame:
    """Write one ordered CSV file per `url` from its latest loaded snapshot, and return the file manifest.

    Each file is named after the hash of its URL, so a rerun overwrites it. The manifest is written to `manifest`.
    Listings with no loaded snapshot are recorded in `not_ready`, and their existing files are preserved.
    """
    readiness = count_items(
        snapshots.select("url", "fetched_at", "page_id", "html"), rules
    )
    latest_ready_page_id = F.max(
        F.when(F.col("ready"), F.struct("fetched_at", "page_id"))
    )["page_id"].alias("page_id")
    latest_pages = materialize_as_table(
        readiness.groupBy("url").agg(latest_ready_page_id)
    )
    replace_table(
        latest_pages.filter("page_id IS NULL").select("url"),
        f"{output_folder}/not_ready",
    )

    items = scrape_records(
        snapshots.join(latest_pages, ["url", "page_id"], "semi"),
        "url",
        "page_id",
        rules=rules,
    )
    line = F.struct(
        "item_no",
        format_record_quote_minimal(list(map(F.col, rules.field_names))).alias("text"),
    )
    listings = items.groupBy("url", "page_id").agg(
        F.sort_array(F.collect_set(line))["text"].alias("lines")
    )
    content = F.concat_ws(
        "\r\n",
        format_record_quote_minimal(list(map(F.lit, rules.field_names))),
        "lines",
        F.lit(""),
    )
    files = listings.select(
        "url",
        "page_id",
        F.concat(F.sha2("url", 256), F.lit(".csv")).alias("file_name"),
        F.size("lines").cast("long").alias("records"),
        content.alias("content"),
    )
    return replace_table(write_files(files, output_folder), f"{output_folder}/manifest")


def compute_weekly_fill_rates(
    snapshots: DataFrame, rules: ListRules = WEB_DIRECTORY_RULES
) -> DataFrame:
    """Return each field's weekly fill rate alongside its previous rate. A sudden drop indicates a markup change."""
    fields = list(rules.field_names)
    weekly_counts = (
        scrape_records(snapshots, "fetched_at", rules=rules)
        .groupBy(to_utc_week_start("fetched_at").alias("week_start"))
        .agg(
            F.count("*").alias("records"),
            *[F.count_if(is_non_empty(field)).alias(field) for field in fields],
        )
    )
    return (
        weekly_counts.unpivot(["week_start", "records"], fields, "field", "filled")
        .selectExpr(
            "week_start", "field", "records", "filled", "filled / records AS fill_rate"
        )
        .withColumn(
            "previous_rate",
            F.lag("fill_rate").over(Window.partitionBy("field").orderBy("week_start")),
        )
    )
