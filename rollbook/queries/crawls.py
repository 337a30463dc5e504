"""Queries on historical crawl data in `scrape_archive`, and on changes over time."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import history, web_job
from rollbook.plans.extraction import extract_records
from rollbook.presets import WEB_FIELDS
from rollbook.queries.shared_sql import EXTRACTION_CTE
from rollbook.sources.csv_files import read_data_lines
from rollbook.sources.tables import read_table, read_tables
from rollbook.workspace import new_run_path

_TRACKED_COLUMNS_SQL = "name, address, phone, grades, charter, network"
_OBSERVATIONS_CTE = f"""sightings AS (
    SELECT DISTINCT url, link, scraped_at, run_id, item_no, [coalesce(v, '') FOR v IN [{_TRACKED_COLUMNS_SQL}]] AS facts
    FROM scrape_archive WHERE link != '')"""


def export_minimal_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped rows as minimally quoted CSV with CRLF line endings, and return the data lines written."""
    output_dir = new_run_path(spark, "minimal-csv")
    web_job.write_web_csv(read_table(spark, data_dir, "scrape_archive"), output_dir)
    return read_data_lines(spark, output_dir, ",".join(WEB_FIELDS))


MINIMAL_CSV_LINES_SQL = r"""
SELECT unnest(regexp_split_to_array(array_to_string(
    [IF(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
     FOR cell IN [name, link, address, phone, grades, charter, network]], ','), '\r\n|\r|\n')) AS csv_line
FROM scrape_archive"""


def resolve_profile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the scraped links to absolute URLs and profile slugs."""
    return history.resolve_absolute_links(read_table(spark, data_dir, "scrape_archive"))


def school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each school's version history with validity periods (SCD Type 2)."""
    return history.save_school_versions(
        read_table(spark, data_dir, "scrape_archive"), new_run_path(spark, "history")
    )


SCHOOL_HISTORY_SQL = f"""WITH {_OBSERVATIONS_CTE},
marked AS (
    SELECT *, facts IS DISTINCT FROM lag(facts) OVER (PARTITION BY link ORDER BY scraped_at, run_id, item_no) AS opens
    FROM sightings),
versions AS (
    SELECT link, version_no, facts, min(scraped_at) AS valid_from, count(*) AS sightings
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY link ORDER BY scraped_at, run_id, item_no)::INT AS version_no
          FROM marked) GROUP BY ALL)
SELECT link, version_no, facts[1] AS name, facts[2] AS address, facts[3] AS phone, facts[4] AS grades,
    facts[5] AS charter, facts[6] AS network, valid_from,
    lead(valid_from) OVER (PARTITION BY link ORDER BY version_no) AS valid_to, sightings
FROM versions"""


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schools added, removed or changed between consecutive crawls of each listing URL."""
    return history.diff_consecutive_crawls(
        read_table(spark, data_dir, "scrape_archive")
    )


EDITION_CHANGES_SQL = f"""WITH {_OBSERVATIONS_CTE},
steps AS (
    SELECT url, run_id, lag(run_id) OVER (PARTITION BY url ORDER BY min(scraped_at), run_id) AS previous_run_id
    FROM scrape_archive GROUP BY url, run_id QUALIFY previous_run_id IS NOT NULL),
firsts AS (SELECT url, run_id, link, first(facts ORDER BY item_no) AS facts FROM sightings GROUP BY ALL),
later AS (SELECT s.*, link, facts FROM steps s JOIN firsts f ON f.url = s.url AND f.run_id = s.run_id),
earlier AS (SELECT s.*, link, facts FROM steps s JOIN firsts f ON f.url = s.url AND f.run_id = s.previous_run_id)
SELECT url, run_id, link, previous_run_id,
    CASE WHEN a.facts IS NULL THEN 'added' WHEN b.facts IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    coalesce(array_to_string(
        [string_split('{_TRACKED_COLUMNS_SQL}', ', ')[i] FOR i IN range(1, 7) IF a.facts[i] != b.facts[i]],
        ','), '') AS changed_fields
FROM earlier a FULL JOIN later b USING (url, run_id, previous_run_id, link) WHERE a.facts IS DISTINCT FROM b.facts"""


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating transitions between consecutive printouts of each school."""
    records = extract_records(read_table(spark, data_dir, "printout_pages"))
    return history.count_rating_transitions(
        records, read_table(spark, data_dir, "printouts")
    )


RATING_TRANSITIONS_SQL = f"""{EXTRACTION_CTE},
moves AS (
    SELECT school_profile_url, first(sqrp_rating ORDER BY record_no) AS to_rating,
        lag(to_rating) OVER (PARTITION BY school_profile_url ORDER BY printed_at, doc_id) AS from_rating
    FROM records JOIN printouts USING (doc_id)
    WHERE school_profile_url != '' AND sqrp_rating != '' AND printed_at IS NOT NULL
    GROUP BY school_profile_url, printed_at, doc_id)
SELECT from_rating, to_rating, count(*) AS transitions, count(DISTINCT school_profile_url) AS schools
FROM moves WHERE from_rating IS NOT NULL GROUP BY ALL"""


def network_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of school ratings for each operating network."""
    return history.count_ratings_by_network(
        *read_tables(spark, data_dir, "scrape_archive", "school_list")
    )


NETWORK_RATINGS_SQL = """WITH
scraped AS (
    SELECT link, last(coalesce(network, '') ORDER BY scraped_at, run_id, item_no) AS network
    FROM scrape_archive WHERE link != '' GROUP BY link),
rated AS (SELECT school_profile_url AS link, first(sqrp_rating ORDER BY entry_id) AS rating FROM school_list GROUP BY 1)
SELECT network, coalesce(rating, '') AS sqrp_rating, count(*) AS schools,
    sum(count(*)) OVER (PARTITION BY network)::BIGINT AS network_schools, schools / network_schools AS share
FROM scraped LEFT JOIN rated USING (link) GROUP BY network, sqrp_rating"""


def school_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scraped row to a school entity that is stable across name, address and link changes."""
    return history.resolve_school_identities(
        read_table(spark, data_dir, "scrape_archive")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of names, links, addresses, phones and networks, per month and overall."""
    return history.estimate_monthly_distinct_counts(
        read_table(spark, data_dir, "scrape_archive")
    )
