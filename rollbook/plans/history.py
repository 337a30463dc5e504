"""Track changes to schools across crawls and printouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.links import resolve_link, extract_segment_after
from rollbook.functions.text import is_non_empty, null_to_empty, empty_to_null
from rollbook.functions.times import to_utc_date
from rollbook.operators.components import find_connected_groups
from rollbook.operators.ordered import Ordering
from rollbook.operators.partitioning import look_up
from rollbook.operators.profiling import estimate_distinct_counts
from rollbook.operators.versions import (
    differences,
    get_latest_rows,
    build_version_history,
    with_previous_value,
)
from rollbook.presets import PROFILE_PATH, WEB_FIELDS
from rollbook.sinks.tables import replace_table
from rollbook.workspace import materialize

TRACKED_FIELDS = tuple(field for field in WEB_FIELDS if field != "link")
"""The scraped school attributes that are tracked for changes per link."""

CRAWL_ORDER = ("scraped_at", "run_id", "item_no")


def resolve_absolute_links(archive: DataFrame) -> DataFrame:
    """Resolve each scraped link against its listing URL and extract the profile `slug`."""
    links = (
        archive.filter("link != ''")
        .select("run_id", "item_no", "url", "link")
        .distinct()
    )
    resolved = links.withColumn(
        "absolute_link", resolve_link(F.col("url"), F.col("link"))
    ).drop("url")
    return resolved.withColumn(
        "slug", extract_segment_after(F.col("absolute_link"), PROFILE_PATH)
    )


def save_school_versions(archive: DataFrame, folder: str) -> DataFrame:
    """Write and return each link's version history, with the validity period of each version."""
    observations = (
        archive.filter("link != ''")
        .select("link", *CRAWL_ORDER, *TRACKED_FIELDS)
        .fillna("")
        .distinct()
    )
    versions = build_version_history(
        materialize(observations), Ordering(("link",), CRAWL_ORDER), TRACKED_FIELDS
    )
    return replace_table(versions, folder)


def diff_consecutive_crawls(archive: DataFrame) -> DataFrame:
    """Return the links added, removed or changed between consecutive crawls of each listing."""
    crawls = materialize(
        archive.groupBy("url", "run_id").agg(F.min("scraped_at").alias("started_at"))
    )
    crawl_pairs = with_previous_value(
        crawls,
        Ordering(("url",), ("started_at", "run_id")),
        "run_id",
        "previous_run_id",
    )
    # A crawl is the new side of one comparison and the old side of the next.
    comparison_sides = crawl_pairs.filter("previous_run_id IS NOT NULL").selectExpr(
        "url",
        "run_id AS later_run_id",
        "previous_run_id",
        "explode(array(run_id, previous_run_id)) AS run_id",
    )

    def get_first_item(run_id_col: str) -> Column:
        return F.min_by(
            F.struct(*TRACKED_FIELDS),
            F.expr(f"IF(run_id = {run_id_col}, item_no, NULL)"),
        )

    item_pairs = (
        archive.filter("link != ''")
        .fillna("", TRACKED_FIELDS)
        .join(comparison_sides, ["url", "run_id"])
        .groupBy("url", "later_run_id", "link", "previous_run_id")
        .agg(
            get_first_item("previous_run_id").alias("old"),
            get_first_item("later_run_id").alias("new"),
        )
    )
    return (
        differences(item_pairs, TRACKED_FIELDS)
        .withColumnRenamed("later_run_id", "run_id")
        .drop("old", "new")
    )


def count_rating_transitions(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count rating transitions between consecutive printouts of the same school, including unchanged ratings."""
    rated_records = records.filter("school_profile_url != '' AND sqrp_rating != ''")
    ratings = (
        look_up(
            rated_records,
            catalogue.filter("printed_at IS NOT NULL"),
            ["doc_id"],
            "inner",
        )
        .groupBy("school_profile_url", "printed_at", "doc_id")
        .agg(F.min_by("sqrp_rating", "record_no").alias("to_rating"))
    )
    school_ordering = Ordering(("school_profile_url",), ("printed_at", "doc_id"))
    return (
        with_previous_value(
            materialize(ratings), school_ordering, "to_rating", "from_rating"
        )
        .filter("from_rating IS NOT NULL")
        .groupBy("from_rating", "to_rating")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("school_profile_url").alias("schools"),
        )
    )


def count_ratings_by_network(archive: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the rating distribution per network. Only `archive` has the network, and only `entries` has the rating."""
    schools = get_latest_rows(
        archive.filter("link != ''"), ["link"], CRAWL_ORDER, ["network"]
    )
    first_rating = F.min_by("sqrp_rating", "entry_id").alias("rating")
    ratings = entries.groupBy(F.col("school_profile_url").alias("link")).agg(
        first_rating
    )
    counts = materialize(
        schools.join(ratings, "link", "left")
        .groupBy(
            null_to_empty("network").alias("network"),
            null_to_empty("rating").alias("sqrp_rating"),
        )
        .agg(F.count("*").alias("schools"))
    )
    totals = counts.groupBy("network").agg(F.sum("schools").alias("network_schools"))
    return look_up(counts, totals, ["network"]).withColumn(
        "share", F.expr("schools / network_schools")
    )


def resolve_school_identities(archive: DataFrame) -> DataFrame:
    """Cluster scraped rows into connected components, matching on link or on both name and address.

    Matching is transitive, so a school keeps its identity when its name, address or link changes.
    """
    scraped_rows = archive.select(
        "run_id", "item_no", "link", "name", "address"
    ).distinct()
    # The length prefix prevents key collisions between pairs that concatenate to the same string.
    composite_key = F.concat_ws(" ", F.length("name"), "name", "address")
    name_address_key = F.when(
        is_non_empty("name") & is_non_empty("address"), composite_key
    )
    return find_connected_groups(
        scraped_rows,
        F.struct("run_id", "item_no"),
        [empty_to_null("link"), name_address_key],
    ).selectExpr(
        "member.*",
        "first_member.run_id AS cluster_run_id",
        "first_member.item_no AS cluster_item_no",
        "size AS cluster_rows",
    )


def estimate_monthly_distinct_counts(archive: DataFrame) -> DataFrame:
    """Estimate the number of distinct names, links, addresses, phones and networks crawled each month."""
    month = F.substring_index(to_utc_date("scraped_at").cast("string"), "-", 2)
    return estimate_distinct_counts(
        archive, ["name", "link", "address", "phone", "network"], month
    )
