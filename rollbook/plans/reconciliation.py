"""Reconcile records across sources: printouts, web pages and the manually maintained school list."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.links import resolve_link
from rollbook.functions.text import (
    is_non_empty,
    to_java_regex,
    matches_fully,
    null_to_empty,
)
from rollbook.operators.nearest import find_nearest_names
from rollbook.operators.ordered import Ordering
from rollbook.operators.partitioning import tiled_join
from rollbook.operators.versions import get_latest_rows
from rollbook.presets import (
    COMMON_FIELDS,
    FIELD_FORMATS,
    PRINT_FIELDS,
    PROFILE_PATH,
    SITE_URL,
    WEB_TO_COMMON_FIELDS,
)
from rollbook.sinks.tables import replace_table
from rollbook.workspace import materialize

_FORMATTED_FIELDS = ("address", "phone_number", "grade_levels", "sqrp_rating")
# Require the trailing slash: a printed URL without one may have been truncated by a line wrap.
_FULL_PROFILE_URL_PATTERN = to_java_regex(
    rf"^{re.escape(SITE_URL + PROFILE_PATH)}[^/?#\s]+/"
)


def _get_document_regions(catalogue: DataFrame) -> DataFrame:
    return catalogue.filter("region_id IS NOT NULL").select("doc_id", "region_id")


def _number_address_occurrences(
    df: DataFrame, partition_col: str, order_col: str, struct_col: str
) -> DataFrame:
    """Number the rows per `partition_col` and address, and pack their fields into the struct `struct_col`."""
    packed = df.fillna("", PRINT_FIELDS).withColumn(struct_col, F.struct(*PRINT_FIELDS))
    packed = packed.select(
        *dict.fromkeys([partition_col, "region_id", "address", order_col, struct_col])
    )
    numbered = Ordering((partition_col, "address"), (order_col,)).number(
        packed, "occurrence"
    )
    return numbered.withColumn("occurrence", F.col("occurrence").cast("int"))


def _prepare_join_sides(
    records: DataFrame, catalogue: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    records_with_region = materialize(
        records.join(_get_document_regions(catalogue), "doc_id")
    )
    extracted = _number_address_occurrences(
        records_with_region, "doc_id", "record_no", "extracted"
    )
    return extracted, _number_address_occurrences(
        entries.filter("region_id IS NOT NULL"), "region_id", "entry_id", "listed"
    )


def align_with_list(
    records: DataFrame, catalogue: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join each document's records to its region's list entries to find missing, extra and mismatched schools.

    Records have no unique key and addresses can repeat, so the nth record at an address is matched
    to the nth entry at that address.
    """
    extracted, listed = _prepare_join_sides(records, catalogue, entries)
    expected = tiled_join(listed, _get_document_regions(catalogue), "region_id")
    diff_count_expr = " + ".join(
        f"CAST(extracted.{field} != listed.{field} AS INT)" for field in PRINT_FIELDS
    )
    status_expr = """CASE WHEN entry_id IS NULL THEN 'only_extracted' WHEN record_no IS NULL THEN 'only_listed'
                     WHEN extracted = listed THEN 'equal' ELSE 'differs' END"""
    join_keys = ["doc_id", "address", "occurrence"]
    return extracted.join(expected, join_keys, "full").selectExpr(
        *join_keys,
        "record_no",
        "entry_id",
        f"{status_expr} AS status",
        f"{diff_count_expr} AS differing_fields",
    )


def count_defects_by_field(
    records: DataFrame, catalogue: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count how often each field is correct, missing, concatenated or truncated in the pairs `align_with_list` matches."""
    extracted, listed = _prepare_join_sides(records, catalogue, entries)
    pairs = extracted.join(listed, ["region_id", "address", "occurrence"])
    stack_args = ", ".join(
        f"'{field}', extracted.{field}, listed.{field}" for field in PRINT_FIELDS
    )
    outcome_expr = """CASE WHEN found = wanted THEN 'equal'
                      WHEN found = '' THEN 'lost'
                      WHEN wanted = '' THEN 'unlisted'
                      WHEN found = wanted || 'Charter' THEN 'glued'
                      WHEN startswith(wanted, found) THEN 'head_only'
                      WHEN endswith(wanted, found) THEN 'tail_only'
                      ELSE 'other' END AS outcome"""
    return (
        pairs.selectExpr(
            f"stack({len(PRINT_FIELDS)}, {stack_args}) AS (field, found, wanted)"
        )
        .groupBy("field", F.expr(outcome_expr))
        .agg(F.count("*").alias("pairs"))
        .withColumn(
            "share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("field"))
        )
    )


def suggest_listed_names(
    records: DataFrame, catalogue: DataFrame, entries: DataFrame
) -> DataFrame:
    """For each extracted name missing from its region's list, find the closest listed name by edit distance."""
    names = records.join(_get_document_regions(catalogue), "doc_id").selectExpr(
        "region_id AS group", "school_name AS name"
    )
    candidates = entries.filter(
        F.isnotnull("region_id") & is_non_empty("school_name")
    ).selectExpr(
        "region_id AS group", "school_name AS candidate", "entry_id AS candidate_id"
    )
    return find_nearest_names(names, candidates).selectExpr(
        "group AS region_id",
        "name AS school_name",
        "candidate_id AS entry_id",
        "candidate AS listed_name",
        "distance",
    )


def publish_all_records(
    printed: DataFrame, catalogue: DataFrame, scraped: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the table in `folder` with all printed and scraped records in a common schema, tagged by source."""
    print_records = printed.join(catalogue, "doc_id", "left").selectExpr(
        "'print' AS source",
        "doc_id AS source_id",
        "record_no AS source_no",
        "printed_at AS observed_at",
        *PRINT_FIELDS,
    )
    web_records = scraped.selectExpr(
        "'web' AS source",
        "page_id AS source_id",
        "item_no AS source_no",
        "fetched_at AS observed_at",
        *[
            f"{web_name} AS {common_name}"
            for web_name, common_name in WEB_TO_COMMON_FIELDS.items()
        ],
    )
    return replace_table(
        print_records.unionByName(web_records, allowMissingColumns=True).fillna(
            "", COMMON_FIELDS
        ),
        folder,
    )


def compare_printed_and_scraped(
    printed: DataFrame, catalogue: DataFrame, scraped: DataFrame
) -> DataFrame:
    """Compare each school's latest printed record with its latest scraped record, joined on profile URL."""
    compared_fields = ["name", "address", "phone", "grades"]
    print_records = printed.join(
        catalogue.filter("printed_at IS NOT NULL"), "doc_id"
    ).withColumns(
        {
            "profile_url": F.col("school_profile_url"),
            "name": F.col("school_name"),
            "phone": F.regexp_replace("phone_number", r"Charter\z", ""),
            "grades": F.col("grade_levels"),
        }
    )
    absolute_link = F.expr(
        f"IF(startswith(link, '{PROFILE_PATH}'), '{SITE_URL}' || link, link)"
    )
    web_records = scraped.withColumn("profile_url", absolute_link)

    def get_latest_per_url(df: DataFrame, *order_cols: str) -> DataFrame:
        return get_latest_rows(
            df.filter("profile_url != ''"), ["profile_url"], order_cols, compared_fields
        )

    latest_print = get_latest_per_url(
        print_records, "printed_at", "doc_id", "record_no"
    ).alias("print")
    latest_web = get_latest_per_url(
        web_records, "fetched_at", "page_id", "item_no"
    ).alias("web")
    return latest_print.join(latest_web, "profile_url", "full").selectExpr(
        "profile_url",
        "CASE WHEN web.name IS NULL THEN 'print' WHEN print.name IS NULL THEN 'web' ELSE 'both' END AS found_in",
        "print.name AS print_name",
        "web.name AS web_name",
        *[f"print.{field} = web.{field} AS same_{field}" for field in compared_fields],
    )


def consolidate_school_records(
    printed: DataFrame, catalogue: DataFrame, archive: DataFrame, entries: DataFrame
) -> DataFrame:
    """Merge printed, scraped and list records into one row per profile URL, with the `sources` it appears in.

    Each field takes its latest non-empty, well-formed value. Values without a timestamp, such as
    those from the list, are only used as a fallback. Timestamp ties are broken by the greatest value.
    """
    # Drop the printed charter type because it is a constant default, not an observed value.
    print_records = printed.drop("charter_type").join(catalogue, "doc_id", "left")
    web_records = archive.withColumn(
        "link", resolve_link(F.col("url"), F.col("link"))
    ).withColumnsRenamed(WEB_TO_COMMON_FIELDS)
    combined_records = (
        print_records.selectExpr("*", "printed_at AS seen_at", "'print' AS source")
        .unionByName(
            web_records.selectExpr("*", "scraped_at AS seen_at", "'web' AS source"),
            allowMissingColumns=True,
        )
        .unionByName(
            entries.selectExpr("*", "'list' AS source"), allowMissingColumns=True
        )
    )

    def get_latest_valid_value(field: str) -> Column:
        is_valid = (
            matches_fully(F.col(field), FIELD_FORMATS[field])
            if field in _FORMATTED_FIELDS
            else is_non_empty(field)
        )
        return null_to_empty(
            F.max(F.when(is_valid, F.struct("seen_at", field)))[field]
        ).alias(field)

    return (
        combined_records.groupBy(
            F.regexp_extract("school_profile_url", _FULL_PROFILE_URL_PATTERN, 0).alias(
                "school_profile_url"
            )
        )
        .agg(
            *[
                get_latest_valid_value(field)
                for field in COMMON_FIELDS
                if field != "school_profile_url"
            ],
            F.max("seen_at").alias("last_seen"),
            F.array_join(F.sort_array(F.collect_set("source")), ",").alias("sources"),
        )
        .filter("school_profile_url != ''")
    )
