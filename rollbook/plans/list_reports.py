"""Data quality checks and reports for the manually maintained school list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import (
    any_of,
    keep_ascii_digits,
    to_uppercase_key,
    first_match,
    is_non_empty,
    to_java_regex,
    matches_fully,
    null_to_empty,
)
from rollbook.operators.components import find_connected_groups
from rollbook.operators.profiling import sum_counts_with_zero_fill
from rollbook.presets import FIELD_FORMATS, PRINTED_DIRECTORY_RULES
from rollbook.sinks.tables import replace_table

# Pre-kindergarten is grade -1 and kindergarten grade 0.
GRADES = range(-1, 13)

_GRADE_RANGE_PATTERN = r"\A(PK|K|[0-9]{1,2}) ?- ?([0-9]{1,2})\z"
_CITY_STATE_ZIP_PATTERN = to_java_regex(
    r"\A.*, ([^,]+), ([A-Z]{2}) ([0-9]{5})(-[0-9]{4})?\Z"
)


def quarantine_invalid_entries(
    entries: DataFrame,
    output_folder: str,
    required: Sequence[str] = PRINTED_DIRECTORY_RULES.required,
    formats: Mapping[str, str] = FIELD_FORMATS,
) -> DataFrame:
    """Write valid entries to `clean`, and invalid entries to `quarantine` with their `problems`.

    Returns one row per problem: `missing` for an empty `required` field, or `malformed` for a value
    that does not match its pattern in `formats`.
    """

    def validate_field(field: str) -> Column:
        cases = [(~is_non_empty(field), "missing" if field in required else None)]
        if field in formats:
            cases.append((~matches_fully(F.col(field), formats[field]), "malformed"))
        return first_match(cases)

    problems = {field: validate_field(field) for field in [*required, *formats]}
    is_invalid = any_of(map(F.isnotnull, problems.values()))
    field_checks = [
        F.struct(
            F.lit(field).alias("field"),
            problem.alias("problem"),
            F.col(field).alias("value"),
        )
        for field, problem in problems.items()
    ]
    failed_checks = F.filter(
        F.array(*field_checks), lambda check: check["problem"].isNotNull()
    )

    replace_table(entries.filter(~is_invalid), f"{output_folder}/clean")
    quarantine = replace_table(
        entries.filter(is_invalid).withColumn("problems", failed_checks),
        f"{output_folder}/quarantine",
    )
    return quarantine.select("entry_id", F.inline("problems"))


def count_schools_by_location(entries: DataFrame) -> DataFrame:
    """Count schools per ZIP code, city and state, and overall. Unparseable addresses are grouped under `''`."""
    city, state, zip_code = (
        F.regexp_extract(null_to_empty("address"), _CITY_STATE_ZIP_PATTERN, group)
        for group in (1, 2, 3)
    )
    area_level_expr = "element_at(array('zip', 'city', 'state', 'all'), bit_count(grouping_id()) + 1) AS area_level"
    counts = (
        entries.withColumns({"state": state, "city": F.upper(city), "zip": zip_code})
        .rollup("state", "city", "zip")
        .agg(
            F.expr(area_level_expr),
            F.count("*").alias("schools"),
            F.count_if(is_non_empty("sqrp_rating")).alias("with_rating"),
            F.count_if(F.col("grade_levels").contains("12")).alias("with_grade_12"),
        )
    )
    return sum_counts_with_zero_fill(
        counts, ["area_level", "state", "city", "zip"], [("all", None, None, None)]
    )


def count_schools_per_grade(entries: DataFrame) -> DataFrame:
    """Count the schools per region that serve each grade in `GRADES`. Grades with no schools get a count of 0."""
    low, high = (
        F.regexp_extract("grade_levels", _GRADE_RANGE_PATTERN, group)
        for group in (1, 2)
    )
    ranges = entries.select(
        "region_id", low.alias("low"), high.alias("high")
    ).selectExpr(
        "region_id",
        "CASE low WHEN 'PK' THEN -1 WHEN 'K' THEN 0 ELSE try_cast(low AS INT) END AS low",
        "try_cast(high AS INT) AS high",
    )
    map_args = ", ".join(
        f"{grade}, count_if({grade} BETWEEN low AND high AND high <= {GRADES[-1]})"
        for grade in GRADES
    )
    per_region = ranges.groupBy("region_id").agg(F.expr(f"map({map_args}) AS counts"))
    return per_region.select("region_id", F.explode("counts").alias("grade", "schools"))


def find_shared_addresses(entries: DataFrame) -> DataFrame:
    """Find addresses with multiple entries, labelled `co_located` (different schools) or `repeated` (duplicates)."""
    address, name, phone = (
        to_uppercase_key(F.col(field))
        for field in ("address", "school_name", "phone_number")
    )
    return (
        entries.select(
            "entry_id",
            address.alias("address_key"),
            name.alias("name"),
            phone.alias("phone"),
        )
        .groupBy("address_key")
        .agg(
            F.count("address_key").alias("entries"),
            F.min("entry_id").alias("first_entry_id"),
            F.count_distinct("name").alias("distinct_names"),
            F.count_distinct("phone").alias("distinct_phones"),
        )
        .filter("entries >= 2")
        .withColumn("kind", F.expr("IF(distinct_names >= 2, 'co_located', 'repeated')"))
    )


def cluster_campuses(entries: DataFrame) -> DataFrame:
    """Group entries into connected components, linked by a shared street address or phone number."""
    address_key = to_uppercase_key(F.col("address"))
    phone_digits = keep_ascii_digits("phone_number")
    match_keys = [
        F.when(address_key.rlike("^[0-9]"), address_key),
        F.when(F.length(phone_digits) == 10, phone_digits),
    ]
    groups = find_connected_groups(entries, F.col("entry_id"), match_keys)
    return groups.selectExpr(
        "member AS entry_id", "first_member AS group_id", "size AS group_size"
    )
