"""Queries on the manually maintained `school_list` table."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import profiling
from rollbook.plans import list_reports, print_job
from rollbook.presets import FIELD_FORMATS, PRINT_FIELDS, TOP_GRADE_RANGES_LIMIT
from rollbook.queries.shared_sql import (
    PRINT_COLUMNS_SQL,
    pattern,
    build_strip_sql,
    upper,
)
from rollbook.sinks.csv_files import format_quoted_header
from rollbook.sources.csv_files import read_data_lines
from rollbook.sources.tables import read_table
from rollbook.workspace import new_run_path


def grade_12_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the high schools: entries whose `grade_levels` contains `12`."""
    entries = read_table(spark, data_dir, "school_list").select(
        "entry_id", *PRINT_FIELDS
    )
    return profiling.filter_matching(entries, "grade_levels", "12")


GRADE_12_SQL = f"SELECT entry_id, {PRINT_COLUMNS_SQL} FROM school_list WHERE contains(grade_levels, '12')"


def level_2_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the entries whose rating contains `Level 2`, which includes `Level 2+`."""
    entries = read_table(spark, data_dir, "school_list").select(
        "entry_id", *PRINT_FIELDS
    )
    return profiling.filter_matching(entries, "sqrp_rating", "Level 2")


LEVEL_2_SQL = f"SELECT entry_id, {PRINT_COLUMNS_SQL} FROM school_list WHERE contains(sqrp_rating, 'Level 2')"


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed schools per rating, ranked by descending frequency."""
    counts = profiling.value_counts(
        read_table(spark, data_dir, "school_list"), "sqrp_rating", count_as="schools"
    )
    return profiling.rank_counts(counts, "sqrp_rating", count_as="schools")


RATING_COUNTS_SQL = """
SELECT sqrp_rating, count(*) AS schools, row_number() OVER (ORDER BY count(*) DESC, sqrp_rating)::INT AS place
FROM school_list WHERE sqrp_rating IS NOT NULL GROUP BY sqrp_rating"""


def top_grade_ranges_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent grade ranges in each region."""
    entries = read_table(spark, data_dir, "school_list")
    return profiling.get_top_values(
        entries,
        "grade_levels",
        TOP_GRADE_RANGES_LIMIT,
        ["region_id"],
        count_as="schools",
    )


TOP_GRADE_RANGES_SQL = """
SELECT region_id, grade_levels, count(*) AS schools,
    row_number() OVER (PARTITION BY region_id ORDER BY count(*) DESC, grade_levels)::INT AS place
FROM school_list WHERE grade_levels IS NOT NULL GROUP BY region_id, grade_levels QUALIFY place <= 10"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated, empty, null and distinct values of each field."""
    return profiling.profile_fields(
        read_table(spark, data_dir, "school_list"), PRINT_FIELDS
    )


FIELD_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, count(*) AS records, count(*) FILTER ({field} != '') AS filled,
        count(*) FILTER ({field} = '') AS empty_values, count(*) FILTER ({field} IS NULL) AS null_values,
        count(DISTINCT {field}) AS distinct_values FROM school_list"""
    for field in PRINT_FIELDS
)


def export_quoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the school list as fully quoted CSV with the record fields first, and return the data lines written."""
    entries = read_table(spark, data_dir, "school_list")
    output_dir = new_run_path(spark, "quoted-csv")
    if not print_job.write_print_csv(entries, output_dir):
        return spark.createDataFrame([], "csv_line STRING")
    return read_data_lines(
        spark,
        output_dir,
        format_quoted_header(print_job.with_print_header(entries).columns),
    )


QUOTED_CSV_LINES_SQL = rf"""
SELECT unnest(regexp_split_to_array(array_to_string(
    ['"' || replace(coalesce(cell, ''), '"', '""') || '"'
     FOR cell IN [{PRINT_COLUMNS_SQL}, entry_id::TEXT, region_id::TEXT, notes]], ','), '\r\n|\r|\n')) AS csv_line
FROM school_list"""


def validate_school_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid entries separately, and return one row per missing or malformed field."""
    entries = read_table(spark, data_dir, "school_list")
    return list_reports.quarantine_invalid_entries(
        entries, new_run_path(spark, "validated")
    )


LIST_PROBLEMS_SQL = " UNION ALL ".join(
    [
        f"""SELECT entry_id, '{field}' AS field, 'missing' AS problem, {field} AS value
            FROM school_list WHERE coalesce({field}, '') = ''"""
        for field in ("school_name", "address")
    ]
    + [
        f"""SELECT entry_id, '{field}', 'malformed', {field}
            FROM school_list WHERE {field} != '' AND NOT regexp_full_match({field}, {pattern(regex)})"""
        for field, regex in FIELD_FORMATS.items()
    ]
)


def schools_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts of all schools, rated schools and high schools by ZIP code, city and state, with a grand total."""
    return list_reports.count_schools_by_location(
        read_table(spark, data_dir, "school_list")
    )


SCHOOLS_BY_PLACE_SQL = f"""
SELECT CASE grouping(state, city, zip)
        WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS area_level,
    state, city, zip, count(*) AS schools, count(*) FILTER (sqrp_rating != '') AS with_rating,
    count(*) FILTER (contains(grade_levels, '12')) AS with_grade_12
FROM (SELECT *, place.state AS state, {upper("place.city")} AS city, place.zip AS zip FROM (
    SELECT *, regexp_extract(coalesce(address, ''), '^.*, ([^,]+), ([A-Z]{{2}}) ([0-9]{{5}})(?:-[0-9]{{4}})?$',
                             ['city', 'state', 'zip']) AS place FROM school_list))
GROUP BY ROLLUP (state, city, zip)"""


def grade_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools that serve each grade in each region."""
    return list_reports.count_schools_per_grade(
        read_table(spark, data_dir, "school_list")
    )


GRADE_COVERAGE_SQL = """WITH
parts AS (
    SELECT region_id, regexp_extract(grade_levels, '^(PK|K|[0-9]{1,2}) ?- ?([0-9]{1,2})$', ['low', 'high']) AS span
    FROM school_list),
ranges AS (
    SELECT region_id, CASE span.low WHEN 'PK' THEN -1 WHEN 'K' THEN 0 ELSE try_cast(span.low AS INT) END AS low,
        try_cast(span.high AS INT) AS high, unnest(range(-1, 13))::INT AS grade FROM parts)
SELECT region_id, grade, count(*) FILTER (low <= grade AND grade <= high AND high <= 12) AS schools
FROM ranges GROUP BY region_id, grade"""


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with multiple entries, distinguishing co-located schools from duplicates."""
    return list_reports.find_shared_addresses(
        read_table(spark, data_dir, "school_list")
    )


SHARED_ADDRESSES_SQL = f"""
SELECT {upper(build_strip_sql("address"))} AS address_key, count(*) AS entries, min(entry_id) AS first_entry_id,
    count(DISTINCT nullif({upper(build_strip_sql("school_name"))}, '')) AS distinct_names,
    count(DISTINCT nullif({upper(build_strip_sql("phone_number"))}, '')) AS distinct_phones,
    IF(distinct_names >= 2, 'co_located', 'repeated') AS kind
FROM school_list GROUP BY address_key HAVING address_key != '' AND entries >= 2"""


def campus_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schools that are connected by a shared address or phone number."""
    return list_reports.cluster_campuses(read_table(spark, data_dir, "school_list"))
