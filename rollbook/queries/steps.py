"""Individual steps of the two jobs, exposed as standalone queries for debugging an extraction."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import text
from rollbook.operators import lines, profiling, records
from rollbook.operators.pages import good_pages
from rollbook.plans import extraction
from rollbook.plans.web_job import scrape_records
from rollbook.presets import (
    FIELD_FORMATS,
    PRINT_FIELDS,
    PRINTED_DIRECTORY_RULES,
    TOP_GRADE_RANGES_LIMIT,
    WEB_DIRECTORY_RULES,
)
from rollbook.queries.shared_sql import (
    EXTRACTION_CTE,
    LINE_IS_UPPER_SQL,
    PRINT_COLUMNS_SQL,
    pattern,
)
from rollbook.rules import ItemField
from rollbook.sources.tables import read_table

_LINE_KEY_COLUMNS = ("doc_id", "page_no", "line_no")
_SELECT_LINE_SQL = f"{EXTRACTION_CTE} SELECT doc_id, page_no, line_no, line"


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "printout_pages")


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.extract_records(_read_pages(spark, data_dir))


def _load_cleaned_lines(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    rules = replace(
        PRINTED_DIRECTORY_RULES,
        noise=tuple(
            rule for rule in PRINTED_DIRECTORY_RULES.noise if rule.name in names
        ),
    )
    return extraction.get_cleaned_lines(_read_pages(spark, data_dir), rules).select(
        *_LINE_KEY_COLUMNS, "line"
    )


def _scrape_items(spark: SparkSession, data_dir: str, *fields: ItemField) -> DataFrame:
    snapshots_df = read_table(spark, data_dir, "web_snapshots")
    return scrape_records(
        snapshots_df, "page_id", rules=replace(WEB_DIRECTORY_RULES, fields=fields)
    )


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid pages into raw lines, exactly as decoded."""
    return lines.split_lines(good_pages(_read_pages(spark, data_dir))).select(
        *_LINE_KEY_COLUMNS, "line"
    )


RAW_LINES_SQL = f"{_SELECT_LINE_SQL} FROM pieces"


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from every line."""
    return extraction.get_stripped_lines(_read_pages(spark, data_dir)).select(
        *_LINE_KEY_COLUMNS, "line"
    )


STRIPPED_LINES_SQL = f"{_SELECT_LINE_SQL} FROM lines"


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the noise rule that drops blank lines."""
    return _load_cleaned_lines(spark, data_dir, "blank")


WITHOUT_BLANKS_SQL = f"{STRIPPED_LINES_SQL} WHERE line != ''"


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the noise rules that drop the site's headers and footers."""
    return _load_cleaned_lines(spark, data_dir, "legal", "title", "owner", "search_url")


WITHOUT_BOILERPLATE_SQL = f"""{STRIPPED_LINES_SQL}
WHERE coalesce(reason, '') NOT IN ('legal', 'title', 'owner', 'search_url')"""


def drop_page_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the noise rule that drops page numbers such as `3/20`."""
    return _load_cleaned_lines(spark, data_dir, "page_number")


WITHOUT_PAGE_NUMBERS_SQL = (
    f"{STRIPPED_LINES_SQL} WHERE reason IS DISTINCT FROM 'page_number'"
)


def drop_prefixed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the noise rule that drops lines starting with the print date."""
    return _load_cleaned_lines(spark, data_dir, "date")


WITHOUT_PRINT_DATES_SQL = f"{STRIPPED_LINES_SQL} WHERE line NOT LIKE '7/4/25%'"


def drop_result_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the noise rule that drops banners such as `Showing 20 Results`."""
    return _load_cleaned_lines(spark, data_dir, "banner")


WITHOUT_BANNERS_SQL = (
    f"{STRIPPED_LINES_SQL} WHERE line NOT LIKE '%Results%' OR line LIKE '% % % %'"
)


def match_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each cleaned line contains a phone number and which field formats it fully matches."""
    line = F.col("line")
    return extraction.get_cleaned_lines(_read_pages(spark, data_dir)).select(
        *_LINE_KEY_COLUMNS,
        "line",
        text.matches(line, FIELD_FORMATS["phone_number"]).alias("has_phone_number"),
        *[
            text.matches_fully(line, regex).alias(f"is_{field}")
            for field, regex in FIELD_FORMATS.items()
        ],
    )


_FULL_MATCH_COLUMNS_SQL = ", ".join(
    f"regexp_full_match(line, {pattern(regex)}) AS is_{field}"
    for field, regex in FIELD_FORMATS.items()
)
PATTERN_MATCHES_SQL = f"""{_SELECT_LINE_SQL},
    regexp_matches(line, {pattern(FIELD_FORMATS["phone_number"])}) AS has_phone_number, {_FULL_MATCH_COLUMNS_SQL}
FROM cleaned"""


def is_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cleaned lines that are uppercase and therefore cannot start a record."""
    cleaned_df = extraction.get_cleaned_lines(_read_pages(spark, data_dir))
    return cleaned_df.select(
        *_LINE_KEY_COLUMNS, "line", text.is_upper(F.col("line")).alias("is_upper")
    )


UPPERCASE_LINES_SQL = (
    f"{_SELECT_LINE_SQL}, {LINE_IS_UPPER_SQL} AS is_upper FROM cleaned"
)


def strip_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled line and its value with the label removed."""
    mapped_df = lines.map_lines_to_fields(
        extraction.get_classified_lines(_read_pages(spark, data_dir)),
        PRINTED_DIRECTORY_RULES,
    )
    has_label = F.col("line_type").isin(
        [rule.name for rule in PRINTED_DIRECTORY_RULES.lines if rule.label]
    )
    return mapped_df.filter(has_label).select(*_LINE_KEY_COLUMNS, "line", "value")


LABELLED_VALUES_SQL = f"""{_SELECT_LINE_SQL}, value FROM classified JOIN routed USING (doc_id, page_no, line_no)
WHERE line_type IN ('sqrp_rating_line', 'profile_line')"""


def flag_record_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines classified as school names, each of which starts a record."""
    return (
        extraction.get_classified_lines(_read_pages(spark, data_dir))
        .filter("is_start")
        .select(*_LINE_KEY_COLUMNS, "line")
    )


RECORD_STARTS_SQL = f"{_SELECT_LINE_SQL} FROM classified WHERE is_start"


def route_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned line to a field and value, regardless of which record it belongs to."""
    mapped_df = lines.map_lines_to_fields(
        extraction.get_classified_lines(_read_pages(spark, data_dir)),
        PRINTED_DIRECTORY_RULES,
    )
    return mapped_df.select(*_LINE_KEY_COLUMNS, "field", "value")


LINE_FIELDS_SQL = f"{EXTRACTION_CTE} SELECT * EXCLUDE (record_no) FROM routed"


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble lines into raw records, leaving unset fields null."""
    return extraction.get_assembled_records(_read_pages(spark, data_dir)).drop(
        "page_no", "line_no"
    )


RAW_RECORDS_SQL = f"""{EXTRACTION_CTE}
PIVOT (SELECT * FROM routed WHERE field IS NOT NULL) ON field IN {PRINTED_DIRECTORY_RULES.line_fields}
USING arg_max(value, (page_no, line_no)) GROUP BY doc_id, record_no"""


def fill_field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, including incomplete ones, with defaults applied to unset fields."""
    return extraction.all_records(_read_pages(spark, data_dir)).select(
        "doc_id", "record_no", *PRINT_FIELDS
    )


FILLED_RECORDS_SQL = (
    f"{EXTRACTION_CTE} SELECT doc_id, record_no, {PRINT_COLUMNS_SQL} FROM assembled"
)


def keep_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have a name and an address, without writing any output."""
    return _load_records(spark, data_dir)


COMPLETE_RECORDS_SQL = f"{FILLED_RECORDS_SQL} WHERE school_name != '' AND address != ''"


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school list with the record fields first, followed by the remaining columns."""
    return records.reorder_columns(
        read_table(spark, data_dir, "school_list"), PRINT_FIELDS
    )


ORDERED_LIST_SQL = (
    f"SELECT {PRINT_COLUMNS_SQL}, entry_id, region_id, notes FROM school_list"
)


def head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records in source order."""
    return profiling.take_ordered(
        _load_records(spark, data_dir), ["doc_id", "record_no"]
    )


FIRST_RECORDS_SQL = (
    f"{EXTRACTION_CTE} SELECT * FROM records ORDER BY doc_id, record_no LIMIT 5"
)


def filter_grade_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the extracted records whose grade text contains `12`."""
    return profiling.filter_matching(
        _load_records(spark, data_dir), "grade_levels", "12"
    )


GRADE_12_RECORDS_SQL = (
    f"{EXTRACTION_CTE} SELECT * FROM records WHERE contains(grade_levels, '12')"
)


def filter_rating_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the extracted records whose rating contains `Level 2`."""
    return profiling.filter_matching(
        _load_records(spark, data_dir), "sqrp_rating", "Level 2"
    )


LEVEL_2_RECORDS_SQL = (
    f"{EXTRACTION_CTE} SELECT * FROM records WHERE contains(sqrp_rating, 'Level 2')"
)


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted records."""
    return profiling.count_filled(_load_records(spark, data_dir))


RECORD_COUNT_SQL = f"{EXTRACTION_CTE} SELECT count(*) AS records FROM records"


def count_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted records, their non-empty phone numbers and their non-empty ratings."""
    return profiling.count_filled(
        _load_records(spark, data_dir), ["phone_number", "sqrp_rating"]
    )


FILLED_COUNTS_SQL = f"""{EXTRACTION_CTE}
SELECT count(*) AS records, count(*) FILTER (phone_number != '') AS with_phone_number,
    count(*) FILTER (sqrp_rating != '') AS with_sqrp_rating
FROM records"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted records per rating and rank the ratings by descending count."""
    return profiling.rank_counts(
        profiling.value_counts(_load_records(spark, data_dir), "sqrp_rating"),
        "sqrp_rating",
    )


EXTRACTED_RATINGS_SQL = f"""{EXTRACTION_CTE}
SELECT sqrp_rating, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, sqrp_rating)::INT AS place
FROM records GROUP BY sqrp_rating"""


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent grade ranges among the extracted records."""
    return profiling.get_top_values(
        _load_records(spark, data_dir), "grade_levels", TOP_GRADE_RANGES_LIMIT
    )


TOP_EXTRACTED_GRADES_SQL = f"""{EXTRACTION_CTE}
SELECT grade_levels, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, grade_levels)::INT AS place
FROM records GROUP BY grade_levels QUALIFY place <= 10"""


def explode_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing snapshot into one row per item, without extracting any fields."""
    return _scrape_items(spark, data_dir)


def extract_item_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and raw URL of each item's first link."""
    return _scrape_items(spark, data_dir, *WEB_DIRECTORY_RULES.fields[:2])


def extract_item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five fields of each item that are selected by CSS class."""
    return _scrape_items(spark, data_dir, *WEB_DIRECTORY_RULES.fields[2:])


def join_text_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's full text, to show what the field selectors miss."""
    return _scrape_items(spark, data_dir, ItemField("item_text"))
