"""Extract lines and records from decoded pages. This module performs no writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import first_match
from rollbook.operators.lines import (
    classify_lines,
    drop_noise,
    map_lines_to_fields,
    split_lines,
    strip_lines,
)
from rollbook.operators.pages import good_pages, pages_in_order
from rollbook.operators.records import (
    assemble_records,
    fill_defaults,
    aggregate_blocks,
    is_complete,
    assign_record_numbers,
)
from rollbook.operators.repairs import repair_and_classify
from rollbook.presets import PRINTED_DIRECTORY_RULES
from rollbook.rules import RepairRules, TextRules


def get_stripped_lines(pages: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the stripped lines of all valid, deduplicated pages."""
    return strip_lines(split_lines(good_pages(pages, key)))


def get_cleaned_lines(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES, key: str = "doc_id"
) -> DataFrame:
    """Return the stripped lines that are not noise."""
    return drop_noise(get_stripped_lines(pages, key), rules)


def get_classified_lines(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES, key: str = "doc_id"
) -> DataFrame:
    """Return the cleaned lines with their `line_type` and `is_start`."""
    return classify_lines(get_cleaned_lines(pages, rules, key), rules)


def _get_ordered_cleaned_lines(
    pages: DataFrame, rules: TextRules, key: str
) -> DataFrame:
    return drop_noise(strip_lines(split_lines(pages_in_order(pages, key))), rules)


def get_record_lines(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES, key: str = "doc_id"
) -> DataFrame:
    """Return the lines from each document's first start line onward, with their `record_no`, `field` and `value`."""
    return map_lines_to_fields(
        assign_record_numbers(
            classify_lines(_get_ordered_cleaned_lines(pages, rules, key), rules), key
        ),
        rules,
    )


def get_partial_records(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES, key: str = "doc_id"
) -> DataFrame:
    """Return the partial records of each page block, each with its cleaned line count as `lines`."""
    lines = map_lines_to_fields(
        classify_lines(_get_ordered_cleaned_lines(pages, rules, key), rules), rules
    )
    return aggregate_blocks(lines, rules, key, count_lines=True)


def get_assembled_records(
    pages: DataFrame,
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    key: str = "doc_id",
    repairs: RepairRules | None = None,
) -> DataFrame:
    """Return all records before defaults are applied. Fields that no line sets are null."""
    lines = _get_ordered_cleaned_lines(pages, rules, key)
    classified = (
        repair_and_classify(lines, rules, repairs, key)
        if repairs
        else classify_lines(lines, rules)
    )
    return assemble_records(map_lines_to_fields(classified, rules), rules, key)


def all_records(
    pages: DataFrame,
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    key: str = "doc_id",
    repairs: RepairRules | None = None,
) -> DataFrame:
    """Return all records, including incomplete ones, each with the position of its first line."""
    return fill_defaults(get_assembled_records(pages, rules, key, repairs), rules)


def extract_records(
    pages: DataFrame,
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    key: str = "doc_id",
    repairs: RepairRules | None = None,
) -> DataFrame:
    """Return the complete records of each document. Rejected records leave gaps in `record_no`.

    Wrapped and concatenated lines are left as is unless `repairs` is provided.
    """
    return (
        all_records(pages, rules, key, repairs)
        .filter(is_complete(rules))
        .select(key, "record_no", *rules.fields)
    )


def get_incomplete_records(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES, key: str = "doc_id"
) -> DataFrame:
    """Return the records that `extract_records` rejects, with a `reason` naming the first missing required field."""
    reason_codes = {
        field: "no_name" if field == rules.name_field else f"no_{field}"
        for field in rules.required
    }
    reason = first_match(
        (F.col(field) == "", code) for field, code in reason_codes.items()
    ).alias("reason")
    rejected = all_records(pages, rules, key).filter(~is_complete(rules))
    return rejected.select(
        key, "record_no", reason, "page_no", "line_no", *rules.line_fields
    )
