"""Line-level transforms: split, clean, classify and map to fields. None of them triggers a shuffle."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import any_of, first_match, strip, strip_label
from rollbook.rules import UNKNOWN_LINE_TYPE, TextRules

LINE_POSITION_EXPR = "(shiftleft(CAST(page_no AS BIGINT), 32) + line_no)"
"""SQL expression that packs `page_no` and `line_no` into `place`, a single sort key for reading order."""

PAGE_AND_LINE_EXPRS = (
    "CAST(shiftright(place, 32) AS INT) AS page_no",
    f"CAST(place & {2**32 - 1} AS INT) AS line_no",
)
"""SQL expressions that unpack `place` into `page_no` and `line_no`."""


def split_lines(pages: DataFrame) -> DataFrame:
    """Split `text` on LF and replace it with one row per `line`, with a 1-based `line_no`."""
    exploded_df = pages.selectExpr(
        "* EXCEPT (text)", "posexplode(split(text, chr(10))) AS (_index, line)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (_index, line)", "_index + 1 AS line_no", "line"
    )


def strip_lines(lines: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from `line`."""
    # The generator blocks predicate pushdown, which would otherwise repeat the strip expression in every rule.
    return lines.withColumn("line", F.explode(F.array(strip(F.col("line")))))


def is_noise(line: Column, rules: TextRules) -> Column:
    """Return whether the stripped line matches any noise rule."""
    return any_of(rule.test(line) for rule in rules.noise)


def get_noise_reason(line: Column, rules: TextRules) -> Column:
    """Return the name of the first noise rule that matches the stripped line, or null if none does."""
    return first_match((rule.test(line), rule.name) for rule in rules.noise)


def line_type(line: Column, rules: TextRules) -> Column:
    """Return the name of the first line rule that matches the stripped line."""
    return first_match(
        ((rule.test(line), rule.name) for rule in rules.lines), UNKNOWN_LINE_TYPE
    )


def count_kept_lines(text: Column, rules: TextRules) -> Column:
    """Count the non-noise lines of a page without exploding them into rows."""
    stripped_lines = F.transform(F.split(text, "\n"), strip)
    return F.array_size(F.filter(stripped_lines, lambda line: ~is_noise(line, rules)))


def drop_noise(lines: DataFrame, rules: TextRules) -> DataFrame:
    """Drop the stripped lines that match a noise rule."""
    return lines.filter(_build_rule_expressions(rules)["is_kept"])


def classify_lines(lines: DataFrame, rules: TextRules) -> DataFrame:
    """Add `line_type` and the `is_start` flag, which marks the first line of a record."""
    return flag_record_starts(
        lines.withColumn("line_type", _build_rule_expressions(rules)["line_type"]),
        rules,
    )


def flag_record_starts(lines: DataFrame, rules: TextRules) -> DataFrame:
    """Add `is_start` to lines that already have a `line_type`."""
    return lines.withColumn("is_start", _build_rule_expressions(rules)["is_start"])


def map_lines_to_fields(lines: DataFrame, rules: TextRules) -> DataFrame:
    """Add the target `field` and `value` of each classified line; both are null if it maps to no field."""
    expressions = _build_rule_expressions(rules)
    return lines.withColumns(
        {"field": expressions["field"], "value": expressions["value"]}
    )


@lru_cache(maxsize=16)
def _build_rule_expressions(rules: TextRules) -> dict[str, Column]:
    """Build the column expressions for a rule set. Cached because every Column operation is a JVM call."""
    line = F.col("line")
    type_col = F.col("line_type")
    is_start = F.col("is_start")
    field_mappings = [(is_start, rules.name_field, line)] + [
        (
            type_col == rule.name,
            rule.field,
            strip_label(line, rule.label) if rule.label else line,
        )
        for rule in rules.lines
        if rule.field
    ]
    return {
        "is_kept": ~is_noise(line, rules),
        "line_type": line_type(line, rules),
        "is_start": (type_col == UNKNOWN_LINE_TYPE) & rules.opens_record(line),
        "field": first_match(
            (condition, field) for condition, field, _ in field_mappings
        ),
        "value": first_match(
            (condition, value) for condition, _, value in field_mappings
        ),
    }
