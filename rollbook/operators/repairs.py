"""Repair cleaned lines that were wrapped during printing or concatenated during decoding."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import to_java_regex, matches_fully
from rollbook.operators.lines import flag_record_starts, line_type
from rollbook.operators.ordered import BLOCK_COLUMN, SPLIT_COLUMN
from rollbook.operators.records import get_line_ordering
from rollbook.rules import UNKNOWN_LINE_TYPE, RepairRules, TextRules

# Detecting a wrapped name takes three lines, each of which may have been merged from two.
_CONTEXT_LINES = 6


def repair_and_classify(
    lines: DataFrame, rules: TextRules, repair_rules: RepairRules, key: str = "doc_id"
) -> DataFrame:
    """Like `lines.classify_lines`, but first strip concatenated suffixes, then merge wrapped links, then wrapped names.

    A merged line keeps the position of its first fragment. The fragments may be on different pages.
    """
    lines = _with_context_lines(lines, key)
    # SPLIT_COLUMN is determined by the block. Partitioning by it lets filters on it be pushed below the windows.
    over_clause = f"OVER (PARTITION BY `{key}`, {BLOCK_COLUMN}, {SPLIT_COLUMN} ORDER BY page_no, line_no)"
    line = F.col("line")
    computed_type = line_type(line, rules)
    updated_type = (
        F.when(F.col("_is_head"), computed_type)
        .otherwise(F.col("line_type"))
        .alias("line_type")
    )

    def merge_wrapped_lines(
        flagged: DataFrame, is_head: str, is_tail: str, separator: str
    ) -> DataFrame:
        return (
            flagged.selectExpr(
                "*",
                f"{is_head} AS _is_head",
                f"{is_tail} AS _is_tail",
                f"lead(line) {over_clause} AS _next",
            )
            .filter("_is_tail IS NOT TRUE")
            .withColumn(
                "line",
                F.expr(f"IF(_is_head, concat(line, '{separator}', _next), line)"),
            )
            .select(*lines.columns, updated_type)
        )

    suffix_pattern = to_java_regex(
        rf"({repair_rules.glued_after}){re.escape(repair_rules.glued_word)}\Z"
    )
    without_suffix = F.when(
        line.endswith(repair_rules.glued_word),
        F.regexp_replace(line, suffix_pattern, "$1"),
    ).otherwise(line)
    classified = lines.withColumn("line", without_suffix).withColumn(
        "line_type", computed_type
    )

    is_wrapped_link = line.endswith("-") & F.col("line_type").isin(
        *repair_rules.link_types
    )
    links_flagged = classified.withColumns(
        {
            "_is_cut": is_wrapped_link,
            "_fits": matches_fully(line, repair_rules.link_tail),
        }
    )
    links_merged = merge_wrapped_lines(
        links_flagged,
        f"_is_cut AND lead(_fits) {over_clause}",
        f"_fits AND lag(_is_cut) {over_clause}",
        "",
    )

    names_flagged = links_merged.selectExpr(
        "*",
        f"line_type = '{UNKNOWN_LINE_TYPE}' AND length(line) >= {repair_rules.wrap_width} AS _is_cut",
        f"line_type = '{UNKNOWN_LINE_TYPE}' AS _fits",
        f"line_type = '{repair_rules.after_name_type}' AS _follows_name",
    )
    names_merged = merge_wrapped_lines(
        names_flagged,
        f"_is_cut AND lead(_fits) {over_clause} AND lead(_follows_name, 2) {over_clause}",
        f"lag(_is_cut) {over_clause} AND _fits AND lead(_follows_name) {over_clause}",
        " ",
    )
    return flag_record_starts(
        names_merged.filter("NOT _borrowed").drop("_borrowed"), rules
    )


def _with_context_lines(lines: DataFrame, key: str) -> DataFrame:
    """Pad each block of a split document with copies of the lines just before and after it, flagged `_borrowed`."""
    context_size = _CONTEXT_LINES
    block_window = f"PARTITION BY `{key}` ORDER BY {BLOCK_COLUMN}"

    def take_first(array_expr: str) -> str:
        return f"slice(sort_array({array_expr}), 1, {context_size})"

    def take_last(array_expr: str) -> str:
        return f"slice(sort_array({array_expr}, false), 1, {context_size})"

    block_lines = "collect_list(struct(page_no, line_no, line))"
    preceding_lines = take_last(
        f"flatten(collect_list(tail) OVER ({block_window} ROWS BETWEEN {context_size} PRECEDING AND 1 PRECEDING))"
    )
    following_lines = take_first(
        f"flatten(collect_list(head) OVER ({block_window} ROWS BETWEEN 1 FOLLOWING AND {context_size} FOLLOWING))"
    )
    block_context = (
        lines.filter(SPLIT_COLUMN)
        .groupBy(key, BLOCK_COLUMN)
        .agg(
            F.expr(f"{take_first(block_lines)} AS head"),
            F.expr(f"{take_last(block_lines)} AS tail"),
        )
        .selectExpr(
            f"`{key}`",
            BLOCK_COLUMN,
            "head[0] AS _first",
            f"concat(array(head[0]), {preceding_lines}, {following_lines}) AS _company",
        )
    )
    # Explode the context lines from the block's first line, so the block's own lines need no shuffle.
    is_first = "page_no = _first.page_no AND line_no = _first.line_no"
    lines_to_explode = (
        f"IF({is_first}, _company, array(struct(page_no, line_no, line)))"
    )
    return (
        get_line_ordering(key)
        .join_summaries(lines, block_context)
        .selectExpr(
            f"`{key}`",
            BLOCK_COLUMN,
            SPLIT_COLUMN,
            f"posexplode({lines_to_explode}) AS (_index, _line)",
        )
        .selectExpr(
            f"`{key}`", BLOCK_COLUMN, SPLIT_COLUMN, "_line.*", "_index > 0 AS _borrowed"
        )
    )
