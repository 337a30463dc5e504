"""Aggregate field-mapped lines into records.

A record runs from one start line to the next and can span pages but never documents.
Lines arrive partitioned by `pages.pages_in_order` and are aggregated within those partitions. For a
document that is split into blocks, one boundary row per block then holds the number of records
before the block and the values that later blocks add to its last record. Boundary rows and records
are derived from the same partial aggregate, so each line is classified and aggregated only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import all_of, is_non_empty
from rollbook.operators.lines import LINE_POSITION_EXPR, PAGE_AND_LINE_EXPRS
from rollbook.operators.ordered import BLOCK_COLUMN, SPLIT_COLUMN, Ordering
from rollbook.rules import TextRules


def get_line_ordering(key: str) -> Ordering:
    """Return the ordering of lines within each document identified by `key`."""
    return Ordering((key,), ("page_no", "line_no"))


def assign_record_numbers(lines: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `record_no`, the running count of start lines, and drop the lines before the first start line."""
    numbered = get_line_ordering(key).running_total(
        lines, "record_no", F.expr("CAST(is_start AS INT)")
    )
    return numbered.filter("record_no > 0")


def aggregate_within_parts(
    lines: DataFrame,
    rules: TextRules,
    partition_cols: Sequence[str],
    count_lines: bool = False,
) -> DataFrame:
    """Aggregate each partition's lines into one row per `record_no`, with its first line's position as `place`.

    Lines before a partition's first start line form record 0. Lines that set no field are
    included only with `count_lines`, which adds the total line count as `lines`.
    """
    partition_sql = ", ".join(f"`{name}`" for name in partition_cols)
    running_window = f"PARTITION BY {partition_sql} ORDER BY page_no, line_no ROWS UNBOUNDED PRECEDING"
    last_values = [
        f"max_by(value, IF(field = '{name}', {LINE_POSITION_EXPR}, NULL)) AS {name}"
        for name in rules.line_fields
    ]
    count_exprs = ["count(*) AS lines"] if count_lines else []
    return (
        lines.selectExpr(
            "*", f"count_if(is_start) OVER ({running_window}) AS record_no"
        )
        .filter(F.isnotnull("field") | count_lines)
        .groupBy(*partition_cols, "record_no")
        .agg(
            F.expr(f"min({LINE_POSITION_EXPR}) AS place"),
            *map(F.expr, last_values + count_exprs),
        )
    )


def assemble_records(
    lines: DataFrame, rules: TextRules, key: str = "doc_id"
) -> DataFrame:
    """Return one row per record, including incomplete ones. Each field takes its last value, or null if unset.

    `page_no` and `line_no` locate the record's first line. Fields that precede the first
    start line are collected in a record with `record_no` 0.
    """
    return merge_block_records(aggregate_blocks(lines, rules, key), rules, key)


def aggregate_blocks(
    lines: DataFrame, rules: TextRules, key: str = "doc_id", count_lines: bool = False
) -> DataFrame:
    """Run `aggregate_within_parts` per block, followed by one shuffle that all consumers in a query reuse."""
    partial_records = aggregate_within_parts(
        lines, rules, [key, BLOCK_COLUMN, SPLIT_COLUMN], count_lines
    )
    payload = F.struct(
        *[name for name in partial_records.columns if name not in (key, BLOCK_COLUMN)]
    )
    # Spark would optimize away a shuffle on the keys in their current order, and it reuses an exchange only if its
    # plan is the same for all consumers. The generator stops their filters and projections from being pushed below it.
    return partial_records.repartition(BLOCK_COLUMN, key).select(
        key, BLOCK_COLUMN, F.inline(F.array(payload))
    )


def merge_block_records(
    partial_records: DataFrame, rules: TextRules, key: str = "doc_id"
) -> DataFrame:
    """Merge the partial records from `aggregate_blocks` into whole records, as returned by `assemble_records`."""
    fields = rules.line_fields
    return (
        get_line_ordering(key)
        .join_summaries(
            partial_records,
            _resolve_block_boundaries(
                partial_records.filter(SPLIT_COLUMN), key, fields
            ),
        )
        .filter("record_no > 0 OR _offset IS NULL")
        .selectExpr(
            f"`{key}`",
            "record_no + coalesce(_offset, 0) AS record_no",
            *PAGE_AND_LINE_EXPRS,
            *[
                f"coalesce(IF(record_no = _opened, _rest.{name}, NULL), {name}) AS {name}"
                for name in fields
            ],
        )
    )


def _resolve_block_boundaries(
    partial_records: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one boundary row per block.

    `_opened` counts the records that start in the block, `_offset` counts those that start in
    earlier blocks, and `_rest` holds the values that later blocks add to its last record.

    The offset is null in a document's first block. In any other block, record 0 continues a record
    from an earlier block, and blocks with equal offsets continue the same record.
    """
    block_window = f"PARTITION BY `{key}` ORDER BY {BLOCK_COLUMN}"
    record_window = f"PARTITION BY `{key}`, _offset"
    continued_values = [
        f"max_by({name}, nvl2({name}, {BLOCK_COLUMN}, NULL)) OVER ({record_window}) AS {name}"
        for name in fields
    ]
    leading_values = [
        F.expr(f"max(IF(record_no = 0, {name}, NULL)) AS {name}") for name in fields
    ]
    return (
        partial_records.groupBy(key, BLOCK_COLUMN)
        .agg(F.expr("max(record_no) AS _opened"), *leading_values)
        .selectExpr(
            "*",
            f"sum(_opened) OVER ({block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _offset",
        )
        .selectExpr("*", f"struct({', '.join(continued_values)}) AS _continued")
        .selectExpr(
            f"`{key}`",
            BLOCK_COLUMN,
            "_opened",
            "_offset",
            f"lead(_continued) OVER ({block_window}) AS _rest",
        )
    )


def fill_defaults(records: DataFrame, rules: TextRules) -> DataFrame:
    """Fill null and missing fields with their default, which is `''` unless the rules specify another."""
    defaults = dict(rules.defaults)
    existing_columns = set(records.columns)

    def value_or_default(field: str) -> Column:
        default = F.lit(defaults.get(field, ""))
        return F.ifnull(field, default) if field in existing_columns else default

    return records.withColumns(
        {field: value_or_default(field) for field in rules.fields}
    )


def is_complete(rules: TextRules) -> Column:
    """Return a predicate that is true when every required field of a record is non-empty."""
    return all_of(is_non_empty(field) for field in rules.required)


def lines_form_complete_record(rules: TextRules) -> Column:
    """Return an aggregate expression that is true when a record's field-mapped lines form a complete record."""
    defaults = dict(rules.defaults)
    non_empty_template = "coalesce(max_by(value != '', IF(field = '{}', {}, NULL)), {})"
    return all_of(
        F.expr(
            non_empty_template.format(
                name, LINE_POSITION_EXPR, bool(defaults.get(name))
            )
        )
        for name in rules.required
    )


def reorder_columns(df: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Move the `leading_columns` that exist to the front, in the given order, followed by the remaining columns."""
    existing_columns = df.columns
    ordered = [name for name in leading_columns if name in existing_columns] + [
        name for name in existing_columns if name not in leading_columns
    ]
    return df.select(*["`" + name.replace("`", "``") + "`" for name in ordered])
