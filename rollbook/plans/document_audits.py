"""Data quality reports for document delivery and extraction."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from rollbook.operators.lines import (
    LINE_POSITION_EXPR,
    PAGE_AND_LINE_EXPRS,
    classify_lines,
    drop_noise,
    map_lines_to_fields,
    split_lines,
    strip_lines,
)
from rollbook.operators.ordered import SPLIT_COLUMN, Ordering
from rollbook.operators.pages import is_valid_page, pages_in_order
from rollbook.operators.partitioning import look_up
from rollbook.operators.records import (
    fill_defaults,
    is_complete,
    lines_form_complete_record,
    get_line_ordering,
    assign_record_numbers,
    merge_block_records,
)
from rollbook.plans.extraction import (
    extract_records,
    get_partial_records,
    get_record_lines,
)
from rollbook.presets import PRINTED_DIRECTORY_RULES
from rollbook.rules import TextRules
from rollbook.workspace import materialize

STAGE_COUNT_COLUMNS = (
    "good_pages",
    "failed_pages",
    "raw_lines",
    "kept_lines",
    "records_opened",
    "records_kept",
)

# Matches the banner that states how many schools a printout lists.
_RESULT_BANNER_PATTERN = r"^(?:Showing )?([0-9]{1,9}) Results\z"


def stage_counts(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES, key: str = "doc_id"
) -> DataFrame:
    """Count each document's pages, lines and records per stage (`STAGE_COUNT_COLUMNS`), cleaning its text only once."""
    valid_text = F.when(is_valid_page(), F.col("text"))
    per_page = pages.select(
        key,
        "page_no",
        is_valid_page().cast("int").alias("good_pages"),
        (~is_valid_page()).cast("int").alias("failed_pages"),
        F.array_size(F.split(valid_text, "\n")).alias("raw_lines"),
    )
    partial_records = get_partial_records(pages, rules, key)
    per_record = fill_defaults(
        merge_block_records(partial_records, rules, key), rules
    ).select(
        key,
        F.expr("CAST(record_no > 0 AS INT) AS records_opened"),
        is_complete(rules).cast("int").alias("records_kept"),
    )
    return (
        per_page.distinct()
        .unionByName(
            partial_records.select(key, F.col("lines").alias("kept_lines")),
            allowMissingColumns=True,
        )
        .unionByName(per_record, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            *[F.zeroifnull(F.sum(stage)).alias(stage) for stage in STAGE_COUNT_COLUMNS]
        )
    )


def observe_totals(counts: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts documents and sums any `STAGE_COUNT_COLUMNS` present on the first action."""
    sums = [
        F.zeroifnull(F.sum(stage)).alias(stage)
        for stage in STAGE_COUNT_COLUMNS
        if stage in counts.columns
    ]
    observation = Observation()
    return (
        counts.observe(observation, F.count("*").alias("documents"), *sums),
        observation,
    )


def audit_page_delivery(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Check each document for pages that are missing, failed, duplicated or beyond the catalogue's page count."""
    # The first gap is either page 1 or directly follows a delivered page, so only those page numbers need a row.
    page_numbers = (
        pages.select(
            "doc_id",
            "page_no",
            (~is_valid_page()).alias("failed"),
            F.explode(F.lit([0, 1])).alias("step"),
        )
        .groupBy("doc_id", F.expr("CAST(page_no AS BIGINT) + step AS page_no"))
        .agg(
            F.expr("count_if(step = 0) AS deliveries"),
            F.expr("any(step = 0 AND failed) AS failed"),
        )
    )
    expected = catalogue.selectExpr(
        "doc_id", "page_count AS expected_pages", "true AS catalogued"
    )
    documents = (
        page_numbers.join(expected, "doc_id", "left")
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("doc_id", "expected_pages", "catalogued")
        .agg(
            F.expr("count_if(deliveries > 0) AS received_pages"),
            F.expr("zeroifnull(sum(deliveries)) AS received_rows"),
            F.expr("count_if(failed) AS failed_pages"),
            F.expr(
                "count_if(deliveries > 0 AND page_no BETWEEN 1 AND coalesce(expected_pages, page_no)) AS in_range"
            ),
            F.expr("max(page_no) FILTER (WHERE deliveries > 0) AS highest_page"),
            F.expr(
                """IF(any(page_no = 1 AND deliveries > 0),
                      min(page_no) FILTER (WHERE deliveries = 0 AND page_no > 1), 1) AS first_gap"""
            ),
        )
        .withColumn(
            "last_page", F.expr("greatest(coalesce(expected_pages, highest_page), 0)")
        )
    )
    return documents.selectExpr(
        "doc_id",
        "expected_pages",
        "received_pages",
        "received_rows - received_pages AS repeated_rows",
        "failed_pages",
        "last_page - in_range AS missing_pages",
        "CAST(IF(first_gap <= last_page, first_gap, NULL) AS INT) AS first_missing_page",
        """CASE WHEN catalogued IS NULL THEN 'uncatalogued'
                WHEN received_pages = 0 THEN 'undelivered'
                WHEN last_page > in_range OR failed_pages > 0 THEN 'incomplete'
                WHEN highest_page > expected_pages THEN 'surplus'
                ELSE 'complete' END AS status""",
    )


def compare_banner_counts(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Compare the count in each document's first result banner with the number of records extracted."""
    banner_pages = pages.filter(
        is_valid_page() & F.col("text").contains(" Results")
    ).select("doc_id", "page_no", "text")
    banner_count = (
        F.regexp_extract("line", _RESULT_BANNER_PATTERN, 1)
        .cast("long")
        .alias("announced")
    )
    banners = strip_lines(split_lines(banner_pages)).filter(
        F.col("line").rlike(_RESULT_BANNER_PATTERN)
    )
    return (
        pages.select("doc_id")
        .unionByName(
            banners.select(
                "doc_id", banner_count, F.expr(LINE_POSITION_EXPR).alias("place")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            extract_records(pages, rules).select("doc_id", "record_no"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            F.min_by("announced", "place").alias("announced"),
            F.count("record_no").alias("extracted"),
        )
        .withColumn("shortfall", F.expr("announced - extracted"))
    )


def find_conflicting_fields(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Find fields of complete records with conflicting values, which indicate an undetected name or a spurious line.

    Empty values before the first non-empty one, such as a label above its value, are ignored.
    Records are checked in the tasks that read their page blocks, so parallelism scales with the table size.
    Only the first and last record in each block of a split document are shuffled to combine their fragments.
    """
    candidates = materialize(
        _collect_conflict_candidates(get_record_lines(pages, rules), rules)
    )
    within_blocks = _aggregate_assignments_within_blocks(
        candidates.filter("NOT at_border")
    )
    across_blocks = _aggregate_assignments_across_blocks(
        candidates.filter("at_border"), rules
    )
    return within_blocks.unionByName(across_blocks).filter("distinct_values > 1")


def _collect_conflict_candidates(lines: DataFrame, rules: TextRules) -> DataFrame:
    """Collect into `own` the field lines of records in which a non-empty field may be overwritten, without a shuffle.

    A record flagged `at_border` may span several blocks and has one row per block. All other
    returned records are complete and contained in a single block.
    """
    block_keys = get_line_ordering("doc_id").block_keys
    block_window = Window.partitionBy(*block_keys)
    is_first_or_last = F.col("record_no").isin(
        F.min("record_no").over(block_window), F.max("record_no").over(block_window)
    )
    has_overwritten_field = F.expr(
        "exists(own, a -> a.value != '' AND exists(own, b -> b.field = a.field AND b > a))"
    )
    field_lines = F.expr(
        f"collect_list(struct({LINE_POSITION_EXPR} AS place, field, value)) AS own"
    )
    return (
        lines.filter("field IS NOT NULL")
        .groupBy(*block_keys, SPLIT_COLUMN, "record_no")
        .agg(field_lines, lines_form_complete_record(rules).alias("is_kept"))
        .withColumn("at_border", F.isnotnull(SPLIT_COLUMN) & is_first_or_last)
        .filter(F.col("at_border") | (F.col("is_kept") & has_overwritten_field))
        .select("doc_id", "record_no", "at_border", "own")
    )


def _aggregate_assignments_within_blocks(records: DataFrame) -> DataFrame:
    """Summarize the assignments to each field of single-block records, using only row-level operations."""
    return (
        records.selectExpr("*", "explode(array_distinct(own.field)) AS field")
        .withColumn(
            "own", F.expr("sort_array(filter(own, line -> line.field = field))")
        )
        .withColumn(
            "first_filled",
            F.expr("array_min(filter(own, line -> line.value != '').place)"),
        )
        .withColumn(
            "counted", F.expr("filter(own, line -> line.place >= first_filled).value")
        )
        .selectExpr(
            "doc_id",
            "record_no",
            "field",
            "bigint(size(counted)) AS assignments",
            "bigint(size(array_distinct(counted))) AS distinct_values",
            "try_element_at(counted, 1) AS earliest_value",
            "try_element_at(counted, -1) AS kept_value",
        )
    )


def _aggregate_assignments_across_blocks(
    fragments: DataFrame, rules: TextRules
) -> DataFrame:
    """Summarize the assignments to overwritten fields of complete records that span any number of blocks."""
    record_keys = ["doc_id", "record_no"]
    field_keys = ["doc_id", "record_no", "field"]
    lines = fragments.select(*record_keys, F.inline("own")).selectExpr(
        "*", *PAGE_AND_LINE_EXPRS
    )

    def get_assignment_span(field: str) -> Column:
        position = F.when(F.col("field") == field, F.col("place"))
        first_non_empty = F.min(F.when(F.expr("value != ''"), position))
        return F.struct(
            F.lit(field).alias("field"),
            first_non_empty.alias("first_filled"),
            F.max(position).alias("last"),
        )

    overwritten_fields = (
        lines.groupBy(*record_keys)
        .agg(
            lines_form_complete_record(rules).alias("is_kept"),
            F.array(*map(get_assignment_span, rules.line_fields)).alias("spans"),
        )
        .filter("is_kept")
        .select(*record_keys, F.inline("spans"))
        .filter("last > first_filled")
    )
    return (
        look_up(lines, overwritten_fields, field_keys, "inner")
        .filter("place >= first_filled")
        .groupBy(*field_keys)
        .agg(
            F.count("*").alias("assignments"),
            F.count_distinct("value").alias("distinct_values"),
            F.min_by("value", "place").alias("earliest_value"),
            F.max_by("value", "place").alias("kept_value"),
        )
    )


def find_multi_page_records(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Return the complete records that span a page break. A record with `skipped_pages` may mix two schools."""
    # The difference between the page number and the running count of valid pages grows only where pages are missing.
    page_ordering = Ordering(("doc_id",), ("page_no",))
    numbered_pages = page_ordering.running_total(
        pages_in_order(pages), "good_so_far", F.lit(1)
    )
    lines = map_lines_to_fields(
        assign_record_numbers(
            classify_lines(
                drop_noise(strip_lines(split_lines(numbered_pages)), rules), rules
            )
        ),
        rules,
    )
    record_page_window = Window.partitionBy(
        *page_ordering.block_keys, "page_no", "record_no"
    )
    lines = lines.filter("field IS NOT NULL").withColumn(
        "page_lines", F.count("*").over(record_page_window)
    )
    spans = lines.groupBy("doc_id", "record_no").agg(
        F.min_by("value", F.expr(LINE_POSITION_EXPR)).alias(rules.name_field),
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
        F.expr("count(*) - min_by(page_lines, page_no) AS lines_after_break"),
        F.expr(
            "max(page_no - good_so_far) - min(page_no - good_so_far) AS skipped_pages"
        ),
        lines_form_complete_record(rules).alias("is_kept"),
    )
    return spans.filter("is_kept AND last_page > first_page").drop("is_kept")
