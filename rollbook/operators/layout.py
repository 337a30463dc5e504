"""Reconstruct the reading order of a page from its text positions.

Browsers draw glyphs one at a time, often without spaces, and side by side in several columns.
Text runs are grouped into rows by baseline and into phrases by the horizontal gaps between them.
A left edge that many phrases share and few cross starts a column, unless most of those phrases are details,
such as phone numbers beside names, which belong to the entries on their left. Every step operates
within a page, so input that is already partitioned by page is not shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RUN_COLUMNS = ("drawn", "left", "right", "baseline", "size", "text")

# Phrase kinds that affect the layout. Any other kind is treated as part of an entry's main text.
# A fragment matches no rule and starts no record: it is the end of a wrapped name or, if indented, an unknown detail.
NOISE = "noise"
NAME = "name"
DETAIL = "detail"
FRAGMENT = "fragment"

# Distances as multiples of the font size.
_BASELINE_GAP = 0.05
_LINE_GAP = 0.5
_WORD_GAP = 0.15
_PHRASE_GAP = 1.2
_INDENT_THRESHOLD = 3

# Left edges within this many points are treated as the same edge.
_EDGE_TOLERANCE = 2
# Minimum number of phrases starting at a column edge per phrase crossing it, such as a header or footer.
_STARTS_PER_CROSSING = 3
# Above this ratio of details to other phrases, an edge is assumed to hold only details, some of them malformed.
_DETAILS_PER_LEADER = 2


def assemble_text_in_reading_order(
    runs: DataFrame, classify_phrase: Callable[[Column], Column]
) -> DataFrame:
    """Concatenate the output of `glyphs.extract_text_runs` into each page's `text`, by column, with LF between lines.

    `classify_phrase` maps a phrase's text to its kind. The non-run columns must identify the page.
    A page without runs has the text `''`.
    """
    page_keys = [name for name in runs.columns if name not in _RUN_COLUMNS]
    phrases = _merge_runs_into_phrases(runs, page_keys).withColumn(
        "kind", classify_phrase(F.col("text"))
    )
    column_keys = [*page_keys, "column_edge"]
    df = _with_row_numbers(
        _with_column_edges(phrases, page_keys), column_keys, _LINE_GAP
    )
    margin = F.min(F.when(F.col("kind") != NOISE, F.col("left"))).over(
        Window.partitionBy(*column_keys)
    )
    kind_by_indent = F.when(
        F.col("left") - margin > _INDENT_THRESHOLD * F.col("size"), DETAIL
    ).otherwise(NAME)
    df = df.withColumn(
        "kind",
        F.when(F.col("kind") == FRAGMENT, kind_by_indent).otherwise(F.col("kind")),
    )

    # Each detail gets its own line. A detail beside a name is ordered after the full name, which may wrap.
    is_detail = F.col("kind") == DETAIL
    df = df.withColumn(
        "has_name",
        F.bool_or(F.col("kind") == NAME).over(
            Window.partitionBy(*column_keys, "row_no")
        ),
    )
    row_after_name = F.min(F.expr("IF(has_name, NULL, row_no)")).over(
        Window.partitionBy(*column_keys).orderBy(F.desc("row_no"))
    )
    sort_key = F.when(
        is_detail, F.ifnull(row_after_name, F.lit(float("inf")))
    ).otherwise(F.col("row_no"))
    keyed_df = df.withColumns(
        {"read_at": sort_key, "aside": F.when(is_detail, F.struct("row_no", "left"))}
    )
    lines = keyed_df.groupBy(*column_keys, "read_at", "aside").agg(
        _join_text(" ", "left")
    )
    return lines.groupBy(*page_keys).agg(
        _join_text("\n", "column_edge", "read_at", "aside")
    )


def _join_text(separator: str, *order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "text")))["text"], separator
    ).alias("text")


def _with_row_numbers(
    df: DataFrame, partition_keys: Sequence[str], max_gap: float
) -> DataFrame:
    """Add `row_no`, which increments top to bottom wherever the baseline drops by more than `max_gap` font sizes."""
    top_to_bottom = Window.partitionBy(*partition_keys).orderBy(
        F.desc("baseline"), F.desc("size")
    )
    gaps_df = df.withColumn(
        "drop", F.lag("baseline").over(top_to_bottom) - F.col("baseline")
    )
    return gaps_df.withColumn(
        "row_no", F.count_if(F.expr(f"drop > {max_gap} * size")).over(top_to_bottom)
    )


def _merge_runs_into_phrases(runs: DataFrame, page_keys: Sequence[str]) -> DataFrame:
    """Merge nearby runs on the same baseline, using a tight tolerance because adjacent columns may be staggered."""
    row_window = Window.partitionBy(*page_keys, "row_no").orderBy("left", "drawn")
    prev_right = F.max("right").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    needs_space = f"gap BETWEEN {_WORD_GAP} AND {_PHRASE_GAP} AND NOT (endswith(before, ' ') OR startswith(text, ' '))"
    return (
        _with_row_numbers(runs, page_keys, _BASELINE_GAP)
        .withColumns(
            {
                "gap": F.try_divide(F.col("left") - prev_right, "size"),
                "before": F.lag("text").over(row_window),
            }
        )
        .withColumns(
            {
                "phrase_no": F.count_if(F.expr(f"gap > {_PHRASE_GAP}")).over(
                    row_window
                ),
                "text": F.expr(f"IF({needs_space}, ' ' || text, text)"),
            }
        )
        .groupBy(*page_keys, "row_no", "phrase_no")
        .agg(
            F.min("left").alias("left"),
            *[F.max(name).alias(name) for name in ("right", "baseline", "size")],
            _join_text("", "left", "drawn"),
        )
    )


def _with_column_edges(phrases: DataFrame, page_keys: Sequence[str]) -> DataFrame:
    """Assign each phrase its `column_edge`, using a left-to-right sweep line over the phrase endpoints."""
    sweep_window = Window.partitionBy(*page_keys).orderBy("x")
    is_start = F.expr("step = 1")
    is_content = F.col("kind") != NOISE
    is_detail = F.col("kind") == DETAIL
    is_content_start = is_start & is_content
    edge_window = sweep_window.rangeBetween(0, _EDGE_TOLERANCE)
    crossing_count = F.sum(F.when(is_content, F.col("step"))).over(
        sweep_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    recent_starts = F.count_if(is_content_start).over(
        sweep_window.rangeBetween(-_EDGE_TOLERANCE, -1)
    )
    is_shared = (
        F.count_if(is_content_start).over(edge_window)
        >= F.zeroifnull(crossing_count) * _STARTS_PER_CROSSING
    )
    main_text_count = F.count_if(
        is_content_start & ~F.col("kind").isin(DETAIL, FRAGMENT)
    ).over(edge_window)
    is_main_edge = main_text_count * _DETAILS_PER_LEADER >= F.greatest(
        F.count_if(is_content_start & is_detail).over(edge_window), F.lit(1)
    )
    endpoints = phrases.selectExpr(
        "*", "stack(2, floor(left), 1, ceil(right), -1) AS (x, step)"
    ).withColumns(
        {
            "is_edge": is_content_start & (recent_starts == 0) & is_shared,
            "leads": is_main_edge,
        }
    )
    # If most details are stacked below their names, a details-only edge is an entry continuing in a new column.
    is_stacked = (
        F.avg(F.when(is_content_start & is_detail, F.col("leads").cast("int"))).over(
            Window.partitionBy(*page_keys)
        )
        > 0.5
    )
    edges_df = endpoints.withColumn(
        "column_edge",
        F.when(F.col("is_edge") & (F.col("leads") | is_stacked), F.col("x")),
    )
    return edges_df.withColumn(
        "column_edge", F.max("column_edge").over(sweep_window)
    ).filter(is_start)
