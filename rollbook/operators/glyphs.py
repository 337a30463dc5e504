"""Convert glyph codes to positioned text: a join resolves characters and widths, and a window computes positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.partitioning import look_up, spread

DRAWING_TYPE = """STRUCT<used: ARRAY<STRUCT<font: BINARY, code: INT, default_width: DOUBLE>>,
    shown: ARRAY<STRUCT<line: INT, glyphs: ARRAY<INT>, x: DOUBLE, y: DOUBLE, slope: DOUBLE, size: DOUBLE,
        lead: DOUBLE, scale: DOUBLE, spacing: DOUBLE>>>"""
"""Schema of a page's drawn text. The `glyphs` of each text run in `shown` are indices into `used`.

The runs of a `line` are laid out consecutively from `(x, y)`, each preceded by a gap of `lead`. A run's
width is the sum of its glyph widths times `scale`, plus `spacing`. All lengths are in points.
"""


def extract_text_runs(
    pages: DataFrame, fonts: DataFrame, page_key: str, num_partitions: int | None = None
) -> DataFrame:
    """Explode `drawing` into one row per text run, with its index `drawn`, its `text` and its position.

    The position is given by `left`, `right`, `baseline` and `size`, in points from the lower left corner.
    `page_key` is the key column of the materialized `pages`, and `fonts` holds `(font, code, text, width)`.
    A code missing from its font maps to U+FFFD. A page without text yields one row of nulls. The result is
    partitioned by page, into `num_partitions` partitions if given.
    """
    page_columns = [name for name in pages.columns if name != "drawing"]
    # Look up each code once per page, regardless of how often it occurs there.
    codes = pages.select(
        page_key, F.posexplode("drawing.used").alias("place", "glyph")
    ).select(page_key, "place", "glyph.*")
    glyph = F.struct(
        "place",
        F.ifnull("text", F.lit("\N{REPLACEMENT CHARACTER}")).alias("text"),
        "width",
    )
    glyphs = look_up(codes, fonts, ["font", "code"]).withColumn(
        "width", F.ifnull("width", "default_width")
    )
    glyphs = (
        spread(glyphs, num_partitions, page_key)
        .groupBy(page_key)
        .agg(F.sort_array(F.collect_list(glyph)).alias("known"))
    )

    runs_expr = """transform(drawing.shown, run -> struct(run.line, run.x, run.y, run.slope, run.size, run.lead,
        aggregate(run.glyphs, 0D, (sum, glyph) -> sum + known[glyph].width) * run.scale + run.spacing AS width,
        array_join(transform(run.glyphs, glyph -> known[glyph].text), '') AS text))"""
    runs = spread(pages, num_partitions, page_key).join(
        glyphs.hint("shuffle_hash"), page_key, "left"
    )
    runs = runs.select(
        *page_columns, F.posexplode_outer(F.expr(runs_expr)).alias("drawn", "run")
    )
    advance = F.sum(F.col("run.lead") + F.col("run.width")).over(
        Window.partitionBy(page_key, "run.line").orderBy("drawn")
    )
    positions = [
        "run.x + pen - run.width AS left",
        "run.x + pen AS right",
        "run.y + run.slope * pen AS baseline",
    ]
    return runs.withColumn("pen", advance).select(
        *page_columns, "drawn", *map(F.expr, positions), "run.size", "run.text"
    )
