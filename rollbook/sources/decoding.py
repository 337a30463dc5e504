"""Decode files into pages. Failures are recorded as error rows and do not affect other pages or files."""

import importlib
import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import methodcaller
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import null_to_empty, strip
from rollbook.operators.expand import expand_rows
from rollbook.operators.glyphs import DRAWING_TYPE, extract_text_runs
from rollbook.operators.layout import (
    DETAIL,
    FRAGMENT,
    NAME,
    NOISE,
    assemble_text_in_reading_order,
)
from rollbook.operators.lines import is_noise, line_type
from rollbook.operators.partitioning import estimate_partitions, spread
from rollbook.presets import PRINTED_DIRECTORY_RULES
from rollbook.rules import UNKNOWN_LINE_TYPE, TextRules
from rollbook.sources import pdf
from rollbook.sources.files import READ_ERROR_COLUMN
from rollbook.sources.pdf_glyphs import CANVAS_ARRAY_TYPE, canvases, drawing
from rollbook.workspace import materialize, materialize_as_table

PageDecoder = Callable[[DataFrame], DataFrame]
"""A transform that replaces `content` with `page_no`, `text` and `error`, preserving the other columns.

A failed page has an `error` and null `text`. An unreadable file produces one such row with a null `page_no`.
"""

# Spark reads Parquet in batches of thousands of rows regardless of row size, but a batch never spans files.
_PAGES_PER_FILE = 1024
# Each glyph takes only a few bytes on disk, but expands to a row that layout analysis sorts several times.
_GLYPH_EXPANSION_FACTOR = 80


def form_feed_pages(files: DataFrame) -> DataFrame:
    """Decode UTF-8 text into pages delimited by form feeds, entirely in the JVM."""
    # Latin-1 maps bytes to characters one to one, so pages can be split before they are validated as UTF-8.
    split_expr = (
        r"IF(error IS NULL, split(decode(content, 'ISO-8859-1'), '\u000C'), NULL)"
    )
    validated = files.selectExpr(
        "*",
        """CASE WHEN coalesce(length(content), 0) = 0 THEN 'the file is empty'
                WHEN contains(content, X'00') THEN 'the file is not text' END AS error""",
    )
    return (
        validated.selectExpr(
            "* EXCEPT (content)", f"posexplode_outer({split_expr}) AS (page_no, text)"
        )
        .withColumn(
            "text",
            F.expr("try_validate_utf8(CAST(encode(text, 'ISO-8859-1') AS STRING))"),
        )
        .selectExpr(
            "* EXCEPT (page_no, text, error)",
            "page_no + 1 AS page_no",
            "text",
            "IF(text IS NULL, coalesce(error, 'the page is not valid UTF-8'), NULL) AS error",
        )
    )


def read_pages(
    content: bytes | None,
    open_pages: Callable[[bytes], Iterable[Any]],
    read_page: Callable[[Any], Any],
) -> Iterator[tuple]:
    """Yield `(page_no, read_page(page), error)` for each page of a file, capturing exceptions in `error`."""
    pages, error = (
        _try_read(lambda data: list(open_pages(data)), content)
        if content
        else (None, "the file is empty")
    )
    if error:
        yield None, None, error
    for page_no, page in enumerate(pages or (), start=1):
        yield page_no, *_try_read(read_page, page)


def _try_read(read_fn: Callable[[Any], Any], data: Any) -> tuple[Any, str | None]:
    """Return `(read_fn(data), None)` on success, or `(None, error)` on failure."""
    try:
        return read_fn(data), None
    except (ImportError, MemoryError):
        raise
    except Exception as exc:
        return None, repr(exc)


def make_python_decoder(
    open_pages: Callable[[bytes], Iterable[Any]], extract_text: Callable[[Any], str]
) -> PageDecoder:
    """Build a decoder from two functions: `open_pages` (bytes to pages) and `extract_text` (page to text).

    An exception in `open_pages` marks the file as unreadable; one in `extract_text` affects only that page.
    `ImportError` and `MemoryError` are not data errors, so they fail the task instead.
    """
    read_texts = partial(read_pages, open_pages=open_pages, read_page=extract_text)
    return lambda files: expand_rows(
        files, "content", read_texts, "page_no INT, text STRING, error STRING"
    )


def pdf_pages(
    files: DataFrame, max_stream_bytes: int = pdf.MAX_STREAM_BYTES
) -> DataFrame:
    """Decode PDFs that draw their text line by line in a WinAnsi font.

    The task that reads a file only splits it into pages, which are then repartitioned for text extraction.
    A page fails if its decompressed content exceeds `max_stream_bytes`.
    """
    open_pages = partial(pdf.open_pages, max_stream_bytes=max_stream_bytes)
    split_pages = partial(read_pages, open_pages=open_pages, read_page=pdf.plain_stream)
    pages = expand_rows(
        files, "content", split_pages, "page_no INT, page BINARY, error STRING"
    )
    return _repartition_and_read_pages(pages, pdf.shown_text, "text STRING")


def pdf_pages_by_layout(
    files: DataFrame,
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    max_stream_bytes: int = pdf.MAX_STREAM_BYTES,
) -> DataFrame:
    """Like `pdf_pages`, for browser-printed PDFs: embedded fonts, individually positioned glyphs, multiple columns.

    Files are split into pages and fonts, then pages are parsed into glyph codes; both steps are eagerly
    materialized. The `rules` distinguish a column of entries from details printed beside the names.
    """
    open_pages = partial(pdf.open_pages, max_stream_bytes=max_stream_bytes)

    def extract_pages_and_fonts(content: bytes | None) -> Iterator[tuple]:
        fonts = {}
        yield from (
            (*page, None, None)
            for page in read_pages(content, open_pages, partial(canvases, fonts=fonts))
        )
        yield from (
            (None, None, None, font["font"], font["glyphs"]) for font in fonts.values()
        )

    def classify_text(text: Column) -> Column:
        line = strip(text)
        fallback_kind = F.when(rules.opens_record(line), NAME).otherwise(FRAGMENT)
        kind_by_line_type = F.create_map(
            F.lit(UNKNOWN_LINE_TYPE),
            fallback_kind,
            *[
                F.lit(item)
                for detail_type in rules.details
                for item in (detail_type, DETAIL)
            ],
        )
        return F.when(is_noise(line, rules), NOISE).otherwise(
            null_to_empty(F.try_element_at(kind_by_line_type, line_type(line, rules)))
        )

    font_schema = (
        "font BINARY, glyphs ARRAY<STRUCT<code: INT, text: STRING, width: DOUBLE>>"
    )
    schema = f"page_no INT, page {CANVAS_ARRAY_TYPE}, error STRING, {font_schema}"
    pages_and_fonts = materialize_as_table(
        expand_rows(files, "content", extract_pages_and_fonts, schema), _PAGES_PER_FILE
    )
    num_partitions = estimate_partitions(pages_and_fonts, _GLYPH_EXPANSION_FACTOR)
    fonts = pages_and_fonts.select("font", F.inline("glyphs")).distinct()
    pages = pages_and_fonts.filter("font IS NULL").drop("font", "glyphs")
    drawings = _repartition_and_read_pages(
        pages, drawing, f"drawing {DRAWING_TYPE}", num_partitions
    )
    drawings_with_id = materialize(
        drawings.withColumn("page", F.monotonically_increasing_id())
    )
    runs = extract_text_runs(drawings_with_id, fonts, "page", num_partitions)
    return (
        assemble_text_in_reading_order(runs, classify_text)
        .drop("page")
        .withColumn("text", F.expr("IF(error IS NULL, text, NULL)"))
    )


def _repartition_and_read_pages(
    pages: DataFrame,
    read_page: Callable[[Any], Any],
    result_schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition pages and replace `page` with the output of `read_page`, typed by `result_schema`, or an `error`."""
    key_columns = [name for name in pages.columns if name not in ("page", "error")]
    repartitioned = spread(pages, num_partitions, *key_columns).select(
        *key_columns, F.struct("page", "error").alias("page")
    )

    def decode_page(page_struct: dict) -> list[tuple]:
        return [
            (
                (None, page_struct["error"])
                if page_struct["error"]
                else _try_read(read_page, page_struct["page"])
            )
        ]

    return expand_rows(
        repartitioned, "page", decode_page, f"{result_schema}, error STRING"
    )


def pypdf_pages(files: DataFrame) -> DataFrame:
    """Decode PDFs with the optional `pypdf` package, failing fast if it is missing. Executors also need it."""
    pypdf = importlib.import_module("pypdf")
    decoder = make_python_decoder(
        lambda content: pypdf.PdfReader(io.BytesIO(content)).pages,
        methodcaller("extract_text"),
    )
    return decoder(files)


def decode_files(
    files: DataFrame, decoder: PageDecoder, strict: bool = False
) -> DataFrame:
    """Decode `files` and add a `status` column: `ok`, `page_error` or `file_error`.

    A file's `read_error`, if any, is reported as its `error`. With `strict`, an unreadable file
    fails the job that evaluates the result.
    """
    status_expr = "CASE WHEN page_no IS NULL THEN 'file_error' WHEN error IS NOT NULL THEN 'page_error' ELSE 'ok' END"
    pages = decoder(files).selectExpr(
        "* EXCEPT (text, error)", f"{status_expr} AS status", "text", "error"
    )
    if READ_ERROR_COLUMN in files.columns:
        pages = pages.withColumn("error", F.ifnull(READ_ERROR_COLUMN, "error")).drop(
            READ_ERROR_COLUMN
        )
    if not strict:
        return pages
    return pages.filter(
        "assert_true(page_no IS NOT NULL, concat('Cannot read ', path, ': ', error)) IS NULL"
    )


def get_decode_errors(pages: DataFrame) -> DataFrame:
    """Return the failed pages and unreadable files from the output of `decode_files`."""
    return pages.filter("status != 'ok'").drop("text")
