"""Validate and load third-party CSV files with varying headers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import first_match
from rollbook.presets import (
    COMMON_FIELDS,
    PRINT_FIELDS,
    PRINT_HEADER,
    WEB_TO_COMMON_FIELDS,
)
from rollbook.sinks.tables import replace_table
from rollbook.sources.csv_files import (
    cell,
    read_range_records,
    compute_record_ranges,
    split_csv_files,
)
from rollbook.sources.files import READ_ERROR_COLUMN, list_files

# Header-to-field mapping per layout. A file gets the first layout whose first column name appears in its header.
COLUMN_MAPPINGS_BY_LAYOUT = {
    "print": dict(zip(PRINT_HEADER, PRINT_FIELDS)),
    "web": WEB_TO_COMMON_FIELDS,
}


@dataclass(frozen=True)
class CsvImportResult:
    """The records loaded from files with a known layout, and the list of rejected files."""

    records: DataFrame
    set_aside: DataFrame


def import_csv_folder(
    spark: SparkSession, input_path: str, output_folder: str, pattern: str = "*"
) -> CsvImportResult:
    """Recursively load a folder of CSV files into one table. Files with no known layout are listed in `set_aside`."""
    return import_csv_files(list_files(spark, input_path, pattern), output_folder)


def import_csv_files(file_listing: DataFrame, output_folder: str) -> CsvImportResult:
    """Load the listed files. Rejected files are reported with the layout `unknown`, `empty` or `unreadable`."""
    layout = F.when(F.isnotnull(READ_ERROR_COLUMN), "unreadable").otherwise(
        _detect_layout()
    )
    ranges = compute_record_ranges(file_listing).withColumn("layout", layout)
    is_known_layout = F.col("layout").isin(*COLUMN_MAPPINGS_BY_LAYOUT)
    rejected_files = ranges.filter(F.col("opens_file") & ~is_known_layout).select(
        "path", "layout", "header"
    )
    records = read_range_records(
        ranges.filter(is_known_layout).select("*", _get_field_positions()),
        "layout",
        "positions",
    )
    return CsvImportResult(
        _select_common_fields(records),
        replace_table(rejected_files.hint("rebalance"), f"{output_folder}/set_aside"),
    )


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse `(path, content)` rows into data records with the common field names. Missing cells become `''`."""
    parsed_files = split_csv_files(files.select("path", "content")).select(
        "*", _detect_layout()
    )
    parsed_files = parsed_files.filter(
        F.col("layout").isin(*COLUMN_MAPPINGS_BY_LAYOUT)
    ).select("path", "layout", _get_field_positions(), "records")
    return _select_common_fields(parsed_files.withColumn("cells", F.explode("records")))


def audit_csv_files(files: DataFrame) -> DataFrame:
    """Profile each file's header and row widths to catch malformed files before they are loaded."""

    def compute_per_layout(metric_fn) -> Column:
        return first_match(
            (F.col("layout") == layout, metric_fn(list(mapping)))
            for layout, mapping in COLUMN_MAPPINGS_BY_LAYOUT.items()
        )

    ragged_records = F.filter(
        "records", lambda record: F.size(record) != F.size("header")
    )
    return (
        split_csv_files(files.select("path", "content"))
        .select("*", _detect_layout())
        .select(
            "path",
            "layout",
            F.expr("coalesce(startswith(content, X'EFBBBF'), false) AS has_bom"),
            F.zeroifnull(F.array_size("header")).alias("header_cells"),
            F.size("records").cast("long").alias("data_records"),
            F.size(ragged_records).cast("long").alias("ragged_records"),
            compute_per_layout(
                lambda expected: F.size(F.array_except(F.lit(expected), "header"))
            ).alias("missing_columns"),
            compute_per_layout(
                lambda expected: F.size(
                    F.filter("header", lambda name: ~name.isin(expected))
                )
            ).alias("extra_columns"),
        )
    )


def _detect_layout() -> Column:
    layout_cases = [
        (F.array_contains("header", next(iter(mapping))), layout)
        for layout, mapping in COLUMN_MAPPINGS_BY_LAYOUT.items()
    ]
    return first_match([(F.isnull("header"), "empty"), *layout_cases], "unknown").alias(
        "layout"
    )


def _get_field_positions() -> Column:
    """Return the cell index of each common field, based on the file's `layout` and `header`."""

    def get_position(field: str) -> Column:
        return first_match(
            (
                F.col("layout") == layout,
                F.array_position("header", name).cast("int") - 1,
            )
            for layout, mapping in COLUMN_MAPPINGS_BY_LAYOUT.items()
            for name in mapping
            if mapping[name] == field
        )

    return F.array(*map(get_position, COMMON_FIELDS)).alias("positions")


def _select_common_fields(records: DataFrame) -> DataFrame:
    fields = [
        cell(F.get("positions", index)).alias(field)
        for index, field in enumerate(COMMON_FIELDS)
    ]
    return records.select("path", "layout", *fields)
