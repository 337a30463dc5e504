"""Column expressions for parsing and formatting CSV in cases that Spark's CSV data source does not support.

The parsers take complete lines as UTF-8 bytes. A byte order mark is skipped if the lines are at the start of a file.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import null_to_empty
from rollbook.jvm import create_java_object, to_java_schema

_NO_RECORD_LIMIT = 2**31 - 1
_QUOTE_SUMMARY_SCHEMA = "quotes INT, restarts BOOLEAN, rest INT, has_text BOOLEAN"


def parse_records(
    spark: SparkSession, lines: Column, is_file_start: Column | bool = True
) -> Column:
    """Return the fields of each record. Records end at an unquoted LF or CRLF; null and empty lines yield no records.

    Malformed UTF-8 becomes U+FFFD. Fields with an unclosed quote or text after the closing quote are kept verbatim.
    """
    return Column(
        create_java_object(spark, "CsvScanner").records(
            lines._jc, F.lit(is_file_start)._jc, _NO_RECORD_LIMIT
        )
    )


def parse_first_record(
    spark: SparkSession, lines: Column, is_file_start: Column | bool = True
) -> Column:
    """Parse only the first record, following the rules of `parse_records`. Return null if there is none."""
    return F.get(
        Column(
            create_java_object(spark, "CsvScanner").records(
                lines._jc, F.lit(is_file_start)._jc, 1
            )
        ),
        0,
    )


def summarize_quotes(
    spark: SparkSession, lines: Column, is_file_start: Column | bool = True
) -> Column:
    """Summarize the quoting of a block of lines that may or may not start inside a quoted field.

    `quotes` is the quote count. It resets after each odd-length run of quotes that cannot open a field, and
    `restarts` flags such a reset. If the block starts inside quotes, that record ends after `rest` bytes, or does
    not end in this block if `rest` is 0. `has_text` is false if all lines are empty.
    """
    scanner = create_java_object(spark, "CsvScanner")
    return Column(
        scanner.summary(
            lines._jc,
            F.lit(is_file_start)._jc,
            to_java_schema(spark, _QUOTE_SUMMARY_SCHEMA),
        )
    )


def format_record_quote_all(values: list[Column]) -> Column:
    """Format values as a CSV record, quoting every field."""
    return F.concat_ws(
        ",", *[_quote(null_to_empty(value.cast("string"))) for value in values]
    )


def _quote(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def format_record_quote_minimal(values: list[Column]) -> Column:
    """Format values as a CSV record, quoting only fields that contain a comma, a quote or a line break."""

    def quote_if_needed(value: Column) -> Column:
        # Also quote a single empty field, which would otherwise produce an empty line that readers skip.
        needs_quotes = value.rlike(r'[,"\r\n]' if len(values) > 1 else r'[,"\r\n]|\A\z')
        return F.when(needs_quotes, _quote(value)).otherwise(value)

    return F.concat_ws(
        ",", *[quote_if_needed(null_to_empty(value.cast("string"))) for value in values]
    )
