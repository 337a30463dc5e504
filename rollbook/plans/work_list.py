"""Run the print job on a work list: a table of requests, each with one input file and one output CSV path.

The list is never collected to the driver, so it can be any size. Its paths may be on different file systems.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.csv_text import format_record_quote_all
from rollbook.operators.partitioning import look_up, get_shuffle_partitions, tiled_join
from rollbook.plans.extraction import extract_records
from rollbook.plans.print_job import summarize_records_by_file, with_print_header
from rollbook.presets import PRINTED_DIRECTORY_RULES
from rollbook.rules import RepairRules, TextRules
from rollbook.sinks.csv_files import format_quoted_header
from rollbook.sinks.files import stream_files
from rollbook.sinks.tables import replace_table
from rollbook.sources.decoding import PageDecoder, decode_files, pdf_pages
from rollbook.sources.files import (
    FILE_NOT_FOUND_MESSAGE,
    select_file_contents,
    list_paths,
    read_files,
    resolve_path_root,
)
from rollbook.workspace import materialize, run_concurrently

_REQUEST_COLUMNS = ["input_path", "output_path"]


@dataclass(frozen=True)
class WorkListResult:
    """The materialized results of a work list run. Reading them does not rerun decoding or writing."""

    outcomes: DataFrame
    """One row per request with its `status`, the `records`, `byte_length` and `sha256` of its output file, and any `error`."""
    summaries: DataFrame
    """The record totals and rankings for each saved `output_path`."""


def convert_work_list(
    requests: DataFrame,
    report_folder: str,
    decoder: PageDecoder = pdf_pages,
    *,
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    repairs: RepairRules | None = None,
    strict: bool = False,
) -> WorkListResult:
    """Convert the file at each `input_path` into one ordered, fully quoted CSV file at its `output_path`.

    Each row of `requests` produces an outcome row with its original columns and the first `status` that applies:

    * `missing`: the input path is null or does not exist.
    * `unreadable`: the input cannot be opened or decoded.
    * `no_records`: the input contains no complete records.
    * `unwritable`: the output cannot be written, or multiple inputs target the same output path.
    * `saved`: the file was written, overwriting any existing one.

    A request that is not saved leaves its existing output untouched. Each input is decoded once, even if
    multiple requests reference it. The `outcomes` and `summaries` are also written under `report_folder`.
    With `strict`, a missing or unreadable input fails the job before anything is written.
    """
    if conflicting_cols := {
        "status",
        "records",
        "byte_length",
        "sha256",
        "error",
    }.intersection(map(str.lower, requests.columns)):
        raise ValueError(
            f"The requests may not have columns named {sorted(conflicting_cols)}."
        )
    paths = requests.select(
        *[F.ifnull(name, F.lit("")).alias(name) for name in _REQUEST_COLUMNS]
    )
    distinct_requests = materialize(paths.distinct())

    files = read_files(list_paths(distinct_requests.selectExpr("input_path AS path")))
    pages = materialize(
        decode_files(select_file_contents(files, "path"), decoder, strict)
    )
    records = materialize(
        extract_records(pages, rules, "path", repairs).withColumnRenamed(
            "path", "input_path"
        )
    )
    input_results = pages.filter("status = 'file_error'").selectExpr(
        "path AS input_path", "error"
    )
    input_results = input_results.unionByName(
        records.groupBy("input_path").count(), allowMissingColumns=True
    )

    write_plan = materialize(
        _with_target_paths(look_up(distinct_requests, input_results, ["input_path"]))
    )
    write_results = materialize(
        _write_csv_files(records, write_plan.filter("count > 0 AND NOT is_contested"))
    )
    saved_requests = write_results.filter("write_error IS NULL").select(
        *_REQUEST_COLUMNS
    )
    summaries = tiled_join(
        saved_requests,
        summarize_records_by_file(records, "input_path", rules),
        "input_path",
    ).drop("input_path")
    report_tables = run_concurrently(
        requests.sparkSession,
        lambda: replace_table(
            _build_outcomes(requests, write_plan, write_results),
            f"{report_folder}/outcomes",
        ),
        lambda: replace_table(summaries, f"{report_folder}/summaries"),
    )
    return WorkListResult(*report_tables)


def _with_target_paths(requests: DataFrame) -> DataFrame:
    """Add the absolute `target` path and an `is_contested` flag for targets shared by multiple inputs with records."""
    output_path = F.col("output_path")
    resolved_requests = requests.withColumn(
        "target",
        F.concat(resolve_path_root(requests.sparkSession, output_path), output_path),
    )
    conflict_flags = resolved_requests.groupBy("target").agg(
        (F.count("count") > 1).alias("is_contested")
    )
    return look_up(resolved_requests, conflict_flags, ["target"])


def _write_csv_files(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Stream each request's header and records to its output file, and return one row per file."""
    requests = requests.select(*_REQUEST_COLUMNS, "target")
    renamed = with_print_header(records)
    header = [
        name for name in renamed.columns if name not in ("input_path", "record_no")
    ]
    lines = renamed.select(
        "input_path",
        "record_no",
        format_record_quote_all([renamed[name] for name in header]).alias("line"),
    )
    header_lines = requests.withColumns(
        {"record_no": F.lit(-1), "line": F.lit(format_quoted_header(header))}
    )
    sorted_lines = (
        tiled_join(requests, lines, "input_path")
        .unionByName(header_lines)
        .repartition(get_shuffle_partitions(records.sparkSession), "target")
        .sortWithinPartitions("target", "record_no")
    )
    return stream_files(
        sorted_lines.select(
            *_REQUEST_COLUMNS, "target", F.expr("line || chr(10) AS content")
        ),
        strict=False,
    )


def _build_outcomes(
    requests: DataFrame, write_plan: DataFrame, write_results: DataFrame
) -> DataFrame:
    status_expr = f"""CASE WHEN error = '{FILE_NOT_FOUND_MESSAGE}' THEN 'missing' WHEN error IS NOT NULL THEN 'unreadable'
        WHEN count IS NULL THEN 'no_records' WHEN sha256 IS NULL THEN 'unwritable' ELSE 'saved' END"""
    conflict_error_expr = (
        "IF(is_contested AND count > 0, 'different inputs ask for this output', NULL)"
    )
    outcomes = write_plan.join(write_results, _REQUEST_COLUMNS, "left").selectExpr(
        "array(input_path, output_path) AS _request",
        f"{status_expr} AS status",
        "IF(sha256 IS NULL, 0L, count) AS records",
        "byte_length",
        "sha256",
        f"coalesce(error, write_error, {conflict_error_expr}) AS error",
    )
    keyed_requests = requests.withColumn(
        "_request", F.array(*[F.ifnull(name, F.lit("")) for name in _REQUEST_COLUMNS])
    )
    return look_up(keyed_requests, outcomes, ["_request"]).drop("_request")
