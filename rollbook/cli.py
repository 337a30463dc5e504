"""Command-line interface: `python -m rollbook print|requests|ingest|web|query ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.filesystem import literal_path, require_path
from rollbook.plans import print_job, web_job, work_list
from rollbook.presets import (
    DIRECTORY_REPAIR_RULES,
    LENIENT_DIRECTORY_RULES,
    PRINTED_DIRECTORY_RULES,
)
from rollbook.queries import (
    audits,
    comparisons,
    crawls,
    files,
    models,
    printouts,
    school_list,
    steps,
    web,
)
from rollbook.session import build_session
from rollbook.sinks.tables import replace_table
from rollbook.sources.csv_files import read_csv
from rollbook.sources.decoding import (
    form_feed_pages,
    pdf_pages,
    pdf_pages_by_layout,
    pypdf_pages,
)
from rollbook.sources.files import scan_files, scan_html_files

DECODERS = {
    "pdf": pdf_pages,
    "pdf-layout": pdf_pages_by_layout,
    "pypdf": pypdf_pages,
    "text": form_feed_pages,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            audits,
            comparisons,
            crawls,
            files,
            models,
            printouts,
            school_list,
            steps,
            web,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_packed_files(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path)
    return spark.read.parquet(literal_path(path))


def _build_print_job_kwargs(options: argparse.Namespace) -> dict:
    return {
        "decoder": DECODERS[options.decoder],
        "rules": (
            LENIENT_DIRECTORY_RULES if options.lenient else PRINTED_DIRECTORY_RULES
        ),
        "repairs": DIRECTORY_REPAIR_RULES if options.repair else None,
        "strict": options.strict,
    }


def _run_print(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.packed:
        files_df = _read_packed_files(spark, options.input)
    else:
        files_df = scan_files(spark, options.input, options.pattern, include_empty=True)
    run = print_job.convert_files(
        files_df, options.output, **_build_print_job_kwargs(options)
    )
    print_job.save_report(run, options.output)
    run.summary.orderBy(run.summary.section != "totals", "section", "place").show(
        50, truncate=60
    )
    print(
        f"Failed pages and unreadable files: {run.totals['failed_pages'] + run.totals['unreadable_files']}"
    )


def _run_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    requests_df = (
        _read_packed_files(spark, options.input)
        if options.packed
        else read_csv(spark, options.input)
    )
    run = work_list.convert_work_list(
        requests_df, options.output, **_build_print_job_kwargs(options)
    )
    run.outcomes.groupBy("status").count().orderBy("status").show()


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    web_job.ingest_html_folder(spark, options.input, options.output)


def _run_web(spark: SparkSession, options: argparse.Namespace) -> None:
    pages_df = (
        _read_packed_files(spark, options.input)
        if options.packed
        else scan_html_files(spark, options.input)
    )
    run = web_job.convert_web_pages(pages_df, options.output, strict=options.strict)
    print(
        f"Records saved: {run.records_saved}; pages not ready: {run.not_ready.count()}"
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](spark, options.data_dir)
    (
        replace_table(result_df, f"{options.output}/{options.name}")
        if options.output
        else result_df
    ).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Turn school directories into tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument("input", help="a file or a folder tree")
    job_args.add_argument(
        "output", help="the folder below which the results are written"
    )
    job_args.add_argument(
        "--packed",
        action="store_true",
        help="the input is a Parquet table of files, pages or requests",
    )
    job_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on unusable input instead of setting it aside",
    )

    print_args = argparse.ArgumentParser(add_help=False, parents=[job_args])
    print_args.add_argument("--decoder", choices=DECODERS, default="pdf")
    print_args.add_argument(
        "--lenient",
        action="store_true",
        help="accept any state, any date and names in capitals",
    )
    print_args.add_argument(
        "--repair", action="store_true", help="mend glued and wrapped lines"
    )

    print_parser = subparsers.add_parser(
        "print", parents=[print_args], help="extract records from printed directories"
    )
    print_parser.add_argument(
        "--pattern", default="*", help="a glob for the names of the files to read"
    )
    print_parser.set_defaults(run=_run_print)

    requests_help = "convert the printouts that a list names, with the columns input_path and output_path"
    subparsers.add_parser(
        "requests", parents=[print_args], help=requests_help
    ).set_defaults(run=_run_requests)

    ingest_parser = subparsers.add_parser(
        "ingest", help="decode saved web pages into a table for `web --packed`"
    )
    ingest_parser.add_argument("input", help="a file or a folder tree")
    ingest_parser.add_argument("output", help="the folder of the table")
    ingest_parser.set_defaults(run=_run_ingest)

    subparsers.add_parser(
        "web", parents=[job_args], help="extract records from saved web pages"
    ).set_defaults(run=_run_web)

    query_parser = subparsers.add_parser(
        "query", help="run a query on a folder of tables"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="also store the whole result as Parquet below this folder"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (FileNotFoundError, web_job.PageNotReadyError) as exc:
        raise SystemExit(str(exc)) from None
