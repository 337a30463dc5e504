"""Command-line interface: `python -m rollbook.llm <query> <data folder> <output folder>`."""

import argparse
import inspect

from rollbook.llm import queries
from rollbook.session import build_session
from rollbook.sinks.tables import replace_table

_QUERY_PARAMETERS = ["spark", "data_dir"]


def main() -> None:
    """Run a corpus query, write its result and show the first rows."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if [*inspect.signature(query).parameters] == _QUERY_PARAMETERS
    }
    parser = argparse.ArgumentParser(
        prog="rollbook.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("name", choices=sorted(queries_by_name))
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and embeddings.parquet",
    )
    parser.add_argument("output", help="the folder that receives the result as Parquet")
    options = parser.parse_args()
    replace_table(
        queries_by_name[options.name](build_session(), options.data_dir), options.output
    ).show(truncate=40)


if __name__ == "__main__":
    main()
