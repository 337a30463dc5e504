"""Deduplicate repeated runs of lines, keeping the first occurrence, using a suffix array over line ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import doc_id_as_long, select_id_and_text, text_or_empty
from rollbook.llm.suffix_array import BLOCK_ENTRIES, find_longest_previous_matches
from rollbook.operators.partitioning import look_up
from rollbook.workspace import (
    materialize_as_table,
    scratch_tables,
    with_target_file_size,
)

_DOCUMENT_KEY = ["doc_id", "text_key"]
_LINE_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 100
) -> DataFrame:
    """Remove the runs reported by `find_repeated_runs` from each document's text.

    Returns one row per input row with the columns `document` (a struct of all input columns, with the
    deduplicated `text`), `n_lines` (the original line count), `n_removed` and `runs`. Texts with no
    repeated runs, including nulls, are unchanged. Blank lines are removed only inside a run. Long
    texts are not truncated, and empty input produces empty output.
    """
    run_struct = F.struct("first_line", "last_line", "source_doc_id", "source_line")
    runs = (
        find_repeated_runs(docs, min_lines, min_chars)
        .groupBy(_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(run_struct)))
    )
    keyed_docs = docs.select(
        F.struct("*"), doc_id_as_long(), F.xxhash64(text_or_empty())
    ).toDF("document", *_DOCUMENT_KEY)
    # The runs grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    with_runs = look_up(
        keyed_docs,
        runs.toDF(*_DOCUMENT_KEY, "runs").hint("shuffle_hash"),
        _DOCUMENT_KEY,
    )
    with_lines = with_runs.selectExpr(
        "document",
        "coalesce(runs, array()) AS runs",
        r"split(document.text, '\n') AS lines",
    )

    # Runs are never nested, so both their start and end lines are strictly increasing.
    run_ends = "concat(array(0), runs.last_line)"
    run_starts = "concat(runs.first_line, array(array_size(lines) + 1))"
    gaps_expr = f"zip_with({run_ends}, {run_starts}, (low, high) -> slice(lines, low + 1, greatest(high - low - 1, 0)))"
    deduplicated = with_lines.withColumn("kept", F.flatten(F.expr(gaps_expr)))
    return deduplicated.select(
        F.col("document")
        .withField("text", F.array_join("kept", "\n"))
        .alias("document"),
        F.zeroifnull(F.array_size("lines")).alias("n_lines"),
        F.zeroifnull(F.array_size("lines") - F.array_size("kept")).alias("n_removed"),
        "runs",
    )


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = 2,
    min_chars: int = 100,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return the maximal runs of lines that have an earlier occurrence and reach `min_lines` or `min_chars`.

    An earlier occurrence starts in a document with a smaller id, or earlier in the same document. With
    the defaults, a single short line such as a heading may repeat. Texts are split on line feeds, lines
    are trimmed before comparison, and blank lines are skipped. The output columns are `doc_id`,
    `text_key` (a hash of the text), `first_line` and `last_line` (1-based), and the `source_doc_id` and
    `source_line` of an earlier occurrence.

    Null texts have no lines, and rows with a null id are excluded. Duplicate rows count as one document.
    Different texts that share an id are ordered by hash. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_hash_lines(docs))
        num_lines = lines.count()
        store, store_result = with_target_file_size(
            store, num_lines
        ), with_target_file_size(materialize_as_table, num_lines)
        lines = store(_build_line_sequences(lines))

        start_lines = lines.selectExpr(
            "place",
            *_DOCUMENT_KEY,
            "line_no AS first_line",
            "chars_through - chars AS chars_before",
        )
        matches = find_longest_previous_matches(lines, store, block_entries).join(
            start_lines, "place"
        )
        longest_match = F.min_by(F.struct("*"), "place").alias("run")
        runs = (
            matches.groupBy(F.expr("place + matched - 1 AS last"))
            .agg(longest_match)
            .select("last", "run.*")
        )
        runs = runs.join(
            lines.selectExpr("place AS last", "line_no AS last_line", "chars_through"),
            "last",
        )
        runs = runs.filter(
            f"matched >= {min_lines} OR chars_through - chars_before >= {min_chars}"
        )

        source_lines = lines.selectExpr(
            "place AS source", "doc_id AS source_doc_id", "line_no AS source_line"
        )
        return store_result(
            runs.select("source", *_DOCUMENT_KEY, "first_line", "last_line")
            .join(source_lines, "source")
            .drop("source")
        )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `position` among the non-blank lines and a 128-bit hash."""
    trimmed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, index: F.struct(
            (index + 1).alias("line_no"),
            F.btrim(line, F.lit(_LINE_WHITESPACE)).alias("line"),
        ),
    )
    non_blank_lines = F.posexplode(
        F.filter(trimmed_lines, lambda entry: entry["line"] != "")
    ).alias("position", "entry")
    keyed_docs = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_key", F.xxhash64("text"))
    )
    return keyed_docs.select(*_DOCUMENT_KEY, non_blank_lines).selectExpr(
        *_DOCUMENT_KEY,
        "position",
        "entry.line_no",
        "length(entry.line) AS chars",
        "struct(xxhash64(entry.line), xxhash64(0, entry.line)) AS symbol",
    )


def _build_line_sequences(lines: DataFrame) -> DataFrame:
    """Build sequences of line ids. Unique lines cannot be part of a repeat, so they only act as separators."""
    repeated_hashes = (
        lines.groupBy("symbol")
        .count()
        .filter("count > 1")
        .sortWithinPartitions("symbol")
    )
    line_ids = repeated_hashes.select(
        "symbol", F.monotonically_increasing_id().alias("name")
    )
    encoded_lines = look_up(lines, line_ids, ["symbol"], "inner").drop("symbol")
    sorted_lines = (
        encoded_lines.repartitionByRange(*_DOCUMENT_KEY)
        .distinct()
        .sortWithinPartitions(*_DOCUMENT_KEY, "position")
    )
    indexed_lines = sorted_lines.withColumn("place", F.monotonically_increasing_id())
    sequence_window = Window.partitionBy(
        *_DOCUMENT_KEY, F.col("place") - F.col("position")
    ).orderBy("place")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return indexed_lines.withColumns(
        {
            "next_name": F.lead("name", 1, -1).over(sequence_window),
            "length": F.count("*").over(unbounded_window),
            "end": F.max("place").over(unbounded_window) + 1,
            "chars_through": F.sum("chars").over(sequence_window),
        }
    )
