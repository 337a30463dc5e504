"""Detect and collapse periodic word runs, such as those produced by looping text generators and broken pages.

In a run of period `q`, every word except the last `q` equals the word `q` positions later. It is therefore
enough to probe each period on a grid with spacing `shortest run length - q`. The total number of probes
over all periods is a harmonic sum. A `recompression` grammar gives the exact longest common extension
to the left and right of each probe. Runs never cross document boundaries, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    Words,
    group_into_lists,
    lengths_to_parent_indices,
    split_by_size,
    concat_ranges,
    mark_run_starts,
    iter_text_slices,
)
from rollbook.llm.corpus import select_id_and_text
from rollbook.llm.recompression import SENTINEL, Grammar

_SLICE_BYTES = 2 << 20
_PROBES_AT_ONCE = 1 << 19
_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "doc_id LONG, n_words LONG, runs ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>, text STRING"


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse periodic runs, returning `doc_id`, `n_words`, the `runs` and the remaining `text` per row.

    Each run is maximal and is reported with its smallest `period` and zero-based word offset `start`. Its
    `length` is at least `min_words` words and at least `min_repeats` periods. Runs may overlap or nest, and
    are sorted by start, then period. A word is removed if it lies in any run after that run's first period;
    the remaining words are joined by single spaces. Words are compared exactly.

    Null or empty text has no words and no runs. Very long texts are searched in full, for all periods, using
    about 150 bytes of memory per word. Rows are processed independently, including duplicate rows and rows
    with null ids. Other columns are ignored, and empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2.")

    def collapse_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(batches, _SLICE_BYTES):
            words = Words.of(rows["text"])
            starts, ends, periods = _find_runs(words, min_words, min_repeats)
            row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            runs = pa.StructArray.from_arrays(
                [starts - words.bounds[row_indices], ends - starts, periods],
                _RUN_FIELDS,
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "runs": group_into_lists(runs, row_indices, len(rows)),
                    "text": _join_words_outside_spans(words, starts + periods, ends),
                }
            )

    return select_id_and_text(docs).mapInArrow(collapse_partition, _RESULT_SCHEMA)


def _find_runs(words: Words, min_words: int, min_repeats: int) -> np.ndarray:
    """Return the starts, ends and periods of all runs. Positions are word offsets into the concatenated texts."""
    lengths = np.diff(words.bounds)
    sentinels_before = np.arange(1, len(lengths) + 1)
    symbols = np.insert(words.numbers() + 1, words.bounds, SENTINEL)
    grammar = Grammar(symbols)
    run_chunks = [np.empty((3, 0), np.int64)]

    row_indices = lengths_to_parent_indices(lengths // min_repeats)
    periods = concat_ranges(np.ones_like(lengths), lengths // min_repeats)
    spacings = np.maximum(min_words, min_repeats * periods) - periods
    text_starts = (words.bounds[:-1] + sentinels_before)[row_indices]
    probe_counts = (lengths[row_indices] - periods) // spacings
    for chunk in split_by_size(probe_counts, _PROBES_AT_ONCE):
        grid_ids = lengths_to_parent_indices(probe_counts[chunk]) + chunk.start
        probes = (
            text_starts[grid_ids]
            + concat_ranges(np.ones_like(probe_counts[chunk]), probe_counts[chunk])
            * spacings[grid_ids]
            - 1
        )
        match_indices = np.flatnonzero(
            symbols[probes] == symbols[probes + periods[grid_ids]]
        )
        grid_ids, probes = grid_ids[match_indices], probes[match_indices]

        period = periods[grid_ids]
        left, right = (
            grammar.extensions(probes, probes + period, direction)
            for direction in (-1, 1)
        )
        positions = probes - sentinels_before[row_indices[grid_ids]]
        candidates = np.stack(
            [positions - left + 1, positions + right + period, period]
        )
        run_chunks.append(
            _deduplicate_runs(candidates[:, left + right > spacings[grid_ids]])
        )
    runs = _deduplicate_runs(np.concatenate(run_chunks, axis=1))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span. A run can be found by several probes and at multiples of its period."""
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[
        :, mark_run_starts(sorted_runs[0]) | mark_run_starts(sorted_runs[1])
    ]


def _join_words_outside_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join the words of each text that are not covered by any span."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.words) + 1)
        for positions in (starts, ends)
    )
    return words.filter(np.cumsum(start_counts - end_counts)[:-1] == 0).joined()
