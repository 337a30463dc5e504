"""Shared Spark job for byte-level and word-level substring deduplication.

A text is a sequence of tokens, either bytes or words. A *window* is a fixed number of consecutive
tokens, and it is *repeated* if an equal window starts earlier in the corpus. A `WindowMatcher` selects
anchors such that any two equal windows contain an equal anchor at the same offset, and compares the
windows around equal anchors. This module co-locates those windows:

1. Count the anchors. Each recurring anchor is assigned a *bucket* (the `home` column), derived from one
   of the text segments it occurs in. All its occurrences share that bucket, as do most adjacent anchors.
2. Merge the windows around those anchors into excerpts, shuffle them by bucket and compare them.
   Hot anchor keys are salted across several buckets. The earliest occurrence of each window in a salted
   bucket is then shuffled again by window hash for a second pass. Equal windows from one document are
   sent as a single row, with the spans of the duplicates in `copies`.
3. Join the repeated spans back to their documents and remove them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    SLICE_BYTES,
    group_into_lists,
    concat_ranges,
    mark_run_starts,
    mix64,
    iter_text_slices,
)
from rollbook.llm.census import KeyCounts, map_with_key_counts
from rollbook.llm.corpus import select_id_and_text
from rollbook.operators.partitioning import look_up
from rollbook.workspace import materialize_as_table, scratch_tables

HOT_KEY_THRESHOLD = 1024
"""Approximate maximum occurrences of one anchor per bucket. More frequent anchors are salted."""

_SEGMENT_TOKENS = 512
# A row with null text represents a span already confirmed as repeated.
_EXCERPTS_SCHEMA = (
    "home BIGINT, doc_id BIGINT, text_key BIGINT, start INT, end INT, is_split BOOLEAN, text BINARY,"
    " copies ARRAY<STRUCT<start: INT, end: INT>>"
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


class Tokens(Protocol):
    """The concatenated tokens of several texts."""

    bounds: np.ndarray
    """Token offsets: text `n` spans `bounds[n]` (inclusive) to `bounds[n + 1]` (exclusive)."""
    separator: bytes

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the text of each token range."""


class Pieces(NamedTuple):
    """Anchors and their windows. A piece is one anchor with its range of windows; positions are token offsets."""

    key: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    """Start position of the first window."""
    count: np.ndarray

    def take(self, selection: np.ndarray) -> "Pieces":
        """Select pieces by boolean mask or by index."""
        return Pieces(*(field[selection] for field in self))

    def by_lead(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each offset from window start to anchor, with the indices of the pieces that have such a window."""
        max_offsets = self.anchor - self.first
        for offset in range(max_offsets.max() + 1):
            yield offset, np.flatnonzero(
                (offset <= max_offsets) & (offset > max_offsets - self.count)
            )


class WindowMatcher(Protocol):
    """Strategy for finding equal windows."""

    width: int
    within_documents: bool
    """Whether an earlier occurrence in the same document makes a window repeated."""

    def tokenize(self, texts: pa.Array) -> Tokens:
        """Split texts or excerpts into tokens."""

    def pieces(self, tokens: Tokens, offsets: np.ndarray) -> Pieces:
        """Select the anchors of texts that start `offsets` tokens into their documents."""

    def window_keys(self, tokens: Tokens) -> np.ndarray:
        """Hash the window that starts at each token."""

    def equal_windows(
        self, tokens: Tokens, pieces: Pieces
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare the windows of `pieces`, which must be sorted by key.

        Yield window starts and small integer class ids, in one or more chunks. Two windows share a class
        id if and only if they are equal and contain an anchor with the same key at the same offset.
        """


def remove_repeated_spans(
    docs: DataFrame, matcher: WindowMatcher, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove repeated spans, returning `doc_id`, `n_tokens`, the maximal `removed` spans and the `kept` bytes per row.

    A span is a struct of zero-based token offsets: `start` (inclusive) and `end` (exclusive).
    """
    texts = select_id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    with scratch_tables(docs.sparkSession) as store:
        map_funcs = partial(_extract_anchor_keys, matcher), partial(
            _route_excerpts, matcher, crowd
        )
        spans = map_with_key_counts(
            texts.where("doc_id IS NOT NULL"), *map_funcs, _EXCERPTS_SCHEMA, store
        )
        for single_windows in (False, True):
            partitioned = spans.repartition("home").sortWithinPartitions(
                "home", "doc_id", "start"
            )
            spans = partitioned.mapInArrow(
                partial(_match_excerpts, matcher, single_windows), _EXCERPTS_SCHEMA
            )
        spans_by_doc = spans.groupBy("doc_id", "text_key").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        spans_by_doc = materialize_as_table(spans_by_doc)

    texts_with_spans = look_up(texts, spans_by_doc, ["doc_id", "text_key"])
    return texts_with_spans.mapInArrow(
        partial(_remove_spans, matcher),
        "doc_id BIGINT, n_tokens BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY",
    )


@dataclass(frozen=True)
class _TokenizedBatch:
    """Tokenized document chunks. Row `n` of `rows` identifies the document for text `n` of `tokens`."""

    rows: pa.RecordBatch
    tokens: Tokens
    offsets: np.ndarray

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's row index and its position within the document."""
        row_indices = np.searchsorted(self.tokens.bounds, positions, side="right") - 1
        return (
            row_indices,
            positions - self.tokens.bounds[row_indices] + self.offsets[row_indices],
        )

    def segments(self, positions: np.ndarray) -> np.ndarray:
        """Return a 32-bit hash of the segment containing each token."""
        row_indices, positions = self.locate(positions)
        doc_hashes = mix64(self.rows["doc_id"].to_numpy()).view(np.int64)
        return mix64(doc_hashes[row_indices] + positions // _SEGMENT_TOKENS + 1).astype(
            np.uint32
        )

    def excerpts(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        buckets: np.ndarray | None = None,
        is_split: np.ndarray | bool = False,
    ) -> pa.RecordBatch:
        """Build an `_EXCERPTS_SCHEMA` row for each token range. The text is null if `buckets` is omitted."""
        row_indices, doc_positions = self.locate(starts)
        return pa.record_batch(
            {
                "home": (
                    self.rows["doc_id"].take(row_indices)
                    if buckets is None
                    else buckets
                ),
                **{
                    name: self.rows[name].take(row_indices)
                    for name in ("doc_id", "text_key")
                },
                "start": doc_positions.astype(np.int32),
                "end": (doc_positions + ends - starts).astype(np.int32),
                "is_split": np.full(len(row_indices), is_split),
                "text": (
                    pa.nulls(len(row_indices), pa.binary())
                    if buckets is None
                    else self.tokens.excerpts(starts, ends)
                ),
                "copies": pa.nulls(len(row_indices), pa.list_(_SPAN_TYPE)),
            }
        )


def _tokenize_rows(
    matcher: WindowMatcher, rows: pa.RecordBatch
) -> Iterator[_TokenizedBatch]:
    """Tokenize rows, splitting very long texts into overlapping chunks so that each window is in exactly one."""
    tokens = matcher.tokenize(rows["text"])
    if tokens.bounds[-1] <= 2 * SLICE_BYTES:
        yield _TokenizedBatch(rows, tokens, np.zeros(len(rows), np.int64))
        return
    for chunk_start in range(0, tokens.bounds[-1], SLICE_BYTES):
        bounds = tokens.bounds.clip(
            chunk_start, chunk_start + SLICE_BYTES + matcher.width - 1
        )
        chunk_tokens = matcher.tokenize(tokens.excerpts(bounds[:-1], bounds[1:]))
        yield _TokenizedBatch(rows, chunk_tokens, (bounds - tokens.bounds)[:-1])


def _extract_anchor_keys(
    matcher: WindowMatcher, rows: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each anchor key, tagged with its segment hash. A key's minimum tag determines its bucket."""
    for batch in _tokenize_rows(matcher, rows):
        pieces = matcher.pieces(batch.tokens, batch.offsets)
        yield pieces.key, batch.segments(pieces.anchor)


def _route_excerpts(
    matcher: WindowMatcher, crowd: int, rows: pa.RecordBatch, census: KeyCounts
) -> Iterator[pa.RecordBatch]:
    """Assign buckets to the windows around recurring anchors, merging consecutive windows in a bucket into one excerpt."""
    for batch in _tokenize_rows(matcher, rows):
        pieces = matcher.pieces(batch.tokens, batch.offsets)
        counts, tags = census.look_up(pieces.key)
        pieces, counts, tags = (
            pieces.take(counts > 1),
            counts[counts > 1],
            tags[counts > 1],
        )
        # Round up to a power of two so that adjacent anchors with slightly different counts are salted the same way.
        n_salts = 1 << np.frexp((counts - 1) // crowd)[1].astype(np.int64)
        buckets = mix64(
            (batch.segments(pieces.anchor) % n_salts + n_salts << 32) + tags
        ).view(np.int64)

        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        starts = pieces.first[order]
        ends = (pieces.first + pieces.count)[order]
        is_excerpt_start = mark_run_starts(buckets) | (starts > np.roll(ends, 1))
        ends = ends[np.roll(is_excerpt_start, -1)] + matcher.width - 1
        yield batch.excerpts(
            starts[is_excerpt_start],
            ends,
            buckets[is_excerpt_start],
            n_salts[order][is_excerpt_start] > 1,
        )


def _match_excerpts(
    matcher: WindowMatcher, single_windows: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans and the windows that need a second pass. Input must be sorted by bucket and position."""
    carryover = []
    for rows in iter_text_slices(batches, SLICE_BYTES // 2):
        yield rows.filter(rows["text"].is_null())
        if rows["text"].null_count == len(rows):
            continue
        new_rows = rows.filter(rows["text"].is_valid())
        rows = pa.concat_batches([*carryover, new_rows])
        batch = _TokenizedBatch(
            rows, matcher.tokenize(rows["text"]), rows["start"].to_numpy()
        )
        # Single windows come from arbitrary positions, so select their anchors relative to the window start.
        pieces = matcher.pieces(
            batch.tokens,
            np.zeros(len(rows), np.int64) if single_windows else batch.offsets,
        )
        is_repeated, window_ids = _mark_repeated_windows(matcher, batch, pieces)
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        yield batch.excerpts(run_starts, run_ends + matcher.width - 1)
        if single_windows:
            yield _expand_duplicate_spans(
                rows.filter(is_repeated[batch.tokens.bounds[:-1]])
            )

        if (is_split := new_rows["is_split"].to_numpy(zero_copy_only=False)).any():
            bounds = batch.tokens.bounds[-len(new_rows) - 1 :]
            starts = concat_ranges(
                bounds[:-1][is_split], np.diff(bounds)[is_split] - matcher.width + 1
            )
            yield _deduplicate_windows(
                matcher, batch, starts[~is_repeated[starts]], window_ids
            )

        # The last bucket may continue in the next slice. For single windows, only the first occurrence is needed there.
        last_bucket = rows.filter(pc.equal(rows["home"], rows["home"][-1]))
        carryover = [
            (
                last_bucket.filter(
                    ~pd.Index(last_bucket["text"].to_pandas()).duplicated()
                )
                if single_windows
                else last_bucket
            )
        ]


def _deduplicate_windows(
    matcher: WindowMatcher,
    batch: _TokenizedBatch,
    starts: np.ndarray,
    window_ids: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per distinct window and text, bucketed by window hash, with later occurrences merged into `copies`."""
    row_indices, positions = batch.locate(starts)
    text_keys = batch.rows["text_key"].to_numpy()[row_indices]
    order = np.lexsort((positions, text_keys, window_ids[starts]))
    is_first = mark_run_starts(window_ids[starts[order]]) | mark_run_starts(
        text_keys[order]
    )
    starts, parent_indices, positions = (
        starts[order][is_first],
        np.cumsum(is_first)[~is_first] - 1,
        positions[order][~is_first],
    )

    is_span_start = mark_run_starts(parent_indices) | (
        positions > np.roll(positions, 1) + matcher.width
    )
    span_bounds = [
        bound.astype(np.int32)
        for bound in (
            positions[is_span_start],
            positions[np.roll(is_span_start, -1)] + matcher.width,
        )
    ]
    copies = group_into_lists(
        pa.StructArray.from_arrays(span_bounds, fields=list(_SPAN_TYPE)),
        parent_indices[is_span_start],
        len(starts),
    )
    windows = batch.excerpts(
        starts, starts + matcher.width, matcher.window_keys(batch.tokens)[starts]
    )
    return windows.drop_columns("copies").append_column("copies", copies)


def _expand_duplicate_spans(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Explode the `copies` of windows confirmed as repeated into one row per span, with null text."""
    rows = windows.drop_columns(["text", "copies"]).take(
        pc.list_parent_indices(windows["copies"])
    )
    columns = dict(zip(rows.schema.names, rows.columns))
    columns["start"], columns["end"] = windows["copies"].flatten().flatten()
    return pa.record_batch(
        columns
        | {name: pa.nulls(len(rows), windows[name].type) for name in ("text", "copies")}
    )


def _mark_repeated_windows(
    matcher: WindowMatcher, batch: _TokenizedBatch, pieces: Pieces
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the start of each window that equals an earlier one with the same anchor key, and give equal windows the same id."""
    is_repeated = np.zeros(batch.tokens.bounds[-1], bool)
    window_ids = np.arange(batch.tokens.bounds[-1])
    pieces = pieces.take(pd.Index(pieces.key).duplicated(keep=False))
    if not len(pieces.key):
        return is_repeated, window_ids

    lengths = np.diff(batch.tokens.bounds)
    doc_sort_keys = (
        np.unique(batch.rows["doc_id"].to_numpy(), return_inverse=True)[1] << 32
    )
    sort_keys = (
        concat_ranges(doc_sort_keys + batch.offsets, lengths)
        if matcher.within_documents
        else np.repeat(doc_sort_keys, lengths)
    )
    for starts, class_ids in matcher.equal_windows(
        batch.tokens, pieces.take(np.argsort(pieces.key))
    ):
        window_sort_keys = sort_keys[starts]
        min_sort_keys = np.full(len(starts), np.iinfo(np.int64).max)
        np.minimum.at(min_sort_keys, class_ids, window_sort_keys)
        is_repeated[starts[window_sort_keys > min_sort_keys[class_ids]]] = True
        representatives = np.empty(len(starts), np.int64)
        representatives[class_ids] = starts
        window_ids[starts] = representatives[class_ids]
    return is_repeated, window_ids


def _remove_spans(
    matcher: WindowMatcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping spans and concatenate the text outside them."""
    for rows in iter_text_slices(batches):
        tokens = matcher.tokenize(rows["text"])
        row_indices = pc.list_parent_indices(rows["spans"]).to_numpy()
        starts, ends = (
            field.to_numpy() + tokens.bounds[row_indices]
            for field in rows["spans"].flatten().flatten()
        )
        starts.sort()
        ends.sort()
        is_span_start = mark_run_starts(row_indices) | (starts > np.roll(ends, 1))
        row_indices, starts, ends = (
            row_indices[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )
        removed = pa.StructArray.from_arrays(
            [starts - tokens.bounds[row_indices], ends - tokens.bounds[row_indices]],
            ["start", "end"],
        )

        gap_starts = np.sort(np.concatenate([tokens.bounds[:-1], ends]))
        gap_ends = np.sort(np.concatenate([starts, tokens.bounds[1:]]))
        is_nonempty = gap_starts < gap_ends
        gap_row_indices = (
            np.searchsorted(tokens.bounds, gap_starts[is_nonempty], side="right") - 1
        )
        gaps = group_into_lists(
            tokens.excerpts(gap_starts[is_nonempty], gap_ends[is_nonempty]),
            gap_row_indices,
            len(rows),
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "removed": group_into_lists(removed, row_indices, len(rows)),
                "kept": pc.binary_join(gaps, tokens.separator),
            }
        )
