"""Word-level substring deduplication using difference-cover anchors.

A difference cover is a set of residues, modulo a period, whose pairwise differences produce every residue.
For any two copies of a passage, there is an offset smaller than the period at which both positions are
in the cover. It is therefore enough to hash short anchors at cover positions (4 out of 13 by default):
equal windows always contain an equal anchor at the same offset. Matching anchors are then extended word
by word in both directions. This compares the actual words, so hash collisions cannot cause false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    Words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    hash_windows,
)
from rollbook.llm.passages import HOT_KEY_THRESHOLD, Pieces, remove_repeated_spans

# Perfect difference sets keyed by period. Each nonzero difference occurs exactly once, so these covers are minimal.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_SELECTIVE_ANCHOR_WORDS = 8


def remove_repeated_words(
    docs: DataFrame, window_words: int = 20, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position. Windows are matched against the original
    input. The result has one row per input row: `doc_id`, `n_words`, the maximal `removed` spans as
    structs of `start` and `end`, and `text`, the remaining words joined by single spaces.

    Null text has no words. Rows with the same id are ordered by start position only, so duplicate rows get
    identical results. A row with a null id keeps all its words and does not affect other rows. Very long
    texts are searched in full, in chunks. Other columns are ignored, and empty input produces empty output.
    """
    if window_words < 2:
        raise ValueError("window_words must be at least 2.")
    max_period = max(1, window_words - _SELECTIVE_ANCHOR_WORDS + 1)
    period = max(period for period in DIFFERENCE_COVERS if period <= max_period)
    result = remove_repeated_spans(
        docs,
        DifferenceCoverMatcher(window_words, period, DIFFERENCE_COVERS[period]),
        crowd,
    )
    return result.selectExpr(
        "doc_id", "n_tokens AS n_words", "removed", "CAST(kept AS STRING) AS text"
    )


class _WordTokens(Words):
    separator = b" "

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        words = pa.ListArray.from_arrays(
            [0, len(self.words)], self.words.cast(pa.binary())
        )
        joined = pc.binary_join(words, self.separator)[0].as_py()
        byte_offsets = lengths_to_offsets(pc.binary_length(self.words).to_numpy() + 1)
        spans = zip(
            byte_offsets[starts].tolist(),
            np.maximum(byte_offsets[ends] - 1, 0).tolist(),
        )
        return pa.array([joined[start:end] for start, end in spans], pa.binary())


@dataclass(frozen=True)
class DifferenceCoverMatcher:
    """Finds equal windows of `width` words by extending anchors sampled at the `cover` positions."""

    width: int
    period: int
    cover: tuple[int, ...]
    within_documents = True

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a, b in product(self.cover, repeat=2)})
            < self.period
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}."
            )

    @property
    def anchor_words(self) -> int:
        """Anchor length in words, chosen so that an anchor at offset `period - 1` still fits in the window."""
        return self.width - self.period + 1

    def tokenize(self, texts: pa.Array) -> _WordTokens:
        """Split the texts into words."""
        return _WordTokens.of(texts.cast(pa.string(), safe=False))

    def pieces(self, tokens: Words, offsets: np.ndarray) -> Pieces:
        """Return an anchor for each cover position, with the range of windows that contain it."""
        lengths = np.diff(tokens.bounds)
        n_candidates = np.where(
            lengths >= self.width, lengths - self.anchor_words + 1, 0
        )
        in_cover = np.isin(np.arange(self.period), self.cover)[
            concat_ranges(offsets, n_candidates) % self.period
        ]
        anchors = concat_ranges(tokens.bounds[:-1], n_candidates)[in_cover]
        row_indices = lengths_to_parent_indices(n_candidates)[in_cover]

        word_hashes = tokens.hashes()
        keys = np.zeros(len(anchors), np.uint64)
        for offset in range(self.anchor_words):
            keys = mix64(keys + word_hashes[anchors + offset])
        first_starts = np.maximum(anchors - self.period + 1, tokens.bounds[row_indices])
        last_starts = np.minimum(anchors, tokens.bounds[row_indices + 1] - self.width)
        return Pieces(
            keys.view(np.int64), anchors, first_starts, last_starts - first_starts + 1
        )

    def window_keys(self, tokens: Words) -> np.ndarray:
        """Hash each window."""
        return hash_windows(tokens.hashes(), self.width).view(np.int64)

    def equal_windows(
        self, tokens: Words, pieces: Pieces
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Extend all anchors at once by partition refinement, splitting a class wherever the next words differ."""
        word_ids = tokens.numbers()

        def refine_at_offset(class_ids: np.ndarray, offset: int) -> np.ndarray:
            # Reading past a text boundary is harmless because none of the anchor's windows extend that far.
            return _refine_classes(
                class_ids, word_ids.take(pieces.anchor + offset, mode="clip")
            )

        anchor_classes = reduce(
            refine_at_offset, range(self.anchor_words), pd.factorize(pieces.key)[0]
        )
        left_classes = list(
            accumulate(
                range(-1, -self.period, -1), refine_at_offset, initial=anchor_classes
            )
        )
        right_classes = list(
            accumulate(
                range(self.anchor_words, self.width),
                refine_at_offset,
                initial=anchor_classes,
            )
        )
        for anchor_offset, indices in pieces.by_lead():
            yield pieces.anchor[indices] - anchor_offset, _refine_classes(
                left_classes[anchor_offset][indices],
                right_classes[-1 - anchor_offset][indices],
            )


def _refine_classes(class_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct `(class id, value)` pair."""
    return pd.factorize(class_ids * (values.max(initial=0) + 1) + values)[0]
