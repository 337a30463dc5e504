"""Detect license names and notices, including reworded ones, using diagonal voting.

1. Each word n-gram of a document is hashed and joined to its positions in the templates.
2. Each hit votes for a *diagonal*: its document position minus its template position. All hits of an
   exact copy lie on one diagonal, and each inserted or deleted word shifts the remaining hits by one.
3. Neighbouring diagonals are merged into bands. One edit removes at most n hits, so bands with too few
   votes cannot contain a match and are pruned without false negatives.
4. The words in the remaining bands are aligned with the template to get the exact spans.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import (
    Words,
    group_into_lists,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_slices,
    hash_windows,
)
from rollbook.llm.corpus import select_id_and_text
from rollbook.llm.license_templates import TEMPLATES, Template
from rollbook.operators.partitioning import lookup_join_batch
from rollbook.workspace import materialize_as_table

MAX_TEMPLATE_WORDS = 1_000_000
"""Limit on the total word count of all templates, since they are broadcast."""

_DOCUMENT_KEY = ["doc_id", "text_key"]
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class _CompiledTemplate(NamedTuple):
    """A template that has been tokenized and hashed for matching."""

    label: str
    words: list[bytes]
    gram_words: int
    grams: np.ndarray
    max_edits: int


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `matches`, their sorted `labels` and their highest similarity as `score`.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with ASCII letters lowercased. A match has
    0-based word offsets `start` and `end`, its `template` index, the `label`, the word-level edit distance
    `edits`, and a `similarity` of `1 - edits / template length`. A template's tolerance sets the edits it
    allows, capped so that at least one of its n-grams stays intact. Templates that allow no edits report
    every occurrence. For other templates, a match that mostly overlaps better ones is dropped; ties go to
    the longer template, then the earlier template and position.

    A null or empty text has no words, no matches and a score of 0. Long texts are not truncated.
    Duplicate rows and null ids are processed like any other row. Other columns are ignored, and empty
    input gives an empty result.
    """
    patterns = _compile_templates(templates, gram_words)
    texts = select_id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    regions = materialize_as_table(
        _find_candidate_regions(_count_diagonal_votes(texts, patterns))
    )
    with_regions = lookup_join_batch(texts, regions, _DOCUMENT_KEY, "left")
    scanned = with_regions.mapInArrow(
        partial(_verify_candidates, patterns), from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )
    labels = F.sort_array(F.array_distinct("matches.label"))
    return scanned.withColumns(
        {"labels": labels, "score": F.zeroifnull(F.array_max("matches.similarity"))}
    )


def _compile_templates(
    templates: Sequence[Template], gram_words: int
) -> list[_CompiledTemplate]:
    patterns = []
    for template in templates:
        words = Words.alphanumeric(pa.array([template.text]))
        length = len(words.words)
        if min(length, gram_words) < 1 or not 0 <= template.tolerance < 1:
            raise ValueError(
                "Templates and grams need a word, and a tolerance must be from 0 to below 1."
            )
        width = min(gram_words, length)
        ngrams = hash_windows(words.hashes(), width).view(np.int64)
        max_edits = min(int(template.tolerance * length), length // width - 1)
        patterns.append(
            _CompiledTemplate(
                template.label,
                words.words.cast(pa.binary()).to_pylist(),
                width,
                ngrams,
                max_edits,
            )
        )
    if not 0 < sum(len(pattern.words) for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all."
        )
    return patterns


def _count_diagonal_votes(
    texts: DataFrame, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Count n-gram hits as `votes` per document, `template` and `diagonal`."""
    widths = sorted({pattern.gram_words for pattern in patterns})
    hashed = texts.mapInArrow(
        partial(_hash_ngrams, widths),
        "doc_id BIGINT, text_key BIGINT, grams ARRAY<BIGINT>",
    )
    ngrams = hashed.select(*_DOCUMENT_KEY, F.posexplode("grams").alias("place", "gram"))
    hits = ngrams.join(
        F.broadcast(_build_template_index(texts.sparkSession, patterns)), "gram"
    )
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    return hits.groupBy(*_DOCUMENT_KEY, "template", diagonal).agg(
        F.count("*").alias("votes"),
        *[F.max(name).alias(name) for name in ("length", "max_edits", "votes_needed")],
    )


def _hash_ngrams(
    widths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = Words.alphanumeric(batch["text"])
        hashes = words.hashes()
        for width in widths:
            counts = (np.diff(words.bounds) - width + 1).clip(0)
            ngrams = hash_windows(hashes, width).view(np.int64)[
                concat_ranges(words.bounds[:-1], counts)
            ]
            yield batch.select(_DOCUMENT_KEY).append_column(
                "grams",
                group_into_lists(ngrams, lengths_to_parent_indices(counts), len(batch)),
            )


def _build_template_index(
    spark: SparkSession, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    def build_postings(template_id: int, pattern: _CompiledTemplate) -> pa.Table:
        ngram_count = len(pattern.grams)
        max_edits = pattern.max_edits
        min_votes = ngram_count - pattern.gram_words * max_edits
        metadata = {
            "template": template_id,
            "length": len(pattern.words),
            "max_edits": max_edits,
            "votes_needed": min_votes,
        }
        metadata_columns = {
            name: np.full(ngram_count, value) for name, value in metadata.items()
        }
        return pa.table(
            {
                "gram": pattern.grams,
                "template_place": np.arange(ngram_count),
                **metadata_columns,
            }
        )

    return spark.createDataFrame(
        pa.concat_tables(
            map(build_postings, range(len(patterns)), patterns)
        ).combine_chunks()
    )


def _find_candidate_regions(votes: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals into bands, and collect each document's word `regions` for bands with enough votes."""
    diagonal_window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("max_edits")
    flagged = votes.repartition(*_DOCUMENT_KEY).withColumn("is_apart", starts_new_band)
    by_band = flagged.withColumn(
        "band", F.count_if("is_apart").over(diagonal_window)
    ).groupBy(*_DOCUMENT_KEY, "template", "band")
    regions = by_band.agg(
        F.expr("greatest(min(diagonal - max_edits), 0) AS start"),
        F.expr("max(diagonal + length + max_edits) AS end"),
        F.expr("sum(votes) >= max(votes_needed) AS is_promising"),
    )
    region_list = F.collect_list(F.struct("template", "start", "end")).alias("regions")
    return regions.where("is_promising").groupBy(*_DOCUMENT_KEY).agg(region_list)


def _verify_candidates(
    patterns: Sequence[_CompiledTemplate], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = Words.alphanumeric(batch["text"])
        matches = [[]] * len(batch)
        for row in pc.indices_nonzero(batch["regions"].is_valid()).to_pylist():
            doc_words = words.words[words.bounds[row] : words.bounds[row + 1]].cast(
                pa.binary()
            )
            matches[row] = _align_regions(
                patterns, doc_words, batch["regions"][row].as_py()
            )
        yield pa.record_batch(
            [
                batch["doc_id"],
                np.diff(words.bounds),
                pa.array(matches, pa.list_(_MATCH_TYPE)),
            ],
            _SCAN_RESULT_SCHEMA,
        )


def _align_regions(
    patterns: Sequence[_CompiledTemplate], words: pa.Array, regions: list[dict]
) -> list[tuple]:
    """Align one document's regions with their templates, and select matches greedily by descending similarity."""
    candidates = set()
    for template_id, start, end in map(dict.values, regions):
        pattern_words = patterns[template_id].words
        for match_end, edits in enumerate(
            iter_edit_distances(pattern_words, words[start:end].to_pylist()), start + 1
        ):
            if edits <= patterns[template_id].max_edits:
                candidates.add(
                    (
                        edits / len(pattern_words),
                        -len(pattern_words),
                        template_id,
                        match_end,
                        edits,
                    )
                )

    matches, covered = [], np.zeros(len(words), bool)
    for error_rate, _, template_id, end, edits in sorted(candidates):
        label, pattern_words, _, _, max_edits = patterns[template_id]
        start = max(end - len(pattern_words), 0)
        if max_edits:
            if covered[start:end].mean() > 0.5:
                continue
            reversed_words = words[max(start - edits, 0) : end].to_pylist()[::-1]
            start = (
                end
                - 1
                - list(
                    iter_edit_distances(
                        pattern_words[::-1], reversed_words, anchored=True
                    )
                ).index(edits)
            )
            covered[start:end] = True
        matches.append((start, end, template_id, label, edits, 1 - error_rate))
    return sorted(matches)


def iter_edit_distances(
    pattern_words: Sequence, words: Iterable, anchored: bool = False
) -> Iterator[int]:
    """For each word, yield the minimum edit distance between `pattern_words` and any span ending at that word.

    If `anchored`, the span must start at the first word. Uses Myers' bit-parallel algorithm (1999), which encodes
    a column of the distance matrix as two bit vectors: its positive (`vp`) and negative (`vn`) vertical deltas.
    `hp` and `hn` are the corresponding horizontal deltas.
    """
    match_masks = {}
    for position, word in enumerate(pattern_words):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    distance = len(pattern_words)
    last_bit = len(pattern_words) - 1
    vp, vn = (full_mask := (1 << len(pattern_words)) - 1), 0
    for word in words:
        match_or_vn = match_masks.get(word, 0) | vn
        diagonal_zero = ((match_or_vn & vp) + vp) ^ vp | match_or_vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        hp, hn = hp << 1 | anchored, hn << 1
        vp = (hn | ~(diagonal_zero | hp)) & full_mask
        vn = hp & diagonal_zero & full_mask
        yield distance
