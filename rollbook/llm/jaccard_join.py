"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal built on it.

Candidate pairs are texts that share a `part_enum` signature, and each edge is verified against their
shingles. Identical texts are treated as one throughout. The pairs in a signature bucket are never enumerated:

1. Each text is verified against one *pivot*, the most representative text it shares a signature with. Texts
   that match are connected through the pivot, so any number of near-duplicates needs no further comparison.
2. That leaves texts that did not match, and buckets that span several pivots. A text is pruned if it has too
   many unique shingles to match even the smallest text in its buckets, as is typical of filled-in templates.
3. The rest are partitioned into blocks of bounded size. Each task verifies the candidates between two blocks
   using matrix multiplication and returns only a spanning forest of the matches.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import SLICE_BYTES, group_into_lists, lengths_to_parent_indices
from rollbook.llm.census import KeyCounts, map_with_key_counts
from rollbook.llm.corpus import (
    WORD_PATTERN,
    doc_id_as_long,
    select_id_and_text,
    text_digest,
)
from rollbook.llm.part_enum import PartEnum, mark_prefix_signatures
from rollbook.operators.components import label_connected_components
from rollbook.operators.partitioning import look_up
from rollbook.session import session_setting
from rollbook.workspace import (
    Store,
    materialize_as_table,
    scratch_tables,
    with_target_file_size,
)

BLOCK_SHINGLES = 131_072
"""Approximate number of shingles per block."""

# Each text counts as at least this many shingles, which bounds the number of texts per block.
_MIN_WEIGHT = 256
_MATRIX_COLUMNS = 4096
_TEXTS_PER_FILE = 20_000
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHINGLE_SETS_SCHEMA = "doc_id LONG, digest BINARY, n_shingles LONG, oddness DOUBLE, signatures ARRAY<LONG>, shingles ARRAY<LONG>"


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document is represented by its set of `shingle_words`-word shingles, with ASCII letters lowercased; a
    shorter document has a single shingle. Two documents match if their Jaccard similarity is at least
    `threshold`. Null texts and texts without words match nothing. Every row is a document, so duplicate rows
    match each other. Rows with a null id match as usual, but never supply the component id. Long texts are
    not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    with scratch_tables(docs.sparkSession) as store:
        signature_sets, leaders = _compute_components(
            docs,
            _build_signature_scheme(shingle_words, threshold),
            block_shingles,
            store,
        )
        labelled = look_up(signature_sets, leaders, ["digest"])
        return materialize_as_table(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(leader.first_id, doc_id) AS component_id",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    untrimmed: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each component of `find_jaccard_components`.

    Rows without words are always kept. Other duplicate rows are reduced to one. Ties on id are broken by content.

    If lines have been removed from the texts, also pass the `untrimmed` documents. A row is then also dropped if
    a row with a smaller id was in the same component before trimming. This does not apply to rows whose text is
    not a trimmed version of the original with that id.
    """
    trimmed_duplicates = (
        None
        if untrimmed is None
        else _find_trimmed_duplicates(docs, untrimmed, shingle_words, threshold)
    )
    with scratch_tables(docs.sparkSession) as store:
        _, leaders = _compute_components(
            docs,
            _build_signature_scheme(shingle_words, threshold),
            BLOCK_SHINGLES,
            store,
        )
    keyed = docs.select(
        F.struct("*").alias("document"),
        doc_id_as_long().alias("doc_id"),
        text_digest().alias("digest"),
    )
    if trimmed_duplicates is None:
        labelled = look_up(keyed, leaders, ["digest"])
    else:
        labelled = look_up(
            keyed, leaders.join(trimmed_duplicates, "digest", "full"), ["digest"]
        )
        labelled = labelled.where("(doc_id = remnant_id) IS NOT TRUE")
    leader_rows = labelled.where(
        "digest <=> leader.digest AND doc_id <=> leader.first_id"
    )
    deduplicated = leader_rows.groupBy("leader").agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    return (
        labelled.where("leader IS NULL")
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )


def _find_trimmed_duplicates(
    docs: DataFrame, untrimmed: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the `digest` of each text trimmed from a non-first member of a component, and the smallest such id."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    components = find_jaccard_components(untrimmed, shingle_words, threshold)
    originals = select_id_and_text(untrimmed).select(
        F.col("doc_id").alias("id"), line_hashes.alias("all_lines")
    )
    # Skip ids with texts in several components, since their trimmed text cannot be attributed to one.
    component_bounds = F.min("component_id").alias("component"), F.max(
        "component_id"
    ).alias("last")
    unambiguous_ids = (
        components.groupBy("doc_id").agg(*component_bounds).where("component = last")
    )
    trimmed = select_id_and_text(docs).where(F.col("text").rlike(WORD_PATTERN))
    trimmed = trimmed.select(
        "doc_id", text_digest().alias("digest"), line_hashes.alias("lines")
    )
    is_trimmed_version = (F.col("doc_id") == F.col("id")) & (
        F.size(F.array_except("lines", "all_lines")) == 0
    )
    members = trimmed.join(originals, is_trimmed_version, "semi")
    with scratch_tables(docs.sparkSession) as store:
        members = store(
            members.join(unambiguous_ids, "doc_id").select(
                "doc_id", "digest", "component"
            )
        )
        first_ids = members.groupBy("component").agg(F.min("doc_id").alias("first_id"))
        duplicates = look_up(members, first_ids, ["component"]).where(
            "doc_id > first_id"
        )
        return materialize_as_table(
            duplicates.groupBy("digest").agg(F.min("doc_id").alias("remnant_id"))
        )


def find_jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return every matching pair of distinct texts as `doc_id`, `other_id` and `similarity`.

    Matches are defined as in `find_jaccard_components`, and each text is identified by its smallest id. Unlike
    the components, this result grows quadratically with the size of a near-duplicate cluster.
    """
    scheme = _build_signature_scheme(shingle_words, threshold)
    with scratch_tables(docs.sparkSession) as store:
        texts = store(
            _select_candidate_texts(_build_signature_sets(docs, scheme, store))
        )
        unconnected = store(
            _check_against_pivots(texts, scheme).withColumn("follows", F.lit(False))
        )
        candidates = store(_prune_candidates(unconnected, scheme))
        edges = _check_in_blocks(
            candidates, scheme, block_shingles, spanning=False
        ).distinct()
        for side in ("a", "b"):
            edges = edges.join(
                texts.selectExpr(f"node AS {side}", f"first_id AS {side}_id"), side
            )
        sorted_ids = F.sort_array(F.array("a_id", "b_id"))
        return materialize_as_table(
            edges.select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_id"),
                "similarity",
            )
        )


def _build_signature_scheme(shingle_words: int, threshold: float) -> PartEnum:
    if shingle_words < 1 or not 0.01 <= threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold from 0.01 to 1."
        )
    return PartEnum(shingle_words, Fraction(threshold).limit_denominator(10_000))


def _compute_components(
    docs: DataFrame, scheme: PartEnum, block_shingles: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the signature sets, and a mapping from each candidate text's `digest` to its component's `leader`."""
    signature_sets = _build_signature_sets(docs, scheme, store)
    row_count = signature_sets.count()
    store, materialize = (
        with_target_file_size(writer, row_count, _TEXTS_PER_FILE)
        for writer in (store, materialize_as_table)
    )
    texts = store(_select_candidate_texts(signature_sets))
    checked = store(_check_against_pivots(texts, scheme))
    candidates = store(_prune_candidates(checked, scheme))
    edges = _check_in_blocks(candidates, scheme, block_shingles, spanning=True).select(
        "a", "b"
    )
    labels = label_connected_components(
        store(edges.union(checked.where("follows").select("node", "pivot"))), store
    )

    labelled = texts.join(labels, "node", "left").selectExpr(
        "digest", "first_id", "coalesce(label, node) AS label"
    )
    leader = F.min(
        F.struct(F.isnull("first_id").alias("nameless"), "first_id", "digest")
    ).alias("leader")
    leaders = look_up(
        labelled, labelled.groupBy("label").agg(leader), ["label"]
    ).select("digest", "leader")
    return signature_sets, materialize(leaders)


def _build_signature_sets(docs: DataFrame, scheme: PartEnum, store: Store) -> DataFrame:
    """Materialize each row's shingle count and shared prefix signatures, plus its shingles if it has such signatures."""

    def extract_signature_keys(
        rows: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, int]]:
        yield scheme.signatures(scheme.shingle_sets(rows["text"])).keys.ravel(), 0

    texts = select_id_and_text(docs).withColumn("digest", text_digest())
    # Limit the Arrow batch size: each batch is copied several times off-heap, and only one slice is processed at a time.
    with session_setting(docs.sparkSession, _ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES):
        return store(
            map_with_key_counts(
                texts,
                extract_signature_keys,
                partial(_choose_signatures, scheme),
                _SHINGLE_SETS_SCHEMA,
                store,
            )
        )


def _choose_signatures(
    scheme: PartEnum, rows: pa.RecordBatch, census: KeyCounts
) -> Iterator[pa.RecordBatch]:
    shingle_sets = scheme.shingle_sets(rows["text"])
    signatures = scheme.signatures(shingle_sets)
    keys = signatures.keys.ravel()
    signature_rows = signatures.owners
    counts, _ = census.look_up(keys)
    is_selected = mark_prefix_signatures(signatures, counts) & (counts > 1)
    # Mean inverse signature frequency. The original in a near-duplicate cluster has the fewest unique signatures.
    rarity = np.bincount(signature_rows, 1 / counts, len(rows)) / np.bincount(
        signature_rows, minlength=len(rows)
    ).clip(1)

    shingle_rows = lengths_to_parent_indices(shingle_sets.sizes)
    shingle_mask = (np.bincount(signature_rows[is_selected], minlength=len(rows)) > 0)[
        shingle_rows
    ]
    yield pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "digest": rows["digest"],
            "n_shingles": shingle_sets.sizes,
            "oddness": rarity,
            "signatures": group_into_lists(
                keys[is_selected], signature_rows[is_selected], len(rows)
            ),
            "shingles": group_into_lists(
                shingle_sets.shingles[shingle_mask].view(np.int64),
                shingle_rows[shingle_mask],
                len(rows),
            ),
        }
    )


def _select_candidate_texts(signature_sets: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct text that shares a signature, even if only with its exact duplicates."""
    first_values = [
        F.first(name).alias(name)
        for name in ("n_shingles", "oddness", "signatures", "shingles")
    ]
    texts = (
        signature_sets.where("size(signatures) > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), *first_values)
    )
    return texts.withColumn("node", F.monotonically_increasing_id())


def _check_against_pivots(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the texts that have a candidate, each with its `pivot` and a `follows` flag set if it matches that pivot."""
    members = texts.select(
        "node",
        F.struct("oddness", "node").alias("claim"),
        F.explode("signatures").alias("key"),
    )
    buckets = (
        members.groupBy("key")
        .agg(F.min("claim").alias("best"), F.count("*").alias("size"))
        .where("size > 1")
    )
    pivots = look_up(members, buckets, ["key"], "inner").groupBy("node")
    pivots = pivots.agg(
        F.min("best")["node"].alias("pivot"), F.collect_list("key").alias("signatures")
    )

    paired = texts.select("node", "n_shingles", "shingles").join(pivots, "node")
    paired = look_up(
        paired,
        texts.selectExpr("node AS pivot", "shingles AS pivot_shingles"),
        ["pivot"],
    )
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    matches_pivot = scheme.is_similar(
        intersection_size, F.col("n_shingles"), F.size("pivot_shingles")
    )
    return paired.withColumn("follows", matches_pivot).drop("pivot_shingles")


def _prune_candidates(checked: DataFrame, scheme: PartEnum) -> DataFrame:
    """Keep texts that have a candidate not yet connected to them, and enough shared shingles to possibly match one."""
    members = checked.select(
        "node", "n_shingles", "pivot", "follows", F.explode("signatures").alias("key")
    )
    is_unresolved = F.expr("min(pivot) != max(pivot) OR NOT every(follows) AS is_open")
    buckets = (
        members.groupBy("key")
        .agg(F.min("n_shingles").alias("smallest"), is_unresolved)
        .where("is_open")
    )
    min_candidate_sizes = (
        look_up(members, buckets, ["key"], "inner")
        .groupBy("node")
        .agg(F.min("smallest").alias("smallest"))
    )
    texts = checked.join(min_candidate_sizes, "node")

    by_shingle = texts.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).where("holders = 1")
    shared_count = F.col("n_shingles") - F.zeroifnull("count")
    can_match = scheme.is_similar(
        shared_count, F.col("n_shingles"), F.greatest("smallest", shared_count)
    )
    return (
        texts.join(unique_shingles.groupBy("node").count(), "node", "left")
        .where(can_match)
        .select(*checked.columns)
    )


def _check_in_blocks(
    checked: DataFrame, scheme: PartEnum, block_shingles: int, spanning: bool
) -> DataFrame:
    """Return edges `(a, b, similarity)` between candidates, skipping pairs that already match the same pivot.

    Each pivot's texts form two groups (the `camp` column): those that match it and those that do not. A text is
    compared with the groups of its own pivot that it is not yet connected to, and with other groups only if it
    shares a signature with them. It is replicated to every block of each target group (the `host` column).
    """
    texts = checked.withColumn("camp", F.struct("pivot", "follows"))
    group_weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
    block_counts = texts.groupBy("camp").agg(
        F.ceil(group_weight / block_shingles).alias("blocks")
    )

    members = texts.select("node", "camp", F.explode("signatures").alias("key"))
    collisions = members.join(
        members.selectExpr("key", "camp AS host").distinct(), "key"
    )
    cross_pivot = (
        collisions.where("camp.pivot != host.pivot")
        .select("node", "camp", "host")
        .distinct()
    )
    same_pivot = texts.selectExpr(
        "node",
        "camp",
        "explode(IF(follows, array(false), array(false, true))) AS follows",
    )
    comparisons = cross_pivot.union(
        same_pivot.select("node", "camp", F.struct("camp.pivot", "follows"))
    )
    comparisons = look_up(
        look_up(comparisons, block_counts, ["camp"]),
        block_counts.toDF("host", "host_blocks"),
        ["host"],
        "inner",
    )
    tiles = comparisons.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("host_blocks") - 1))
    ).selectExpr(
        "node",
        "sort_array(array(struct(camp, pmod(xxhash64(node), blocks) AS block), struct(host AS camp, block))) AS tile",
    )
    by_tile = tiles.join(
        checked.select("node", "signatures", "shingles"), "node"
    ).groupBy("tile")
    return by_tile.applyInArrow(
        lambda tile: _find_similar_pairs(scheme, tile, spanning),
        "a BIGINT, b BIGINT, similarity DOUBLE",
    )


def _find_similar_pairs(scheme: PartEnum, tile: pa.Table, spanning: bool) -> pa.Table:
    nodes = tile["node"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    overlaps = _compute_intersection_sizes(tile["shingles"])
    adjacency = (
        _compute_intersection_sizes(tile["signatures"]) > 0
    ) & scheme.is_similar(overlaps, sizes[:, None], sizes)
    a, b = (
        _build_spanning_forest(adjacency)
        if spanning
        else np.nonzero(adjacency & (nodes[:, None] < nodes))
    )
    return pa.table(
        {
            "a": nodes[a],
            "b": nodes[b],
            "similarity": overlaps[a, b] / (sizes[a] + sizes[b] - overlaps[a, b]),
        }
    )


def _compute_intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only the off-diagonal entries are meaningful."""
    rows = lengths_to_parent_indices(pc.list_value_length(sets).to_numpy())
    elements = pd.Index(pc.list_flatten(sets).to_numpy())
    is_shared = elements.duplicated(keep=False)
    rows, (columns, distinct_elements) = (
        rows[is_shared],
        elements[is_shared].factorize(),
    )
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, len(distinct_elements), _MATRIX_COLUMNS):
        in_chunk = (columns >= offset) & (columns < offset + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, len(distinct_elements) - offset)),
            np.float32,
        )
        incidence[rows[in_chunk], columns[in_chunk] - offset] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _build_spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest of a symmetric adjacency matrix, as parent and child indices."""
    parents = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        if parents[root] < 0:
            parents[root], queue = root, [root]
            for node in queue:
                unvisited = np.flatnonzero(adjacency[node] & (parents < 0))
                parents[unvisited] = node
                queue.extend(unvisited)
    children = np.flatnonzero(parents != np.arange(len(adjacency)))
    return parents[children], children
