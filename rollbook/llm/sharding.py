"""Assign documents to shards with best-fit-decreasing bin packing, keeping each group in one shard.

Groups are processed in descending size order, and each goes to the shard with the least remaining capacity
that still fits it. Groups of equal size are interchangeable, so packing runs on the size histogram and
gives exactly the same result as placing groups one by one. Only that histogram is collected to the
driver. A corpus of `n` bytes has at most `sqrt(2 n)` distinct sizes, regardless of the number of groups.
Spark then ranks the groups and joins each to the rank range assigned to a shard.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import doc_id_as_long, text_digest, text_or_empty
from rollbook.llm.ordered_set import OrderedSet
from rollbook.operators.ordered import add_global_row_number
from rollbook.operators.partitioning import look_up
from rollbook.workspace import Store, materialize_as_table, scratch_tables

ID_BYTES = 8

SizeHistogram = Sequence[tuple[int, int]]
"""`(size, group count)` pairs in descending size order."""


class Placement(NamedTuple):
    """Assignment of the next `groups` groups, each of `size` bytes, to `shard`."""

    size: int
    groups: int
    shard: int


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Return a manifest with one row per input row: `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    Pass either `capacity` in bytes, to use as few shards as the heuristic allows, or a number of `shards`,
    to balance them using the smallest capacity that fits. Documents with the same `group` key, which
    defaults to their text, share a shard. A group larger than the capacity gets a dedicated shard.
    Shard numbers and the slots within each shard are zero-based.

    A document's size is the UTF-8 byte length of its text plus 8 bytes for its id. Null text is treated as
    empty, and null is a valid group key. Null ids and duplicate rows get their own slots. Groups of equal
    size are ordered by key. With fewer groups than `shards`, the trailing shards stay empty. Very long
    texts are never split. Other columns are ignored, and empty input produces empty output.
    """
    sized_docs = docs.select(
        *_build_group_and_size_columns(group),
        doc_id_as_long().alias("doc_id"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    with scratch_tables(docs.sparkSession) as store:
        sized_docs = store(sized_docs)
        sharded = look_up(
            sized_docs,
            _assign_groups_to_shards(sized_docs, capacity, shards, store),
            ["group"],
            "inner",
        )
        numbered = add_global_row_number(
            sharded,
            ["shard", "group", "doc_id", "text_crc32"],
            "place",
            materialize_as_table,
        )
    numbered = look_up(
        numbered,
        numbered.groupBy("shard").agg(F.min("place").alias("first")),
        ["shard"],
    )
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "place - first AS slot"
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> None:
    """Shard as in `assign_shards` and write Parquet to `<output_dir>/shard=<n>`. The directory must not exist.

    All columns are preserved. An existing `shard` column is prefixed with `former_` until its name is unique.
    """
    shard_alias = "former_shard"
    while shard_alias in map(str.lower, docs.columns):
        shard_alias = f"former_{shard_alias}"
    renamed_cols = [
        F.col(f"`{name}`").alias(shard_alias if name.lower() == "shard" else name)
        for name in docs.columns
    ]
    sized_docs = docs.select(
        *_build_group_and_size_columns(group), F.struct(*renamed_cols).alias("document")
    )
    with scratch_tables(docs.sparkSession) as store:
        sharded = look_up(
            sized_docs,
            _assign_groups_to_shards(sized_docs, capacity, shards, store),
            ["group"],
            "inner",
        )
        sharded.select("document.*", "shard").hint(
            "rebalance", "shard"
        ).write.partitionBy("shard").parquet(output_dir)


def best_fit_decreasing(histogram: SizeHistogram, capacity: int) -> list[Placement]:
    """Pack the groups of a histogram into shards of `capacity` bytes. Ties go to the lowest shard number."""
    placements = []
    open_shards = OrderedSet()
    n_shards = 0
    for size, n_remaining in histogram:
        while n_remaining:
            free_bytes, shard = open_shards.pop_at_least((size, 0)) or (
                max(capacity, size),
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            # The best-fit shard remains the best fit for as long as groups of this size fit in it.
            n_placed = min(n_remaining, free_bytes // size)
            placements.append(Placement(size, n_placed, shard))
            open_shards.add((free_bytes - n_placed * size, shard))
            n_remaining -= n_placed
    return placements


def find_min_capacity(histogram: SizeHistogram, shards: int) -> int:
    """Search for the smallest capacity at which `best_fit_decreasing` needs at most `shards` shards."""
    # A group larger than the average shard size gets a dedicated shard, which lowers the average for the rest.
    remaining_bytes = sum(size * n_groups for size, n_groups in histogram)
    remaining_shards = shards
    for size, n_groups in histogram:
        if size * remaining_shards > remaining_bytes and n_groups < remaining_shards:
            remaining_bytes = remaining_bytes - size * n_groups
            remaining_shards = remaining_shards - n_groups
    lower_bound = max(1, -(-remaining_bytes // remaining_shards))

    def is_feasible(capacity: int) -> bool:
        return all(
            placement.shard < shards
            for placement in best_fit_decreasing(histogram, capacity)
        )

    step = 1
    while not is_feasible(lower_bound + step - 1):
        lower_bound, step = lower_bound + step, step * 4
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + step - 1), True, key=is_feasible
    )


def _build_group_and_size_columns(group: Column | None) -> list[Column]:
    size = F.octet_length(text_or_empty()).cast("long") + ID_BYTES
    return [
        (text_digest() if group is None else group).alias("group"),
        size.alias("size"),
    ]


def _assign_groups_to_shards(
    sized_docs: DataFrame, capacity: int | None, shards: int | None, store: Store
) -> DataFrame:
    """Return the `(group, shard)` mapping for a DataFrame with `group` and `size` columns."""
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    group_sizes = sized_docs.groupBy("group").agg(F.sum("size").alias("size"))
    ranked_groups = add_global_row_number(
        group_sizes, [F.desc("size"), "group"], "rank", store
    )
    size_counts = (
        ranked_groups.groupBy("size")
        .count()
        .toArrow()
        .sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )

    placements = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    rank_bounds = list(
        accumulate((placement.groups for placement in placements), initial=0)
    )
    rank_ranges = {
        "size": pa.array([placement.size for placement in placements], pa.int64()),
        "first": pa.array(rank_bounds[:-1], pa.int64()),
        "end": pa.array(rank_bounds[1:], pa.int64()),
        "shard": pa.array([placement.shard for placement in placements], pa.int32()),
    }
    joined = ranked_groups.join(
        sized_docs.sparkSession.createDataFrame(pa.table(rank_ranges)), "size"
    )
    return joined.filter("first <= rank AND rank < end").select("group", "shard")
