"""Transforms on decoded pages with the schema `(key, page_no, text, error)`, where the key identifies the document."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.operators.ordered import BLOCK_COLUMN, SPLIT_COLUMN, Ordering
from rollbook.operators.partitioning import estimate_partitions

PAGES_PER_BLOCK = 128
"""Maximum number of pages of one document that a task must hold at once."""

_OUTSIDE_FIRST_BLOCK_CONDITION = f"page_no < 0 OR page_no >= {PAGES_PER_BLOCK}"
# Compressed text expands to one row per line, and a task may hold several sorted copies of those rows.
_LINE_EXPANSION_FACTOR = 45


def is_valid_page() -> Column:
    """Return whether a page was decoded successfully. Empty text is valid; partial text with an error is not."""
    return F.expr("error IS NULL AND text IS NOT NULL")


def page_block_id() -> Column:
    """Return the ID of the block that contains the page."""
    return F.expr(f"CAST(floor(page_no / {PAGES_PER_BLOCK}) AS INT)")


def good_pages(pages: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the deduplicated valid pages, partitioned by page, for steps that process each page independently."""
    return (
        pages.filter(is_valid_page())
        .select(key, "page_no", "text")
        .dropDuplicates([key, "page_no"])
    )


def pages_in_order(pages: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the deduplicated valid pages, partitioned for steps that depend on reading order across pages.

    Documents are split into blocks of pages, as described in `ordered`. The text is shuffled once, unless
    the lines assigned to a core would not fit in its memory. It is then shuffled twice, into more partitions.
    """
    return _collect_page_blocks(pages, key).selectExpr(
        f"`{key}`", BLOCK_COLUMN, SPLIT_COLUMN, "inline(pages)"
    )


def _collect_page_blocks(pages: DataFrame, key: str) -> DataFrame:
    """Collect each block's valid pages into the sorted array `pages`, deduplicating before the final shuffle."""
    split_blocks = (
        pages.filter(_OUTSIDE_FIRST_BLOCK_CONDITION)
        .select(key, F.explode(F.array(page_block_id(), F.lit(0))).alias(BLOCK_COLUMN))
        .groupBy(key, BLOCK_COLUMN)
        .agg(F.expr(f"true AS {SPLIT_COLUMN}"))
    )
    # Filter nulls explicitly: the join would add these checks to its own branch only, preventing shuffle reuse.
    valid_df = pages.withColumn(BLOCK_COLUMN, page_block_id()).filter(
        is_valid_page() & F.isnotnull(key) & F.isnotnull(BLOCK_COLUMN)
    )
    if num_partitions := estimate_partitions(pages, _LINE_EXPANSION_FACTOR):
        valid_df = _deduplicate_within_partitions(
            valid_df, key, num_partitions
        ).repartition(num_partitions, key, BLOCK_COLUMN)
        split_blocks = split_blocks.repartition(num_partitions, key, BLOCK_COLUMN)
    blocks = valid_df.groupBy(key, BLOCK_COLUMN).agg(
        F.expr("sort_array(collect_set(struct(page_no, text))) AS pages")
    )
    return blocks.join(split_blocks.hint("shuffle_hash"), [key, BLOCK_COLUMN], "left")


def _deduplicate_within_partitions(
    pages: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Keep one copy of each page per input partition, so that no task receives all duplicates of a page."""
    # An aggregate also deduplicates map-side, but its shuffle always uses the session's partition count.
    tagged_df = pages.select(
        key, BLOCK_COLUMN, "page_no", "text", F.spark_partition_id().alias("_source")
    )
    return (
        tagged_df.repartition(num_partitions, key, "page_no", "_source")
        .distinct()
        .drop("_source")
    )


def text_parts(pages: DataFrame, key: str = "doc_id") -> DataFrame:
    """Concatenate each document's valid pages, with an LF after each, into consecutive parts.

    The full text is the concatenation of the parts in `part_no` order. Most documents have one part;
    a long one has several, since its text may not fit in a single column value.
    """
    text = F.concat(F.array_join("pages.text", "\n"), F.lit("\n"))
    return _collect_page_blocks(pages, key).select(
        key,
        F.col(BLOCK_COLUMN).alias("part_no"),
        F.isnull(SPLIT_COLUMN).alias("is_whole"),
        F.size("pages").alias("good_pages"),
        F.length(text).alias("text_length"),
        text.alias("text"),
    )


def compute_part_digests(
    pages: DataFrame, part_bytes: int = 4096, key: str = "doc_id"
) -> DataFrame:
    """Split each document's UTF-8 text, as concatenated by `text_parts`, into fixed-size parts and hash each.

    Returns a 1-based `part_no`, `byte_offset`, `byte_length` and `part_sha256`. Splits ignore page and
    character boundaries, so identical texts give identical digests regardless of pagination, and any number
    of tasks can process one document. A document without valid pages has one empty part.
    """
    bytes_df = (
        pages_in_order(pages, key)
        .withColumn("bytes", F.expr("binary(text || chr(10))"))
        .drop("text")
    )
    offsets_df = Ordering((key,), ("page_no",)).running_total(
        bytes_df, "end", F.length("bytes").cast("long")
    )
    page_start = F.col("end") - F.length("bytes")

    def slice_page(part: Column) -> Column:
        offset = part * part_bytes - page_start
        length = F.least(offset, F.lit(0)) + part_bytes
        page_slice = F.substring(
            "bytes", (F.greatest(offset, F.lit(0)) + 1).cast("int"), length.cast("int")
        )
        return F.struct(part.alias("part"), page_slice.cast("string").alias("piece"))

    part_indices = F.expr(
        f"sequence((end - length(bytes)) DIV {part_bytes}, (end - 1) DIV {part_bytes})"
    )
    slices_df = offsets_df.select(
        key, "page_no", F.inline(F.transform(part_indices, slice_page))
    )
    placeholders_df = (
        pages.select(key)
        .distinct()
        .selectExpr("*", "0 AS page_no", "0L AS part", "'' AS piece")
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("page_no", "piece")))["piece"], ""
    ).cast("binary")
    return (
        slices_df.union(placeholders_df)
        .groupBy(
            key,
            (F.col("part") + 1).alias("part_no"),
            (F.col("part") * part_bytes).alias("byte_offset"),
        )
        .agg(
            F.length(content).cast("long").alias("byte_length"),
            F.sha2(content, 256).alias("part_sha256"),
        )
    )


def compute_text_digests(parts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return `text_sha256` for each document in the output of `text_parts`.

    SHA-256 cannot be computed in parallel, so the parts of a long document are streamed
    through a single hasher in order. Only the hash state is held in memory.
    """
    single_part_digests = parts.filter("is_whole").select(
        key, F.sha2("text", 256).alias("text_sha256")
    )
    sorted_parts = (
        parts.filter("NOT is_whole")
        .repartition(key)
        .sortWithinPartitions(key, "part_no")
    )
    schema = StructType(
        [
            StructField(key, parts.schema[key].dataType),
            StructField("text_sha256", StringType()),
        ]
    )
    return single_part_digests.unionByName(
        sorted_parts.select(key, "text").mapInArrow(_hash_consecutive_parts, schema)
    )


def _hash_consecutive_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_digest_batch():
        columns = [
            pa.array([current_key.as_py()], current_key.type),
            pa.array([hasher.hexdigest()]),
        ]
        return pa.record_batch(columns, names=[batch.schema.names[0], "text_sha256"])

    current_key = hasher = None
    for batch in batches:
        for doc_key, text in zip(*batch.columns):
            if hasher is None or doc_key != current_key:
                if hasher is not None:
                    yield build_digest_batch()
                current_key, hasher = doc_key, hashlib.sha256()
            hasher.update(text.as_buffer())
    if hasher is not None:
        yield build_digest_batch()
