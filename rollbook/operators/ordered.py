"""Running totals and lag/lead over ordered groups that may be heavily skewed.

A plain window processes a whole group in one task. Here a large group is split into consecutive
*blocks*: the window runs within each block, and only one summary row per block goes through
a window over the whole group. Rows that are split into blocks carry two columns:

* `BLOCK_COLUMN` is non-decreasing in the sort order of a group.
* `SPLIT_COLUMN` is true at least for the groups that have several blocks. Only these are summarised.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.operators.partitioning import look_up, get_shuffle_partitions
from rollbook.workspace import Store, materialize_as_table

BLOCK_COLUMN = "_block"
SPLIT_COLUMN = "_split"

MAX_WINDOW_ROWS = 50_000
"""Groups of up to this many rows are processed as a single block."""

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, store: Store
) -> DataFrame:
    """Add `output_col`, a 0-based global row number in `order_by` order.

    The rows are range-partitioned, sorted and materialized. Only the partition sizes are collected to the driver.
    """
    sorted_df = store(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return sorted_df.withColumn(
        output_col,
        F.get(long_array_literal(list(offsets)), partition_id)
        + F.col(output_col) % (1 << _ROW_BITS),
    )


def add_cumulative_offset(
    df: DataFrame, size: Column, keys: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add `output_col`, the sum of `size` over all preceding rows. Return the result and the grand total.

    The order is arbitrary but determined by `keys`, which must identify a row. Rows are hashed into one bucket
    per shuffle partition, and only the bucket totals are collected to the driver. The input is read twice.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), num_buckets).cast("int")
    sizes = dict(df.groupBy(bucket).agg(F.sum(size)).collect())
    bucket_offsets = list(
        accumulate((sizes.get(i, 0) for i in range(num_buckets)), initial=0)
    )
    preceding_rows = (
        Window.partitionBy(bucket)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.get(long_array_literal(bucket_offsets), bucket) + F.zeroifnull(
        F.sum(size).over(preceding_rows)
    )
    return df.withColumn(output_col, offset), bucket_offsets[-1]


def long_array_literal(values: Sequence[int]) -> Column:
    """Return a constant array that is a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "ARRAY<BIGINT>")


@dataclass(frozen=True)
class Ordering:
    """Window operations over rows grouped by `keys` and sorted ascending by `order`.

    The keys must not be null, and `order` must be unique within a group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK_COLUMN]

    def within_block(self) -> WindowSpec:
        """Return the ordered window over the rows of one block."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    def across_blocks(self) -> WindowSpec:
        """Return the window over the block summaries of one group."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def join_summaries(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Left join each row to its block summary. `df` is already partitioned by block, so it is not reshuffled."""
        return df.join(summaries.hint("shuffle_hash"), self.block_keys, "left")

    def in_blocks(self, df: DataFrame, max_rows: int = MAX_WINDOW_ROWS) -> DataFrame:
        """Add `BLOCK_COLUMN` and `SPLIT_COLUMN` to input that has no natural blocks and is cheap to re-read.

        Groups larger than `max_rows` are split by range partitioning, which adapts to any data
        distribution, and materialized so that a retried task sees the same block boundaries.
        """
        keys = list(self.keys)
        hot_keys = (
            df.groupBy(keys).count().filter(F.col("count") > max_rows).select(keys)
        )
        partitioned_df = look_up(df, hot_keys, keys, "semi").repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *self.order
        )
        split_df = materialize_as_table(
            partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
        )
        unsplit_df = look_up(
            df, split_df.select(keys).distinct(), keys, "anti"
        ).withColumn(BLOCK_COLUMN, F.lit(0))
        return unsplit_df.withColumn(SPLIT_COLUMN, F.lit(False)).unionByName(
            split_df.withColumn(SPLIT_COLUMN, F.lit(True))
        )

    def running_total(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add `output_col`, the cumulative sum of `value` within the group, including the current row."""
        block_cumsum = F.sum(value).over(
            self.within_block().rowsBetween(Window.unboundedPreceding, 0)
        )
        preceding_blocks = self.across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = (
            df.filter(SPLIT_COLUMN)
            .groupBy(*self.block_keys)
            .agg(F.sum(value).alias("_total"))
            .select(
                *self.block_keys,
                F.sum("_total").over(preceding_blocks).alias("_offset"),
            )
        )
        joined_df = self.join_summaries(
            df.withColumn(output_col, block_cumsum), offsets
        )
        return joined_df.withColumn(
            output_col, F.col(output_col) + F.zeroifnull("_offset")
        ).drop("_offset")

    def number(
        self, df: DataFrame, output_col: str, max_rows: int = MAX_WINDOW_ROWS
    ) -> DataFrame:
        """Add `output_col`, the 1-based row number within the group."""
        return self.running_total(self.in_blocks(df, max_rows), output_col, F.lit(1))

    def neighbours(
        self, df: DataFrame, specs: Mapping[str, tuple[str, int]]
    ) -> DataFrame:
        """Add a column for each `name: (column, offset)` in `specs`, from the previous (-1) or next (1) row."""
        row_window = self.within_block()
        sort_key = F.struct(*self.order)
        block_window = self.across_blocks()
        in_block_cols = {}
        boundary_aggs = []
        cross_block_cols = {}
        for name, (column, offset) in specs.items():
            # Wrap the value in a struct to distinguish a null value from a missing neighbour.
            wrapped = F.struct(F.col(column).alias("value"))
            in_block_cols[name] = F.lead(wrapped, offset).over(row_window)
            boundary_aggs.append(
                (F.min_by if offset > 0 else F.max_by)(wrapped, sort_key).alias(name)
            )
            cross_block_cols[f"_beyond_{name}"] = F.lead(name, offset).over(
                block_window
            )

        summaries = (
            df.filter(SPLIT_COLUMN)
            .groupBy(*self.block_keys)
            .agg(*boundary_aggs)
            .withColumns(cross_block_cols)
            .drop(*specs)
        )
        joined_df = self.join_summaries(df.withColumns(in_block_cols), summaries)
        output_cols = {
            name: F.coalesce(name, f"_beyond_{name}")["value"] for name in specs
        }
        return joined_df.withColumns(output_cols).drop(*cross_block_cols)
