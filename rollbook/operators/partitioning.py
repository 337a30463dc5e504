"""Join and repartitioning helpers that distribute skewed keys and large tables across the cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import all_of

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_TASK = 128 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, expansion_factor: int) -> int | None:
    """Estimate the partition count for a step that holds `expansion_factor` bytes per source file byte of `rows`.

    Spark sizes tasks by compressed input bytes, not by the size of the resulting rows.
    Returns None to use the session default, when one task per core is enough or the input is not file-based.
    No data is read.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = [table.relation().sizeInBytes() for table in tables]
    # Sources of unknown size, such as databases, report Long.MaxValue.
    num_partitions = -(
        -sum(size for size in sizes if size < 2**63 - 1)
        * expansion_factor
        // _BYTES_PER_TASK
    )
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return None
    # Avoid the session's partition count: Spark would treat the shuffle as a repeat of the previous one and remove it.
    return num_partitions + (num_partitions == get_shuffle_partitions(spark))


def spread(rows: DataFrame, num_partitions: int | None, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys`, using the partition count from `estimate_partitions` if there is one."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to the lookup `table`, which has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which a table just aggregated on the join keys does not. Null-safe keys hash differently
    from plain ones, which forces a separate shuffle of the table whenever it is too large to broadcast.
    Two consecutive lookups on the same keys share a shuffle, which then cannot be split.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = all_of(F.equal_null(key, alias) for key, alias in aliases.items())
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_join_batch(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `look_up`, for a `batch` that is cheap to read twice and likely to be small.

    To avoid shuffling a large table for a small batch, the batch's size is estimated and it is
    broadcast if small enough. Otherwise the join shuffles as usual.
    """
    return look_up(
        rows,
        broadcast_if_small(batch, batch.agg(estimate_total_bytes()).first()[0]),
        keys,
        how,
    )


def estimate_total_bytes(*columns: str) -> Column:
    """Return an aggregate that estimates the total size in bytes of `columns`, or of all columns by default."""
    return F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct(*(columns or "*"))))))


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to `rows` if `size_bytes` is within the broadcast threshold."""
    return F.broadcast(rows) if size_bytes <= _MAX_BROADCAST_BYTES else rows


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to the batch `keys` on all columns of `keys`."""
    return lookup_join_batch(rows, keys.distinct(), keys.columns, "semi")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 512
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute their output across tasks.

    Adaptive query execution only considers input sizes, so it misses keys with a large output. Here each side
    of a key is hashed into slices of about `tile_rows` rows, and each pair of slices is joined independently.
    Both sides are read twice.
    """
    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    slice_counts = [
        F.expr(f"ceil(count_if({side}) / {tile_rows})")
        for side in ("_is_left", "NOT _is_left")
    ]
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(F.array(*slice_counts).alias("_slices"))
        .filter("array_max(_slices) > 1")
    )

    def add_salt(rows: DataFrame, this_side: int, other_side: int) -> DataFrame:
        return look_up(rows, hot_keys, [key]).selectExpr(
            "* EXCEPT (_slices)",
            f"pmod(xxhash64(*), greatest(_slices[{this_side}], 1)) AS _slice_{this_side}",
            f"explode(sequence(0, greatest(_slices[{other_side}], 1) - 1)) AS _slice_{other_side}",
        )

    join_keys = [key, "_slice_0", "_slice_1"]
    salted_left = add_salt(left, 0, 1).repartition(
        get_shuffle_partitions(left.sparkSession), *join_keys
    )
    return salted_left.join(add_salt(right, 1, 0).hint("merge"), join_keys).drop(
        *join_keys[1:]
    )
