"""Counts, frequencies and sketches for any table. All of them pre-aggregate before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import is_non_empty, matches
from rollbook.operators.ordered import add_global_row_number
from rollbook.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# Each task builds its own sketches. Merge them in this many buckets first so no single task receives them all.
_SKETCH_MERGE_BUCKETS = 256


def filter_matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the rows where `column` contains a match for `pattern`. Nulls never match."""
    is_plain_text = all(char.isalnum() or char == " " for char in pattern)
    # A substring filter can be pushed down to the Parquet scan; a regular expression cannot.
    return df.filter(
        F.col(column).contains(pattern)
        if is_plain_text
        else matches(F.col(column), pattern)
    )


def take_ordered(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows ordered by `order_by`, without a full sort."""
    return df.orderBy(*order_by).limit(n)


def count_filled(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row with the row count as `records` and each column's non-empty count as `with_<column>`."""
    non_empty_counts = [
        F.count_if(is_non_empty(name)).alias(f"with_{name}") for name in columns
    ]
    return df.agg(F.count("*").alias("records"), *non_empty_counts)


def value_counts(
    df: DataFrame, column: str, group_by: Sequence[str] = (), count_as: str = "count"
) -> DataFrame:
    """Count each non-null value of `column` per `group_by` group. Empty strings are counted."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(*group_by, column)
        .agg(F.count("*").alias(count_as))
    )


def rank_counts(counts: DataFrame, column: str, count_as: str = "count") -> DataFrame:
    """Add `place`, a 1-based rank by descending count and then by value. Scales to high-cardinality columns."""
    ranked = add_global_row_number(
        counts, [F.desc(count_as), column], "place", materialize
    )
    return ranked.withColumn("place", (F.col("place") + 1).cast("int"))


def get_top_values(
    df: DataFrame,
    column: str,
    k: int,
    group_by: Sequence[str] = (),
    count_as: str = "count",
) -> DataFrame:
    """Return the `k` most frequent values per group with their rank as `place`. Ties go to the smaller value."""
    rank_window = Window.partitionBy(*group_by).orderBy(F.desc(count_as), column)
    # Spark optimizes a filter on the rank into a per-task top-k before the shuffle.
    ranked = value_counts(df, column, group_by, count_as).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") <= k)


def sum_counts_with_zero_fill(
    counts: DataFrame,
    keys: Sequence[str],
    expected_keys: Sequence[Sequence[str | None]],
) -> DataFrame:
    """Sum `counts` by the string columns `keys`, returning zeros for any of `expected_keys` that has no rows."""
    key_structs = [
        F.struct(
            *[F.lit(value).cast("string").alias(key) for key, value in zip(keys, row)]
        )
        for row in expected_keys
    ]
    placeholder_rows = counts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*key_structs))
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name not in keys
    ]
    return (
        counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*totals)
    )


def profile_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per string field with its counts of non-empty, empty, null and distinct values."""
    per_value = (
        df.unpivot([], list(fields), "field", "value").groupBy("field", "value").count()
    )
    counts = per_value.selectExpr(
        "field",
        "count AS records",
        "IF(value != '', count, 0) AS filled",
        "IF(value = '', count, 0) AS empty_values",
        "IF(value IS NULL, count, 0) AS null_values",
        "IF(value IS NULL, 0, 1) AS distinct_values",
    )
    return sum_counts_with_zero_fill(counts, ["field"], [[field] for field in fields])


def estimate_distinct_counts(
    df: DataFrame, fields: Sequence[str], period: Column
) -> DataFrame:
    """Estimate the number of distinct non-empty values of each field, per period and overall (period `all`).

    The input is scanned once; the overall estimate comes from merging the per-period sketches.
    """
    sketches = [
        F.struct(
            F.lit(field).alias("field"),
            F.count_if(is_non_empty(field)).alias("filled"),
            F.hll_sketch_agg(
                F.when(is_non_empty(field), F.col(field)), _HLL_LOG_REGISTERS
            ).alias("sketch"),
        )
        for field in fields
    ]
    return (
        df.groupBy(
            period.alias("period"), F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
        )
        .agg(F.array(*sketches).alias("sketches"))
        .select("period", F.inline("sketches"))
        .withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("period", "field")
        .agg(
            F.sum("filled").alias("filled"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the non-null values with a share of at least `min_share`, with their `count_estimate` and the `total`.

    Values below half that share are never returned, and the estimation error is at most a quarter of it.
    Only Misra-Gries sketches are shuffled.
    """
    # A sketch with m counters has a maximum error of 3.5 / m of the total.
    num_counters = int(4 * 3.5 / min_share) + 1
    max_values = int(2 / min_share) + 1
    return (
        df.filter(F.isnotnull(column))
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {num_counters}) AS sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {max_values}))", "total")
        .filter(F.col("count") >= F.col("total") * (0.75 * min_share))
        .select(
            F.col("item").alias(column), F.col("count").alias("count_estimate"), "total"
        )
    )


def compute_integer_quantiles(
    df: DataFrame, column: str, group_by: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the `quantile` of a low-cardinality column for each group and `pct`, with the group's `total`.

    For such columns (lengths, for example), a histogram is both exact and smaller than a sketch.
    """
    group_window = Window.partitionBy(group_by)
    histogram = df.groupBy(group_by, column).count()
    return (
        histogram.withColumn(
            "reached", F.sum("count").over(group_window.orderBy(column))
        )
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("reached * 100 >= total * pct")
        .groupBy(group_by, "pct", "total")
        .agg(F.min(column).alias("quantile"))
    )
