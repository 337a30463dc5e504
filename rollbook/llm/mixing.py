"""Mix the sources of a corpus to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import WORD_PATTERN, doc_id_as_long, text_or_empty
from rollbook.operators.ordered import add_global_row_number
from rollbook.operators.partitioning import look_up
from rollbook.workspace import Store, materialize_as_table, scratch_tables

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source (0 if unlisted), or a sequence assigned round-robin to the sorted sources, nulls last."""


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mixture.

    A total of `budget` times the corpus word count is allocated to the sources by weight. Each source is
    capped at `max_repeats` times its own word count, and the excess is redistributed to the others by
    weight. A source's sampling rate is its target divided by its size. Each document gets floor(rate)
    copies, plus one more with probability equal to the fractional part, based on a hash of `seed`, id and text.

    Returns one row per input row with the columns `document` (the input row as a struct), `size` (in words),
    `source_size`, `target` and `copies`. A null source is treated as a regular source, and a null text has
    no words. A source with no words has rate 0. Duplicate rows are all counted and get the same number of
    copies. Long texts are not truncated. Other columns may have any name, and empty input produces empty output.
    """
    sized_docs = docs.select(
        F.struct("*").alias("document"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        _hash_to_unit_interval(F.lit(seed), doc_id_as_long(), text_or_empty()).alias(
            "draw"
        ),
    )
    with scratch_tables(docs.sparkSession) as store:
        sources = _assign_weights(
            sized_docs.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights,
            store,
        )
        word_cap = F.col("source_size") * float(max_repeats)
        target = F.least(
            F.col("weight") * _solve_words_per_weight(sources, budget, word_cap),
            word_cap,
        )
        targets = materialize_as_table(
            sources.select("source", "source_size", target.alias("target"))
        )

    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return (
        look_up(sized_docs, targets, ["source"])
        .withColumn("copies", copies)
        .drop("source", "draw")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mixture`, preserving all columns and values."""
    plan = plan_mixture(docs, weights, budget, max_repeats, seed)
    return plan.selectExpr("document", "explode(array_repeat(0, int(copies)))").select(
        "document.*"
    )


def _hash_to_unit_interval(*columns: Column) -> Column:
    """Hash the columns to a double in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _assign_weights(sources: DataFrame, weights: Weights, store: Store) -> DataFrame:
    """Add a `weight` column to the sources, materializing them with `store`."""
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    if isinstance(weights, Mapping):
        weight_table = pa.table(
            {"source": pa.array(list(weights), pa.string()), "weight": values}
        )
        return store(
            look_up(
                sources, sources.sparkSession.createDataFrame(weight_table), ["source"]
            ).fillna({"weight": 0.0})
        )
    ranked = add_global_row_number(sources, [F.asc_nulls_last("source")], "turn", store)
    return ranked.withColumn(
        "weight", F.get(F.lit(values), (F.col("turn") % len(values)).cast("int"))
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, word_cap: Column
) -> float:
    """Return the words allocated per unit of weight after redistributing the excess of capped sources.

    Uses water-filling, with one aggregation over the sources per iteration. The allocation only
    increases, so a capped source stays capped.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        remaining_words = F.sum("source_size") * float(budget) - F.zeroifnull(
            F.sum(F.when(is_capped, word_cap))
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
