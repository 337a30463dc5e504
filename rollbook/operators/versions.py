"""Deduplication, change detection and version history for entities observed repeatedly over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ordered import MAX_WINDOW_ROWS, Ordering


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return each key with the `value_cols` of its latest row by `order_by`. Hot keys are reduced before the shuffle."""
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def differences(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the rows whose `old` and `new` structs differ, adding `change_type` and `changed_fields`.

    A null struct means the entity was added or removed, in which case `changed_fields` is empty.
    """
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    changed_fields = F.concat_ws(
        ",",
        *[
            F.expr(f"IF(old.{field} != new.{field}, '{field}', NULL)")
            for field in fields
        ],
    )
    return pairs.filter("old IS DISTINCT FROM new").withColumns(
        {"change_type": change_type, "changed_fields": changed_fields}
    )


def with_previous_value(
    df: DataFrame, ordering: Ordering, column: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the previous row's value of `column`, or null for the first row of a group."""
    return ordering.neighbours(ordering.in_blocks(df), {output_col: (column, -1)})


def build_version_history(
    df: DataFrame,
    ordering: Ordering,
    value_cols: Sequence[str],
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Collapse consecutive rows with equal `value_cols` into versions (a type 2 slowly changing dimension).

    The first ordering column is the timestamp. `valid_from` is the time of a version's first row, and
    `valid_to` is the next version's `valid_from`, or null for the current version.
    """
    time_col = ordering.order[0]
    packed = df.select(
        *ordering.keys, *ordering.order, F.struct(*value_cols).alias("_values")
    )
    blocks = ordering.in_blocks(packed, max_rows)
    with_neighbours = ordering.neighbours(
        blocks, {"_before": ("_values", -1), "_until": (time_col, 1)}
    )
    numbered = ordering.running_total(
        with_neighbours, "version_no", F.expr("IF(_before <=> _values, 0, 1)")
    )
    versions = numbered.groupBy(*ordering.keys, "version_no", "_values").agg(
        F.min(time_col).alias("valid_from"),
        F.expr("IF(every(_until IS NOT NULL), max(_until), NULL) AS valid_to"),
        F.count("*").alias("sightings"),
    )
    return versions.select(
        *ordering.keys,
        F.col("version_no").cast("int"),
        "_values.*",
        "valid_from",
        "valid_to",
        "sightings",
    )
