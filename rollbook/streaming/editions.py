"""Replace each group's stored rows with its latest edition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sinks.tables import KeyedTable
from rollbook.workspace import materialize


def upsert_latest_editions(
    table: KeyedTable,
    updates_df: DataFrame,
    group_col: str,
    edition_cols: Sequence[str],
    version: int | None = None,
) -> None:
    """Replace each group's stored rows with its latest edition in `updates_df`, if that edition is strictly newer.

    Editions are ordered by `edition_cols`. The upsert is idempotent and independent of how editions are batched or ordered.
    """
    stored_df = table.read(matching=updates_df.select(group_col))

    def select_editions(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(
            group_col,
            F.struct(*edition_cols, F.lit(is_stored).alias("is_stored")).alias(
                "edition"
            ),
        )

    latest_df = (
        select_editions(updates_df, False)
        .union(select_editions(stored_df, True))
        .groupBy(group_col)
        .agg(F.max("edition").alias("edition"))
    )
    new_editions_df = materialize(
        latest_df.filter("NOT edition.is_stored").select(group_col, "edition.*")
    )
    table.merge(
        updates_df.join(new_editions_df, [group_col, *edition_cols], "semi"),
        stored_df.join(new_editions_df, group_col, "semi"),
        version,
    )
