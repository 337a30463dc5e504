"""Table reader and shared column expressions for training corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id_as_long() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid name collisions with other input columns."""
    return docs_df.select(
        doc_id_as_long().alias("doc_id"), text_or_empty().alias("text")
    )


def text_digest() -> Column:
    """Return a 128-bit digest of `text`, wide enough to make collisions negligible in any corpus."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))
