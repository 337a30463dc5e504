"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

Every stage processes texts of any length without truncation and returns an empty result for empty input. All but
the last preserve their input columns, regardless of name, and pass null values through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import WORD_PATTERN, read_corpus_table
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.line_dedup import remove_repeated_lines
from rollbook.llm.mixing import mix_sources
from rollbook.llm.packing import pack_documents
from rollbook.llm.queries import SOURCE_WEIGHTS, training_labels
from rollbook.llm.toxicity import ToxicityModel, drop_toxic
from rollbook.workspace import materialize_as_table, scratch_tables


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Only the text is scored, so duplicate rows are kept or dropped together, with or without an id. Null text is
    scored as an empty string. A score equal to the threshold counts as toxic.
    """
    return drop_toxic(docs, ToxicityModel.fit(docs, training_labels(spark, sf_dir)))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, single or consecutive, and drop documents left with no words as a result.

    The occurrence with the smallest id is kept. Null and empty texts and rows without an id pass through unchanged.
    Duplicate rows are trimmed identically and are not deduplicated against each other.
    """
    is_changed = F.col("n_removed") > 0
    document = F.col("document")
    deduped_df = remove_repeated_lines(docs, min_lines=1).filter(
        ~is_changed | document["text"].rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        length = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.when(is_changed, length).otherwise(document["n_chars"])
        )
    return deduped_df.select(document.alias("document")).select("document.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group (nulls last, ties broken by content).

    Line deduplication removes exactly the lines that near duplicates share, which hides their similarity. Documents
    are therefore compared on both their current text and their original text in `sf_dir`. Rows with null or empty
    text are all kept; other duplicate rows are reduced to one.
    """
    original_df = read_corpus_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, shingle_words=5, threshold=0.8, untrimmed=original_df
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep their `doc_id`.

    Null is treated as a separate source, and null or empty text has size 0. Duplicate rows get the same copy count.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and pack the chunks into sequences of 1,024 tokens.

    Null or empty text becomes a single end token, and rows without an id are packed like any other. When sequences
    are equally full, the chunk goes to the oldest. Other columns are ignored.
    """
    return pack_documents(docs, length=1024)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as write_scratch_table:
        for _, stage in STAGES[:-1]:
            docs = write_scratch_table(stage(spark, docs, sf_dir))
        return materialize_as_table(STAGES[-1][1](spark, docs, sf_dir))
