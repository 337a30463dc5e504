"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import read_corpus_table
from rollbook.llm.jaccard_join import find_jaccard_components
from rollbook.llm.lexical_search import search_documents
from rollbook.llm.license_scan import scan_licenses
from rollbook.llm.license_templates import LICENSE_NAMES, TEMPLATES
from rollbook.llm.line_dedup import remove_repeated_lines
from rollbook.llm.mixing import plan_mixture
from rollbook.llm.neighbours import find_nearest_neighbours
from rollbook.llm.packing import pack_documents
from rollbook.llm.sharding import assign_shards
from rollbook.llm.substring_dedup import remove_repeated_words
from rollbook.llm.suffix_dedup import remove_repeated_bytes
from rollbook.llm.toxicity import ToxicityModel, score_toxicity

SOURCE_WEIGHTS = (1, 2, 3)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split reserved for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return find_jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign weights 1, 2 and 3 to the sources round-robin and return the number of words sampled per document."""
    plan = plan_mixture(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and hash the remaining bytes."""
    result = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return result.select(
        "doc_id",
        "n_bytes",
        _sum_removed_lengths(),
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the 80% training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, ToxicityModel.fit(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus and hash the remaining text."""
    result = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window_words=20
    )
    return result.select(
        "doc_id",
        "n_words",
        _sum_removed_lengths(),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines, single or consecutive, keeping the first occurrence, and return the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    result = remove_repeated_lines(docs, min_lines=1)
    return result.select(
        "document.doc_id", "n_lines", "n_removed", "runs", "document.text"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    manifest = assign_shards(read_corpus_table(spark, data_dir, "documents"), shards=24)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, with a checksum of each chunk's token ids."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), length=1024, end_id=2
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and locate mentions of the MIT, Apache or General Public License."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"), TEMPLATES)
    name_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(*map(TEMPLATES.index, LICENSE_NAMES)),
    )
    return scanned.withColumn("base", name_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, k=10)


def _sum_removed_lengths() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    ).alias("n_removed")
