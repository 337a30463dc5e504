"""Train a record linkage model on labelled pairs to predict whether a scraped row and a list entry are the same school.

Each pair is reduced to a few discrete features that compare its text fields. The number of distinct feature
vectors is bounded, so training runs on their aggregated counts, regardless of the number of pairs.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.links import extract_last_segment
from rollbook.functions.text import (
    keep_ascii_digits,
    to_alphanumeric_key,
    empty_to_null,
)
from rollbook.operators.partitioning import (
    look_up,
    filter_by_keys,
    get_shuffle_partitions,
)
from rollbook.presets import WEB_TO_COMMON_FIELDS
from rollbook.sinks.tables import replace_table
from rollbook.workspace import materialize

_SIMILARITY_SQL = (
    "1 - levenshtein(a.{0}, b.{0}) / greatest(length(a.{0}), length(b.{0}))"
)
_SIMILARITY_THRESHOLDS = (0.5, 0.7, 0.85)
_FUZZY_MATCH_FIELDS = ("name", "campus", "street")
_EXACT_MATCH_FIELDS = ("house_number", "phone", "slug", "grades")


def _normalize_record(struct_col: str) -> Column:
    """Normalize the record in the struct column `struct_col`. Missing values become null."""
    normalized_fields = {
        "name": to_alphanumeric_key(f"{struct_col}.school_name"),
        # Schools in the same network differ only in the suffix after the network name.
        "campus": to_alphanumeric_key(
            F.substring_index(f"{struct_col}.school_name", " - ", -1)
        ),
        "street": to_alphanumeric_key(f"{struct_col}.address"),
        "house_number": F.regexp_extract(f"{struct_col}.address", "[0-9]+", 0),
        "phone": keep_ascii_digits(f"{struct_col}.phone_number"),
        "slug": extract_last_segment(f"{struct_col}.school_profile_url"),
        "grades": to_alphanumeric_key(f"{struct_col}.grade_levels"),
    }
    return F.struct(
        *[empty_to_null(value).alias(name) for name, value in normalized_fields.items()]
    )


def compare_pairs(
    pairs_df: DataFrame, archive_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Add the `evidence` feature array to pairs where both records exist: 1 for match, -1 for mismatch, 0 if unknown."""
    record = F.struct(
        "school_name", "address", "phone_number", "school_profile_url", "grade_levels"
    )
    scraped_df = archive_df.withColumnsRenamed(WEB_TO_COMMON_FIELDS).select(
        "run_id", "item_no", record.alias("a")
    )
    scraped_df = filter_by_keys(
        scraped_df, pairs_df.select("run_id", "item_no")
    ).distinct()
    reference_df = entries_df.select("entry_id", record.alias("b"))
    similarities = {
        f"{name}_similarity": F.expr(_SIMILARITY_SQL.format(name))
        for name in _FUZZY_MATCH_FIELDS
    }
    conditions = [
        f"{similarity} >= {threshold}"
        for similarity in similarities
        for threshold in _SIMILARITY_THRESHOLDS
    ]
    conditions += [f"a.{name} = b.{name}" for name in _EXACT_MATCH_FIELDS]
    features_sql = ", ".join(
        f"CASE {cond} WHEN true THEN 1 WHEN false THEN -1 ELSE 0 END"
        for cond in conditions
    )
    return (
        look_up(pairs_df, scraped_df, ["run_id", "item_no"], "inner")
        .join(reference_df, "entry_id")
        .repartition(get_shuffle_partitions(pairs_df.sparkSession), "pair_id")
        .withColumns({side: _normalize_record(side) for side in "ab"})
        .withColumns(similarities)
        .selectExpr(*pairs_df.columns, f"array({features_sql}) AS evidence")
    )


def train_match_model(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the compared pairs that have a `same_school` label."""
    labelled_df = features_df.filter("same_school IS NOT NULL").selectExpr(
        "evidence", "CAST(same_school AS BIGINT) AS label"
    )
    # Add one all-zero example per class so the fit is well defined when labels are scarce or all in one class.
    num_features = len(_FUZZY_MATCH_FIELDS) * len(_SIMILARITY_THRESHOLDS) + len(
        _EXACT_MATCH_FIELDS
    )
    prior_df = features_df.sparkSession.range(2, numPartitions=1).select(
        F.lit([0] * num_features), "id"
    )
    counts_df = labelled_df.union(prior_df).groupBy("evidence", "label").count()
    # At most 2 * 5**3 * 3**4 rows. A single sorted partition fixes the summation order, making the fit deterministic.
    counts_df = counts_df.coalesce(1).sortWithinPartitions("evidence", "label")
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    return estimator.fit(counts_df.withColumn("features", array_to_vector("evidence")))


def score_pairs(features_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `score`, the probability that both records are the same school, and `predicted_same`."""
    # Avoid `model.transform`: it serializes the model's session, which fails once the session has observed metrics.
    terms = (
        F.col("evidence")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return features_df.withColumn("score", score).withColumn(
        "predicted_same", F.expr("score >= 0.5")
    )


def train_and_score_pairs(
    pairs_df: DataFrame,
    archive_df: DataFrame,
    entries_df: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Train on an 80% split of the pairs, then score all of them, including unlabelled pairs.

    The model is saved to `model` under `output_folder`, and its holdout precision and recall to `quality`.
    """
    features_df = materialize(
        compare_pairs(pairs_df, archive_df, entries_df).withColumn(
            "held_out", F.expr("pair_id % 5 = 0")
        )
    )
    model = train_match_model(features_df.filter("NOT held_out"))
    model.write().overwrite().save(f"{output_folder}/model")

    scored_df = score_pairs(features_df, model)
    metrics_df = scored_df.filter("held_out AND same_school IS NOT NULL").selectExpr(
        "count(*) AS pairs",
        "try_divide(count_if(predicted_same = same_school), count(*)) AS accuracy",
        "try_divide(count_if(predicted_same AND same_school), count_if(predicted_same)) AS precision",
        "try_divide(count_if(predicted_same AND same_school), count_if(same_school)) AS recall",
    )
    replace_table(metrics_df, f"{output_folder}/quality")
    return scored_df.select("pair_id", "held_out", "score", "predicted_same")
