"""Reports for tuning the extraction rules: dropped lines, unrecognised lines and the impact of rule changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import shape
from rollbook.operators.lines import is_noise, line_type, get_noise_reason
from rollbook.operators.profiling import find_frequent_values, compute_integer_quantiles
from rollbook.operators.records import is_complete
from rollbook.operators.versions import differences
from rollbook.plans.extraction import (
    all_records,
    get_classified_lines,
    get_stripped_lines,
)
from rollbook.presets import PRINTED_DIRECTORY_RULES
from rollbook.rules import UNKNOWN_LINE_TYPE, TextRules

LENGTH_PERCENTILES = (5, 25, 50, 75, 95, 99)


def count_noise_by_reason(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Count the lines dropped by each noise rule. `typed_lines` counts those that also match a line rule."""
    line = F.col("line")
    return (
        get_stripped_lines(pages)
        .filter(is_noise(line, rules))
        .groupBy(get_noise_reason(line, rules).alias("reason"))
        .agg(
            F.count("*").alias("dropped_lines"),
            F.count_distinct("doc_id").alias("documents"),
            F.count_if(line_type(line, rules) != UNKNOWN_LINE_TYPE).alias(
                "typed_lines"
            ),
        )
    )


def find_noise_candidates(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES, min_documents: int = 3
) -> DataFrame:
    """Find lines that start rejected records in at least `min_documents` documents. These are likely boilerplate, not names."""
    is_rejected = ~is_complete(rules)
    return (
        all_records(pages, rules)
        .filter("record_no > 0")
        .groupBy(F.col(rules.name_field).alias("line"))
        .agg(
            F.count("*").alias("opened"),
            F.count_if(is_rejected).alias("rejected"),
            F.count_distinct(F.when(is_rejected, F.col("doc_id"))).alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
        .withColumn("rejected_share", F.expr("rejected / opened"))
    )


def group_unrecognised_lines_by_shape(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Group lines that match no rule by shape, such as `(9)9-9` for a phone number missing its space."""
    return (
        get_classified_lines(pages, rules)
        .filter(F.col("line_type") == UNKNOWN_LINE_TYPE)
        .groupBy(shape(F.col("line")).alias("shape"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_start").alias("record_starts"),
            F.count_distinct("doc_id").alias("documents"),
            F.min("line").alias("example"),
        )
    )


def find_frequent_lines(
    pages: DataFrame,
    rules: TextRules = PRINTED_DIRECTORY_RULES,
    min_share: float = 0.002,
) -> DataFrame:
    """Estimate which non-blank lines make up at least `min_share` of the corpus, and flag those already treated as noise."""
    frequent_lines = find_frequent_values(
        get_stripped_lines(pages).filter("line != ''"), "line", min_share
    )
    return frequent_lines.withColumnRenamed("total", "total_lines").withColumn(
        "is_noise", is_noise(F.col("line"), rules)
    )


def compute_line_length_quantiles(
    pages: DataFrame, rules: TextRules = PRINTED_DIRECTORY_RULES
) -> DataFrame:
    """Return line length quantiles per line type, for tuning the name length threshold and the wrap width."""
    lengths = get_classified_lines(pages, rules).select(
        "line_type", F.length("line").alias("length")
    )
    quantiles = compute_integer_quantiles(
        lengths, "length", "line_type", LENGTH_PERCENTILES
    )
    return quantiles.selectExpr(
        "line_type", "pct", "total AS line_count", "quantile AS length_estimate"
    )


def compare_rule_sets(
    pages: DataFrame, old_rules: TextRules, new_rules: TextRules
) -> DataFrame:
    """Return the records that `new_rules` would add, remove or change, keyed by the position of their name line."""
    join_keys = ["doc_id", "page_no", "line_no"]
    name_field = new_rules.name_field
    compared_fields = [
        field for field in new_rules.fields[1:] if field in old_rules.fields
    ]

    def get_complete_records(rules: TextRules, struct_col: str) -> DataFrame:
        record = F.struct(
            F.col(rules.name_field).alias(name_field), *compared_fields
        ).alias(struct_col)
        return (
            all_records(pages, rules)
            .filter(is_complete(rules))
            .select(*join_keys, record)
        )

    pairs = get_complete_records(old_rules, "old").join(
        get_complete_records(new_rules, "new"), join_keys, "full"
    )
    coalesced_name = F.coalesce("old", "new")[name_field].alias(name_field)
    return differences(pairs, compared_fields).select(
        *join_keys, "change_type", coalesced_name, "changed_fields"
    )
