"""Learn selectors for redesigned listing pages by matching their content against known schools.

Element values are joined to values from earlier crawls. Known names locate the list items on a page,
and known values inside those items vote for selectors. A selector becomes a rule for a field of one
design if most of the values it extracts there are known values of that field. Selectors are evaluated
per design, so a design with one page is learned as well as one with a million. The rules remain a
DataFrame that is joined to the pages; nothing is collected to the driver.

Spark estimates the size of the pages, and of everything derived from them, from their compressed files
and would broadcast them. Every join here therefore specifies its strategy, and the rules are broadcast
only if their measured size is small.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.links import extract_last_segment
from rollbook.functions.text import to_alphanumeric_key
from rollbook.learning import page_designs
from rollbook.operators.expand import expand_rows
from rollbook.operators.partitioning import (
    look_up,
    lookup_join_batch,
    estimate_partitions,
    spread,
)
from rollbook.presets import WEB_FIELDS
from rollbook.sinks.tables import replace_table, build_string_columns_ddl
from rollbook.sources.markup import ParsedHtml, parse_html
from rollbook.workspace import materialize

# Fields that identify a school. An element yields a record only if it has at least one of them.
_IDENTIFYING_FIELDS = ("name", "link", "address")
# Sentinel selector that tracks whether a design's elements mostly contain one school (items) or several (lists).
_SELF_SELECTOR = ""
# Allows for the high compression ratio of HTML and for each page being sorted together with its hits or rules.
_PAGE_EXPANSION_FACTOR = 50


def learn_rules(pages_df: DataFrame, known_records_df: DataFrame) -> DataFrame:
    """Return `(design, selector, field, hits, seen)`, where `hits` of `seen` extracted values are known for the field."""
    pages_df = pages_df.select("page_id", "html")
    known_values = known_records_df.unpivot(
        [], list(WEB_FIELDS), "field", "value"
    ).distinct()
    known_values = _with_match_key(
        known_values.withColumn("is_link", F.col("field") == "link")
    ).groupBy("is_link", "key")
    values_df = expand_rows(
        pages_df, "html", _values, "element INT, way STRING, value STRING"
    )
    values_df = _with_match_key(values_df.withColumn("is_link", F.col("way") == "link"))
    fields_by_key_df = known_values.agg(F.collect_set("field").alias("fields"))
    hits_df = look_up(
        values_df, fields_by_key_df.hint("shuffle_hash"), ["is_link", "key"], "inner"
    )

    hits_agg = F.collect_list(F.struct("element", "way", "key", "fields")).alias("hits")
    page_hits_df = _join_page_aggregates(pages_df, hits_df, hits_agg, "inner").select(
        F.struct("html", "hits").alias("page")
    )
    votes_df = expand_rows(
        page_hits_df,
        "page",
        _count_selector_hits,
        "design STRING, selector STRING, field STRING, votes BIGINT",
    )
    field_aggs = [
        F.expr(f"sum(IF(field = '{field}', votes, 0)) AS {field}")
        for field in WEB_FIELDS
    ]
    counts_df = votes_df.groupBy("design", "selector").agg(
        F.expr("sum(IF(field IS NULL, votes, 0)) AS seen"), *field_aggs
    )
    rules = counts_df.unpivot(
        ["design", "selector", "seen"], list(WEB_FIELDS), "field", "hits"
    ).filter("hits * 2 > seen")
    is_item = F.bool_or(F.col("selector") == _SELF_SELECTOR).over(
        Window.partitionBy("design")
    )
    rules = rules.withColumn("is_item", is_item).filter(
        F.col("is_item") & (F.col("selector") != _SELF_SELECTOR)
    )
    return rules.select("design", "selector", "field", "hits", "seen")


def apply_rules(
    pages_df: DataFrame, rules: DataFrame, separator: str = ""
) -> DataFrame:
    """Return `page_id`, `item_no` and the fields of each item. A page with no items yields one row of nulls.

    If several selectors match a field, the one with the most hits is used. Missing fields are `''`.
    The text nodes of a value are joined with `separator`. The `rules` DataFrame is read twice.
    """
    pages_df = pages_df.select("page_id", "html")
    rule_struct = F.struct("design", "selector", "field", "hits")
    design_rules_df = (
        rules.groupBy("design")
        .agg(F.collect_list(rule_struct).alias("rules"))
        .hint("shuffle_hash")
    )
    matched_rules_df = lookup_join_batch(
        expand_rows(pages_df, "html", _extract_designs, "design STRING"),
        design_rules_df,
        ["design"],
    )
    page_rules_df = _join_page_aggregates(
        pages_df,
        matched_rules_df,
        F.flatten(F.collect_list("rules")).alias("rules"),
        "left",
    )
    page_rules_df = page_rules_df.select(
        "page_id", F.struct("html", "rules").alias("page")
    )
    return expand_rows(
        page_rules_df,
        "page",
        partial(_extract_records, separator),
        f"item_no INT, {build_string_columns_ddl(WEB_FIELDS)}",
    )


def extract_with_learned_selectors(
    pages_df: DataFrame,
    known_records_df: DataFrame,
    output_folder: str,
    separator: str = "",
) -> DataFrame:
    """Learn extraction rules from `pages_df`, write them to `selectors` and return the extracted records.

    The ids of pages that yield no records are written to `set_aside`.
    """
    rules = replace_table(
        learn_rules(pages_df, known_records_df), f"{output_folder}/selectors"
    )
    items_df = materialize(apply_rules(pages_df, rules, separator))
    replace_table(
        items_df.filter("item_no IS NULL").select("page_id").hint("rebalance"),
        f"{output_folder}/set_aside",
    )
    return items_df.filter("item_no IS NOT NULL")


def _join_page_aggregates(
    pages_df: DataFrame, df: DataFrame, agg_expr: Column, how: str
) -> DataFrame:
    """Aggregate `df` by page and join it to `pages_df`, scaling the partition count with the size of the pages."""
    num_partitions = estimate_partitions(pages_df, _PAGE_EXPANSION_FACTOR)
    aggregated_df = (
        spread(df, num_partitions, "page_id").groupBy("page_id").agg(agg_expr)
    )
    return spread(pages_df, num_partitions, "page_id").join(
        aggregated_df.hint("merge"), "page_id", how
    )


def _with_match_key(df: DataFrame) -> DataFrame:
    """Replace `value` with a normalized join `key` that ignores spacing and, for links, the host."""
    value = F.when(F.col("is_link"), extract_last_segment("value")).otherwise(
        F.col("value")
    )
    return (
        df.withColumn("key", F.explode(F.array(to_alphanumeric_key(value))))
        .filter("key != ''")
        .drop("value")
    )


def _values(html: str | None) -> Iterator[tuple]:
    page = parse_html(html)
    for element in range(len(page.tags)):
        for method, _, value in page_designs.iter_value_candidates(page, element):
            yield element, method, value


def _extract_designs(html: str | None) -> set[tuple]:
    page = parse_html(html)
    candidate_designs = page_designs.list_candidate_designs(page)
    return {
        (design,)
        for parent in set(page.parents) - {-1}
        for design in candidate_designs[parent]
    }


def _iter_selector_matches(
    page: ParsedHtml, item: int, separator: str = ""
) -> Iterator[tuple[str, int, page_designs.ValueCandidate]]:
    """Yield `(selector, element, candidate)` for each selector that extracts a value inside an item."""
    for element, paths in page_designs.selectors(page, item):
        for candidate in page_designs.iter_value_candidates(page, element, separator):
            yield from (
                (
                    f"{path} {candidate.way} {candidate.label}".strip(),
                    element,
                    candidate,
                )
                for path in paths
            )


def _count_selector_hits(evidence: dict) -> Iterator[tuple]:
    """Count each selector's matches in the items of known schools: hits per field, and the total under a null field."""
    page = parse_html(evidence["html"])
    hits = evidence["hits"]
    votes = Counter()
    known_fields = {(hit["element"], hit["way"]): hit["fields"] for hit in hits}
    candidate_designs = page_designs.list_candidate_designs(page)
    school_by_element = {
        hit["element"]: hit["key"]
        for hit in hits
        if hit["fields"] == ["name"] and hit["way"] == "text"
    }
    items, lists = page_designs.find_items_and_lists(page, school_by_element)
    for element in items | lists:
        for design in page_designs.filter_supported_designs(
            page, element, candidate_designs[element]
        ):
            votes.update(
                (design, _SELF_SELECTOR, field)
                for field in ([None, "name"] if element in items else [None])
            )
    for item in items:
        matches = list(_iter_selector_matches(page, item))
        labelled_elements = {
            element for _, element, candidate in matches if candidate.label
        }
        item_fields = {
            field
            for _, element, candidate in matches
            for field in known_fields.get((element, candidate.way), ())
        }
        # Skip items with only a name or link: they could be a heading or the outer of two nested items.
        if not item_fields - {"name", "link"}:
            continue
        for selector, element, candidate in matches:
            matched_fields = known_fields.get((element, candidate.way), [])
            if (
                matched_fields
                or candidate.way != "text"
                or element not in labelled_elements
            ):
                for design in page_designs.filter_supported_designs(
                    page, item, candidate_designs[item]
                ):
                    votes.update(
                        (design, selector, field) for field in (None, *matched_fields)
                    )
    return ((*key, count) for key, count in votes.items())


def _extract_records(separator: str, ruled: dict) -> list[tuple]:
    page = parse_html(ruled["html"])
    rules = defaultdict(list)
    records = []
    for rule in ruled["rules"] or ():
        rules[rule["design"], rule["selector"]].append(rule)
    learned_designs = {design for design, _ in rules}
    for item, candidate_designs in enumerate(page_designs.list_candidate_designs(page)):
        best_by_field = {}
        for design in learned_designs.intersection(candidate_designs):
            for selector, element, candidate in _iter_selector_matches(
                page, item, separator
            ):
                for rule in rules.get((design, selector), ()):
                    # Always prefer a candidate that strips a known label over one that includes it in the value.
                    ranked_value = (
                        bool(candidate.label),
                        rule["hits"],
                        -element,
                        candidate.value,
                    )
                    best_by_field[rule["field"]] = max(
                        ranked_value, best_by_field.get(rule["field"], ranked_value)
                    )
        if not best_by_field.keys().isdisjoint(_IDENTIFYING_FIELDS):
            records.append(
                (
                    len(records) + 1,
                    *(
                        best_by_field[field][-1] if field in best_by_field else ""
                        for field in WEB_FIELDS
                    ),
                )
            )
    return records or [(None,) * (1 + len(WEB_FIELDS))]
