"""Extract list items from web pages as rows. Each page is parsed once, with no shuffle."""

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import strip_label
from rollbook.operators.expand import expand_rows
from rollbook.rules import ItemField, ListRules
from rollbook.sources.markup import ParsedHtml, parse_html


def extract_list_items(
    pages: DataFrame, rules: ListRules, keep_empty_pages: bool = False
) -> DataFrame:
    """Replace `html` with one row per list item, with a 1-based `item_no` and the fields defined in `rules`.

    Nested items get their own rows, and an outer item's selectors also match elements of its nested items.
    A missing field is `''`. With `keep_empty_pages`, a page without items yields one row of nulls.
    """
    empty_page_rows = [(None,) * (1 + len(rules.fields))] if keep_empty_pages else []
    schema = ", ".join(
        ["item_no INT", *[f"`{name}` STRING" for name in rules.field_names]]
    )
    items = expand_rows(
        pages,
        "html",
        lambda html: _read_items(parse_html(html), rules) or empty_page_rows,
        schema,
    )
    labelled_fields = [field for field in rules.fields if field.label]
    return items.withColumns(
        {
            field.name: strip_label(F.col(field.name), field.label)
            for field in labelled_fields
        }
    )


def count_items(
    pages: DataFrame, rules: ListRules, strict: bool = False, key: str = "page_id"
) -> DataFrame:
    """Replace `html` with `item_count` and `ready`, which indicates that the list had loaded.

    With `strict`, a page that is not ready fails the job when the result is evaluated.
    """
    counts_df = expand_rows(
        pages,
        "html",
        lambda html: [(len(_find_items(parse_html(html), rules)),)],
        "item_count BIGINT",
    ).withColumn("ready", F.expr("item_count > 0"))
    if not strict:
        return counts_df
    return counts_df.filter(
        f"assert_true(ready, concat('No list items on page ', `{key}`)) IS NULL"
    )


def _select_elements(page: ParsedHtml, selectors: tuple[str, ...]) -> list[int]:
    return [
        element
        for element, tag in enumerate(page.tags)
        if not tag.selectors.isdisjoint(selectors)
    ]


def _find_items(page: ParsedHtml, rules: ListRules) -> list[int]:
    candidates = _select_elements(page, rules.items)
    items = []
    container_end = 0
    for container in _select_elements(page, rules.containers):
        if container >= container_end:
            container_end = page.ends[container]
            items += candidates[
                bisect_right(candidates, container) : bisect_right(
                    candidates, container_end - 1
                )
            ]
    return items


def _read_items(page: ParsedHtml, rules: ListRules) -> list[tuple]:
    items = _find_items(page, rules)
    return list(
        zip(
            range(1, len(items) + 1),
            *[_read_field(page, items, field) for field in rules.fields],
        )
    )


def _read_field(page: ParsedHtml, items: list[int], field: ItemField) -> Iterator[str]:
    candidates = [*_select_elements(page, field.selectors), len(page.tags)]
    for item in items:
        element = (
            candidates[bisect_right(candidates, item)] if field.selectors else item
        )
        if element >= page.ends[item]:
            yield ""
        elif field.attribute:
            yield page.tags[element].attributes.get(field.attribute, "")
        else:
            yield page.text(element)
