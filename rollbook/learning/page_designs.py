"""Derive element identifiers from one web page that generalize to all pages with the same design.

A *design* is a list item type within a container type. A *selector* matches elements inside such an
item by CSS class, or by the path from the nearest ancestor with a class, and by the label that prefixes
the text, such as `Phone:`. An element with multiple classes gets one identifier per class.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from rollbook.sources.markup import ParsedHtml, Tag

_LABEL_PATTERN = re.compile(r"[^:]+:")


class ValueCandidate(NamedTuple):
    """A value extracted from an element. `way` is the method: `text`, `labelled` (text minus its label) or `link`."""

    way: str
    label: str
    value: str


def iter_value_candidates(
    page: ParsedHtml, element: int, separator: str = ""
) -> Iterator[ValueCandidate]:
    """Yield the candidate values that can be extracted from an element."""
    if text := page.text(element, separator):
        yield ValueCandidate("text", "", text)
    if label_match := _LABEL_PATTERN.match(text):
        yield ValueCandidate(
            "labelled",
            "".join(label_match[0].split()),
            text.replace(label_match[0], "").strip(),
        )
    if link := page.tags[element].attributes.get("href"):
        yield ValueCandidate("link", "", link)


def list_candidate_designs(page: ParsedHtml) -> list[list[str]]:
    """Return, for each element, the designs in which it could be a list item."""
    paths, designs = {-1: [""]}, []
    for element, (parent, tag) in enumerate(zip(page.parents, page.tags)):
        # Keep only the nearest class and the last parent-child step, so path length is bounded at any nesting depth.
        fallback_paths = [
            f"{path.partition(' ')[0]} {page.tags[parent].name} {tag.name}"
            for path in paths[parent]
        ]
        paths[element] = _classes(tag) or fallback_paths
        designs.append(
            [
                f"{container} > {item}"
                for container in paths[parent]
                for item in (*_classes(tag), tag.name)
            ]
        )
    return designs


def filter_supported_designs(
    page: ParsedHtml, item: int, candidate_designs: list[str]
) -> list[str]:
    """Return the `candidate_designs` that an item supports. Tag-only designs count only if the item has no class."""
    return [
        design
        for design in candidate_designs
        if design.endswith(tuple(_classes(page.tags[item])) or "")
    ]


def selectors(page: ParsedHtml, item: int) -> Iterator[tuple[int, list[str]]]:
    """Yield each descendant of an item with its selectors, excluding the label part."""
    paths, sibling_counts = {item: [""]}, Counter()
    for element in range(item + 1, page.ends[item]):
        parent, tag = page.parents[element], page.tags[element]
        sibling_counts[parent, tag.name] += 1
        paths[element] = _classes(tag) or [
            f"{path}/{tag.name}[{sibling_counts[parent, tag.name]}]"
            for path in paths[parent]
        ]
        yield element, paths[element]


def find_items_and_lists(
    page: ParsedHtml, school_by_element: Mapping[int, str]
) -> tuple[set[int], set[int]]:
    """Return the outermost elements that contain exactly one school (items) and those that contain several (lists).

    `school_by_element` maps each element that holds a school name to that school. Item boundaries cannot be
    inferred from a page with fewer than two schools.
    """
    subtree_schools: dict[int, set[str]] = {}
    for element, school in school_by_element.items():
        while element >= 0 and len(subtree_schools.setdefault(element, set())) < 2:
            subtree_schools[element].add(school)
            element = page.parents[element]
    lists = {
        element for element, schools in subtree_schools.items() if len(schools) > 1
    }
    return {
        element
        for element in subtree_schools.keys() - lists
        if page.parents[element] in lists
    }, lists


def _classes(tag: Tag) -> list[str]:
    return [
        f"{tag.name}.{name}"
        for name in dict.fromkeys(tag.attributes.get("class", "").split())
    ]
