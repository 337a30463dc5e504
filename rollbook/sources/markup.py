"""Parse an HTML page into flat lists of elements and text nodes.

Malformed markup is handled with simple rules: an end tag closes all elements up to the nearest matching
open tag and is ignored if there is none, void tags close immediately, and end of input closes the rest.

Listing pages repeat the same few tags thousands of times, so parsed tags are cached.
This makes the parser several times faster than `html.parser`; tests check that the two agree.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# The elements that HTML defines as having no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_CACHE_SIZE = 2048
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>[^<]*+(?:<(?![a-z/!?])[^<]*+)*+)
    (?: <!--.*?(?:-->|\Z)
      | <(?P<code>script|style)(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</(?P=code)\s*>|\Z)
      | (?P<tag></?[a-z]{_TAG_BODY_PATTERN})>
      | <[^>]*+>?
      | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([^\s/]+)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/\Z)"""
)


class Tag(NamedTuple):
    """A start or end tag. `selectors` holds every `tag`, `.class` and `tag.class` selector that matches it."""

    name: str
    is_end: bool
    stays_open: bool
    attributes: dict[str, str]
    selectors: frozenset[str]


class ParsedHtml(NamedTuple):
    """A page's elements in document order, as parallel lists, and its stripped text nodes.

    The descendants of element `i` have indices in `[i + 1, ends[i])`. Root elements have parent -1.
    """

    tags: list[Tag]
    parents: list[int]
    ends: dict[int, int]
    first_texts: list[int]
    last_texts: dict[int, int]
    texts: list[str]

    def text(self, element: int, separator: str = "") -> str:
        """Return the element's non-empty text nodes joined with `separator`."""
        return separator.join(
            filter(
                None, self.texts[self.first_texts[element] : self.last_texts[element]]
            )
        )


class _TagCache(dict):
    """Cache of parsed tags keyed by source text. Unlike `functools.lru_cache`, it can be pickled with a task."""

    def __missing__(self, source: str) -> Tag:
        if len(self) >= _TAG_CACHE_SIZE:
            self.clear()
        return self.setdefault(source, _parse_tag(source))


_tag_cache = _TagCache()


def parse_html(html: str | None) -> ParsedHtml:
    """Parse a page into flat lists, decoding entities and skipping comments, scripts and styles."""
    page = ParsedHtml([], [], {}, [], {}, [])
    tags, parents, ends, first_texts, last_texts, texts = page
    open_elements = [-1]
    open_tag_counts = defaultdict(int)

    for text, _, source in _TOKEN_PATTERN.findall(html or ""):
        if text:
            texts.append(unescape(text).strip())
        if not source:
            continue
        name, is_end, stays_open, _, _ = tag = _tag_cache[source]
        if not is_end:
            parents.append(open_elements[-1])
            first_texts.append(len(texts))
            open_elements.append(len(tags))
            open_tag_counts[name] += 1
            tags.append(tag)
        if not stays_open and open_tag_counts[name]:
            closed_name = None
            while closed_name != name:
                element = open_elements.pop()
                ends[element], last_texts[element], closed_name = (
                    len(tags),
                    len(texts),
                    tags[element].name,
                )
                open_tag_counts[closed_name] -= 1

    for element in open_elements[1:]:
        ends[element], last_texts[element] = len(tags), len(texts)
    return page


def _parse_tag(source: str) -> Tag:
    name_match = _TAG_NAME_PATTERN.match(source)
    name = name_match[2].lower()
    is_end = bool(name_match[1])
    attribute_matches = _ATTRIBUTE_PATTERN.findall(source, name_match.end())
    attributes = {
        key.lower(): unescape(double_quoted + single_quoted + unquoted)
        for key, double_quoted, single_quoted, unquoted, _ in attribute_matches
        if key
    }
    is_self_closing = name in VOID_TAGS or bool(
        attribute_matches and attribute_matches[-1][-1]
    )
    selectors = [name]
    for class_name in attributes.get("class", "").split():
        selectors += (f".{class_name}", f"{name}.{class_name}")
    return Tag(
        name, is_end, not (is_end or is_self_closing), attributes, frozenset(selectors)
    )
