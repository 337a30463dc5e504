"""Resolve links according to RFC 3986, section 5."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture each URI component with its delimiter to distinguish a missing component from an empty one.
_URI_PARTS_PATTERN = r"^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
_DOT_SEGMENT_PATTERN = r"(^|/)\.\.?(/|\z)"
_RESOLVED_URI_PATTERN = r"^[^:/?#]++://(?:[^#/]++|/(?!\.))*+\z"


def _split_uri(uri: Column) -> list[Column]:
    return [F.regexp_extract(uri, _URI_PARTS_PATTERN, group) for group in (1, 2, 3, 4)]


def remove_dot_segments(path: Column) -> Column:
    """Normalize a path by resolving its `.` and `..` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.regexp_replace(acc, r"(^|/)[^/]*\z", "")
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", parent_path)
            .otherwise(F.concat(acc, segment))
        )

    # Drop the leading dot segments of a relative path, and treat a trailing dot segment as a folder.
    trimmed = F.regexp_replace(
        F.regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", ""), r"(/\.\.?)\z", "$1/"
    )
    segments = F.regexp_extract_all(trimmed, F.lit("/[^/]*|[^/]+"), 0)
    return F.when(
        path.rlike(_DOT_SEGMENT_PATTERN),
        F.aggregate(segments, F.lit(""), apply_segment),
    ).otherwise(path)


def resolve_link(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL without a fragment, preserving case and percent-encoding."""
    base_scheme, base_host, base_path, base_query = _split_uri(base)
    scheme, host, path, query = _split_uri(link)
    has_scheme_or_host = (scheme != "") | (host != "")
    is_same_page = ~has_scheme_or_host & (path == "")

    base_is_bare_host = (base_host != "") & (base_path == "")
    base_folder = F.when(base_is_bare_host, "/").otherwise(
        F.regexp_extract(base_path, "(?s)^.*/", 0)
    )
    full_path = F.when(has_scheme_or_host | path.startswith("/"), path).otherwise(
        F.concat(base_folder, path)
    )
    resolved = F.concat(
        F.when(scheme != "", scheme).otherwise(base_scheme),
        F.when(has_scheme_or_host, host).otherwise(base_host),
        F.when(is_same_page, base_path).otherwise(remove_dot_segments(full_path)),
        F.when(is_same_page & (query == ""), base_query).otherwise(query),
    )
    return F.when(link.rlike(_RESOLVED_URI_PATTERN), link).otherwise(resolved)


def extract_segment_after(uri: Column, prefix: str) -> Column:
    """Return the path segment after a leading `prefix`, such as `/school/`, or null if there is none."""
    return F.nullif(
        F.regexp_extract(_split_uri(uri)[2], f"^{re.escape(prefix)}([^/]*)", 1),
        F.lit(""),
    )


def extract_last_segment(link: Column | str) -> Column:
    """Return the last non-empty path segment, which is the same for relative and absolute links to a page."""
    return F.substring_index(
        F.btrim(F.regexp_extract(link, _URI_PARTS_PATTERN, 3), F.lit("/")), "/", -1
    )
