"""String expressions that follow Python's semantics for whitespace, letter case and regular expressions."""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus U+001C to U+001F. Spark's `trim` only removes U+0020.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_JAVA_ESCAPES = {r"\s": r"[\s\x1c-\x1f]", r"\S": r"[^\s\x1c-\x1f]", r"\Z": r"\z"}


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    # Trimming by a character list is slow, so skip it in the common case of printable ASCII at both ends.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_stripped, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def strip_label(text: Column, label: str) -> Column:
    """Remove every occurrence of `label`, then strip whitespace."""
    return F.btrim(F.replace(text, F.lit(label)), F.lit(WHITESPACE))


def to_java_regex(pattern: str) -> str:
    r"""Convert a Python regex to Java, with Unicode-aware `\d` and `\s` and a dot that excludes only LF."""
    return "(?Ud)" + re.sub(
        r"\\.", lambda escape: _JAVA_ESCAPES.get(escape[0], escape[0]), pattern
    )


def matches(text: Column, pattern: str) -> Column:
    """Return whether `pattern` matches anywhere in the text."""
    return F.regexp_like(text, F.lit(to_java_regex(pattern)))


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether `pattern` matches the entire text."""
    return matches(text, rf"\A(?:{pattern})\Z")


def is_upper(text: Column) -> Column:
    """Return whether the text has at least one uppercase character and no lowercase or titlecase characters."""
    return ~text.rlike(r"[\p{IsLowercase}\p{IsTitlecase}]") & text.rlike(
        r"\p{IsUppercase}"
    )


def shape(text: Column) -> Column:
    """Replace each run of letters with `a` and each run of digits with `9`."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), r"\p{Nd}+", "9")


def keep_ascii_digits(text: Column | str) -> Column:
    """Keep only the digits 0 to 9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def to_uppercase_key(text: Column) -> Column:
    """Strip and uppercase the text, returning null if the result is empty."""
    return empty_to_null(F.upper(strip(text)))


def to_alphanumeric_key(text: Column | str) -> Column:
    """Normalize to lowercase letters and digits, so comparisons ignore spacing and punctuation."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text has at least one character. The result is never null."""
    return null_to_empty(text) != ""


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def first_match(
    cases: Iterable[tuple[Column, Column | str]], default: Column | str | None = None
) -> Column:
    """Return the value of the first `(condition, value)` pair whose condition is true, otherwise `default`."""
    case_expr = F.when(F.lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)
