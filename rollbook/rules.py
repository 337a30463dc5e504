"""Rule sets for filtering noise, mapping lines and HTML elements to fields, and validating records."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import is_upper, matches, matches_fully

LinePredicate = Callable[[Column], Column]
"""Maps the column of stripped lines to a boolean column."""

UNKNOWN_LINE_TYPE = "unknown"
"""The type assigned to a line that matches no rule."""

_RESERVED_COLUMNS = frozenset({"record_no", "page_no", "line_no", "place", "is_start"})


def equal_to(text: str) -> LinePredicate:
    """Return a predicate for lines equal to `text`."""
    return lambda line: line == text


def containing(text: str) -> LinePredicate:
    """Return a predicate for lines that contain the literal `text`."""
    return lambda line: line.contains(text)


def starting_with(text: str) -> LinePredicate:
    """Return a predicate for lines that start with the literal `text`."""
    return lambda line: line.startswith(text)


def matching(pattern: str, having: str = "") -> LinePredicate:
    """Return a predicate for lines that contain a match of the regex `pattern`.

    `having` is a substring that every match contains. It acts as a prefilter: lines without it skip the expensive regex.
    """
    return lambda line: line.contains(having) & matches(line, pattern)


def matching_fully(pattern: str, having: str = "") -> LinePredicate:
    """Like `matching`, but `pattern` must match the entire line."""
    return lambda line: line.contains(having) & matches_fully(line, pattern)


def banner_with(word: str, max_spaces: int) -> LinePredicate:
    """Return a predicate for lines, such as `20 Results`, that contain `word` and at most `max_spaces` spaces."""
    return lambda line: line.contains(word) & (
        F.regexp_count(line, F.lit(" ")) <= max_spaces
    )


def name_like(longer_than: int, allow_upper_case: bool = False) -> LinePredicate:
    """Return a predicate for lines long enough to be a name, excluding uppercase headings unless allowed."""

    def predicate(line: Column) -> Column:
        is_long = F.length(line) > longer_than
        return is_long if allow_upper_case else is_long & ~is_upper(line)

    return predicate


@dataclass(frozen=True)
class NoiseRule:
    """A rule that drops lines matching `test`. Audits report them under `name`."""

    name: str
    test: LinePredicate


@dataclass(frozen=True)
class LineRule:
    """A rule that classifies lines matching `test` as type `name` and maps them to `field`, with any `label` removed."""

    name: str
    test: LinePredicate
    field: str | None = None
    label: str | None = None


@dataclass(frozen=True)
class TextRules:
    """Rules for parsing the lines of a printed directory into records.

    Attributes:
        noise: Rules that drop a line.
        lines: Rules that classify a line. The first matching rule applies.
        opens_record: Predicate that identifies which unclassified lines are names. Each name starts a record.
        fields: The record's columns. The first holds the name.
        required: Required fields. A record missing any of them is rejected.
        defaults: `(field, value)` pairs for fields whose default is not `''`.
        details: Line types that may be printed beside an entry's name instead of below it.
        totals: `(item, field)` pairs, one for each non-empty count reported in the summary.
        rankings: `(field, limit)` pairs for the summary's most frequent values. A limit of `None` lists all values.
    """

    noise: tuple[NoiseRule, ...]
    lines: tuple[LineRule, ...]
    opens_record: LinePredicate
    fields: tuple[str, ...]
    required: tuple[str, ...]
    defaults: tuple[tuple[str, str], ...] = ()
    details: tuple[str, ...] = ()
    totals: tuple[tuple[str, str], ...] = ()
    rankings: tuple[tuple[str, int | None], ...] = ()

    def __post_init__(self):
        used_fields = (
            {rule.field for rule in self.lines if rule.field}
            | set(self.required)
            | set(dict(self.defaults))
        )
        if undeclared_fields := used_fields - set(self.fields):
            raise ValueError(
                f"Fields that the rules use but do not declare: {sorted(undeclared_fields)}"
            )
        if not all(field.isascii() and field.isidentifier() for field in self.fields):
            raise ValueError(f"Field names must be plain identifiers: {self.fields}")
        if reserved_fields := _RESERVED_COLUMNS.intersection(self.fields):
            raise ValueError(
                f"Field names that the extraction needs for itself: {sorted(reserved_fields)}"
            )

    @property
    def name_field(self) -> str:
        """The field populated by the first line of a record."""
        return self.fields[0]

    @property
    def line_fields(self) -> tuple[str, ...]:
        """The fields that can be populated from a line."""
        target_fields = {self.name_field, *(rule.field for rule in self.lines)}
        return tuple(field for field in self.fields if field in target_fields)

    def edited(
        self, opens_record: LinePredicate | None = None, **predicates: LinePredicate
    ) -> "TextRules":
        """Return a copy with the predicates of the named noise and line rules overridden."""
        if unknown_names := set(predicates) - {
            rule.name for rule in self.noise + self.lines
        }:
            raise ValueError(f"No rule is named {sorted(unknown_names)}")

        def apply_overrides(rules):
            return tuple(
                replace(rule, test=predicates.get(rule.name, rule.test))
                for rule in rules
            )

        return replace(
            self,
            noise=apply_overrides(self.noise),
            lines=apply_overrides(self.lines),
            opens_record=opens_record or self.opens_record,
        )


@dataclass(frozen=True)
class RepairRules:
    """Rules for repairing lines that were wrapped or merged during printing and decoding.

    Attributes:
        glued_word: A standalone line that decoding may append to the previous line.
        glued_after: Regex for the preceding character that marks that word as wrongly appended.
        link_types: Line types that contain a link, which may wrap after a hyphen.
        link_tail: Regex for the entire continuation line of a wrapped link.
        wrap_width: Minimum length of the first line of a wrapped name.
        after_name_type: Type of the line that follows a name.
    """

    glued_word: str
    glued_after: str
    link_types: tuple[str, ...]
    link_tail: str
    wrap_width: int
    after_name_type: str


@dataclass(frozen=True)
class ItemField:
    """A column extracted from a list item's first descendant that matches one of `selectors`.

    A selector is `tag`, `.class` or `tag.class`. With no selectors, the item itself is used.
    The value is the element's `attribute` if specified, otherwise its text, with any `label` removed.
    """

    name: str
    selectors: tuple[str, ...] = ()
    attribute: str | None = None
    label: str | None = None


@dataclass(frozen=True)
class ListRules:
    """Rules for parsing a web page into records, one per `items` match at any depth inside a `containers` match."""

    containers: tuple[str, ...]
    items: tuple[str, ...]
    fields: tuple[ItemField, ...] = ()

    @property
    def field_names(self) -> tuple[str, ...]:
        """The record's column names, in order."""
        return tuple(field.name for field in self.fields)
