"""Parse PDF fonts and content streams into rows, which `operators.glyphs` converts to positioned text."""

import hashlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import count

from rollbook.sources.pdf import Page, PdfError, iter_operations

CANVAS_ARRAY_TYPE = """ARRAY<STRUCT<stream: BINARY, matrix: ARRAY<DOUBLE>, forms: MAP<STRING, INT>,
    fonts: MAP<STRING, STRUCT<font: BINARY, is_composite: BOOLEAN, default_width: DOUBLE>>>>"""

_IDENTITY_MATRIX = (1, 0, 0, 1, 0, 0)
_STATE_OPERATORS = {
    "Tc": "char_spacing",
    "Tw": "word_spacing",
    "Tz": "percent_wide",
    "TL": "leading",
}
# In thousandths of the font size. The standard PDF fonts do not embed glyph widths.
_DEFAULT_GLYPH_WIDTH = 500
_MAX_BASELINE_SLOPE = 0.01


def canvases(page: Page, fonts: dict[int, dict]) -> list[dict]:
    """Return the content of a page followed by its form XObjects, so it can be processed without the source file.

    Canvases reference fonts by ID. Glyph maps are added to `fonts`, a cache shared by all pages of a file.
    """
    forms = [
        (
            page.entries.get("/Contents", []),
            _IDENTITY_MATRIX,
            page.entries.get("/Resources", {}),
        )
    ]
    form_indexes, page_canvases = {}, []
    for content, matrix, resources in forms:
        canvas = {
            "stream": page.stream(content),
            "matrix": list(map(float, matrix)),
            "forms": {},
            "fonts": {},
        }
        for name, form in _get_referenced_resources(
            page, resources, "/XObject", canvas["stream"]
        ):
            if form.get("/Subtype") == "/Form":
                canvas["forms"][name] = form_indexes.setdefault(id(form), len(forms))
                if canvas["forms"][name] == len(forms):
                    forms.append(
                        (
                            form,
                            form.get("/Matrix", _IDENTITY_MATRIX),
                            form.get("/Resources", resources),
                        )
                    )
        for name, font_dict in _get_referenced_resources(
            page, resources, "/Font", canvas["stream"]
        ):
            # An unreadable font only fails the page if the page actually uses it.
            with suppress(PdfError):
                canvas["fonts"][name] = fonts[id(font_dict)] = fonts.get(
                    id(font_dict)
                ) or _parse_font(page, font_dict)
        page_canvases.append(canvas)
    return page_canvases


def _get_referenced_resources(
    page: Page, resources, resource_type: str, stream: bytes
) -> list[tuple[str, dict]]:
    by_name = page.resolve(page.resolve(resources).get(resource_type, {}))
    return [
        (name, page.resolve(value))
        for name, value in by_name.items()
        if name.encode("latin-1") in stream
    ]


def _parse_font(page: Page, font_dict: dict) -> dict:
    """Return a font's `glyphs` as `(code, text, width at size 1)`, with their hash as the font ID."""
    is_composite = font_dict.get("/Subtype") == "/Type0"
    scale = float(font_dict.get("/FontMatrix", [0.001])[0])
    if is_composite and "/ToUnicode" not in font_dict:
        raise PdfError("a font does not say which characters its glyphs show")
    char_map = (
        {}
        if is_composite
        else dict(enumerate(bytes(range(256)).decode("cp1252", "replace")))
    )
    char_map |= _read_character_map(page.stream(font_dict.get("/ToUnicode", [])))
    widths = dict(
        enumerate(
            page.resolve(font_dict.get("/Widths", [])),
            int(font_dict.get("/FirstChar", 0)),
        )
    )
    default_width = _DEFAULT_GLYPH_WIDTH
    if is_composite:
        descendant = page.resolve(page.resolve(font_dict["/DescendantFonts"])[0])
        default_width, spans = descendant.get("/DW", 1000), map(
            page.resolve, page.resolve(descendant.get("/W", []))
        )
        for first, rest in zip(spans, spans):
            span_widths = (
                rest
                if isinstance(rest, list)
                else [next(spans)] * min(int(rest - first) + 1, 1 << 16)
            )
            widths.update(enumerate(span_widths, int(first)))
    codes = sorted(
        code for code in char_map.keys() | widths.keys() if 0 <= code < 1 << 16
    )
    glyphs = [
        (code, char_map.get(code), widths.get(code, default_width) * scale)
        for code in codes
    ]
    font_id = hashlib.sha256(repr(glyphs).encode()).digest()[:16]
    return {
        "font": font_id,
        "is_composite": is_composite,
        "default_width": default_width * scale,
        "glyphs": glyphs,
    }


@dataclass
class _TextState:
    """The text-related part of the graphics state, saved by `q` and restored by `Q`."""

    to_page: tuple = _IDENTITY_MATRIX
    font: dict | None = None
    size: float = 0
    char_spacing: float = 0
    word_spacing: float = 0
    percent_wide: float = 100
    leading: float = 0


def drawing(page: list[dict]) -> tuple[list, list]:
    """Interpret a page's `canvases` and return its distinct glyphs and text runs, matching the `glyphs` drawing schema.

    Rotated text, such as a watermark, is skipped. Raises `PdfError` if the page has only rotated text.
    """
    glyph_indexes = {}
    text_runs = []
    has_rotated_text = False
    for line_id, (a, b, _, d, x, y), kerning, string, state in _iter_text_strings(
        page, 0, _TextState(), count()
    ):
        if abs(b) >= _MAX_BASELINE_SLOPE * a:
            has_rotated_text = True
            continue
        if state.font is None:
            raise PdfError("text is shown in a font that is absent or cannot be read")
        font, is_composite, default_width = map(
            state.font.get, ("font", "is_composite", "default_width")
        )
        codes = (
            [high << 8 | low for high, low in zip(string[::2], string[1::2])]
            if is_composite
            else string
        )
        glyphs = [
            glyph_indexes.setdefault((font, code, default_width), len(glyph_indexes))
            for code in codes
        ]
        spacing = (
            len(codes) * state.char_spacing
            + (0 if is_composite else string.count(b" ")) * state.word_spacing
        )
        x_scale = a * state.percent_wide / 100
        lengths = (
            -kerning / 1000 * state.size * x_scale,
            state.size * x_scale,
            spacing * x_scale,
        )
        text_runs.append(
            (line_id, glyphs, *map(float, (x, y, b / a, abs(state.size * d), *lengths)))
        )
    if has_rotated_text and not text_runs:
        raise PdfError("the page has no upright text")
    return list(glyph_indexes), text_runs


def _iter_text_strings(
    page: list[dict], index: int, state: _TextState, line_ids: Iterator[int]
) -> Iterator[tuple]:
    """Yield `(line ID, line matrix, preceding kerning, string, text state)` for each string in a canvas."""
    fonts = dict(page[index]["fonts"])
    forms = dict(page[index]["forms"])
    state_stack = []
    matrix = _IDENTITY_MATRIX
    line_id = next(line_ids)
    kerning = 0
    for operator, operands in iter_operations(page[index]["stream"]):
        if operator == "q":
            state_stack.append(replace(state))
        elif operator == "Q" and state_stack:
            state = state_stack.pop()
        elif operator == "cm":
            state.to_page = _multiply_matrices(operands, state.to_page)
        elif operator == "Do" and (form_index := forms.get(operands[0])):
            form_state = replace(
                state,
                to_page=_multiply_matrices(page[form_index]["matrix"], state.to_page),
            )
            yield from _iter_text_strings(page, form_index, form_state, line_ids)
        elif operator == "Tf":
            font_name, state.size = operands
            state.font = fonts.get(font_name)
        elif operator in _STATE_OPERATORS:
            setattr(state, _STATE_OPERATORS[operator], operands[0])
        elif operator in ("BT", "Tm"):
            matrix = operands or _IDENTITY_MATRIX
            line_id = next(line_ids)
            kerning = 0
        elif operator in ("Td", "TD", "T*", "'", '"'):
            if operator == "TD":
                state.leading = -operands[1]
            elif operator == '"':
                state.word_spacing, state.char_spacing = operands[:2]
            offset = operands if operator in ("Td", "TD") else (0, -state.leading)
            matrix = _multiply_matrices((1, 0, 0, 1, *offset), matrix)
            line_id = next(line_ids)
            kerning = 0

        if operator in ("Tj", "TJ", "'", '"'):
            to_page = _multiply_matrices(matrix, state.to_page)
            for element in operands[-1] if operator == "TJ" else operands[-1:]:
                if not isinstance(element, bytes):
                    kerning += element
                elif element:
                    yield line_id, to_page, kerning, element, state
                    kerning = 0


def _multiply_matrices(left, right) -> tuple:
    (a, b, c, d, x, y), (e, f, g, h, u, v) = left, right
    return (
        a * e + b * g,
        a * f + b * h,
        c * e + d * g,
        c * f + d * h,
        x * e + y * g + u,
        x * f + y * h + v,
    )


def _read_character_map(data: bytes) -> dict[int, str]:
    char_map = {}
    for operator, operands in iter_operations(data):
        if operator == "endbfchar":
            char_map.update(zip(map(int.from_bytes, operands[::2]), operands[1::2]))
        elif operator == "endbfrange":
            for first, last, target in zip(
                operands[::3], operands[1::3], operands[2::3]
            ):
                codes = range(int.from_bytes(first[:2]), int.from_bytes(last[:2]) + 1)
                if isinstance(target, bytes):
                    target = [
                        (int.from_bytes(target) + offset).to_bytes(len(target))
                        for offset in range(len(codes))
                    ]
                char_map.update(zip(codes, target))
    return {
        code: text.decode("utf-16-be", "replace") for code, text in char_map.items()
    }
