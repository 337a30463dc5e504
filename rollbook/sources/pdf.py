"""A minimal PDF parser that extracts a file's pages and their text.

To use a full PDF library instead, wrap it with `decoding.make_python_decoder`.
"""

import re
import zlib
from collections.abc import Iterator
from typing import Any, NamedTuple

MAX_STREAM_BYTES = 64 << 20
"""Default limit on decompressed stream size. A page that exceeds it fails rather than exhausting worker memory."""

_TOKEN_PATTERN = re.compile(
    rb"(?:[\s\0]|%[^\r\n]*+)*+(?:"
    rb"\((?P<string>(?:[^\\()]++|\\.)*+)\)|(?P<nested>\()|(?P<open><<|\[)|(?P<close>>>|\])|<(?P<hex>[^>]*+)>"
    rb"|(?P<pointer>\d++)\s++\d++\s++R\b|(?P<number>[-+]?(?:\d++\.?\d*+|\.\d++))"
    rb"|(?P<name>/[^\s\0()<>\[\]{}/%]*+)|(?P<word>[^\s\0()<>\[\]{}/%]++)|(?P<end>\Z))",
    re.DOTALL,
)
_OBJECT_OR_TRAILER_PATTERN = re.compile(rb"(?<!\d)(\d++)\s++\d++\s++obj\b|\btrailer\b")
_STREAM_START_PATTERN = re.compile(rb"\s*stream\r?\n")
_STREAM_END_PATTERN = re.compile(rb"[\r\n ]{0,2}endstream")
_EOF_PATTERN = re.compile(rb"startxref\s+\d+\s+%%EOF")
_PARENTHESIS_PATTERN = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)
# Backslash escape sequences in PDF literal strings.
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


class PdfError(ValueError):
    """Raised when a PDF is malformed or uses an unsupported feature."""


class IndirectReference(int):
    """A reference to an indirect object by its object number."""


class Page(NamedTuple):
    """A page dictionary, including inherited entries, and the file's object table."""

    entries: dict
    objects: dict
    max_stream_bytes: int

    def resolve(self, value: Any) -> Any:
        """Dereference `value` if it is an indirect reference; otherwise return it unchanged."""
        return self.objects[value] if isinstance(value, IndirectReference) else value

    def stream(self, value: Any) -> bytes:
        """Return the decompressed bytes of a stream, or of an array of streams."""
        value = self.resolve(value)
        if isinstance(value, list):
            return b"\n".join(map(self.stream, value))
        data = value["stream"]
        filters = self.resolve(value.get("/Filter", []))
        for name in filters if isinstance(filters, list) else [filters]:
            if name != "/FlateDecode":
                raise PdfError(f"unsupported stream filter {name}")
            decompressor = zlib.decompressobj()
            data = decompressor.decompress(data, self.max_stream_bytes)
            if not decompressor.eof:
                raise PdfError(
                    f"a stream is cut short or inflates to more than {self.max_stream_bytes} bytes"
                )
        return data


def open_pages(content: bytes, max_stream_bytes: int = MAX_STREAM_BYTES) -> list[Page]:
    """Return a file's pages in page-tree order."""
    if not content.startswith(b"%PDF-"):
        raise PdfError("no PDF header")
    if not _EOF_PATTERN.match(content, max(content.rfind(b"startxref"), 0)):
        raise PdfError("no closing trailer")
    objects, trailer = _read_objects(content, max_stream_bytes)
    if "/Encrypt" in trailer:
        raise PdfError("the file is encrypted")

    pages, visited = [], set()
    stack = [(objects[trailer["/Root"]]["/Pages"], {})]
    while stack:
        reference, inherited = stack.pop()
        node = Page(
            inherited | objects.get(reference, {"/Contents": reference}),
            objects,
            max_stream_bytes,
        )
        if "/Kids" not in node.entries:
            pages.append(node)
        elif reference not in visited:
            visited.add(reference)
            stack += [
                (child, node.entries)
                for child in reversed(node.resolve(node.entries.pop("/Kids")))
            ]
    return pages


def plain_stream(page: Page) -> bytes:
    """Return the content stream of a page that uses only single-byte fonts."""
    fonts = page.resolve(
        page.resolve(page.entries.get("/Resources", {})).get("/Font", {})
    )
    if any(
        page.resolve(font).get("/Subtype") in ("/Type0", "/Type3")
        for font in fonts.values()
    ):
        raise PdfError(
            "the page's fonts have their own encodings; decode it by its layout"
        )
    return page.stream(page.entries.get("/Contents", []))


def shown_text(stream: bytes) -> str:
    """Extract the WinAnsi text of a content stream in drawing order, with lines separated by LF."""
    lines, on_new_line, baseline = [], True, None
    for operator, operands in iter_operations(stream):
        if operator in ("BT", "T*", "'", '"') or (
            operator in ("Td", "TD") and operands[1]
        ):
            on_new_line = True
        elif operator == "Tm" and operands[5] != baseline:
            on_new_line, baseline = True, operands[5]
        if operator in ("Tj", "TJ", "'", '"'):
            if on_new_line:
                lines.append(bytearray())
            text_items = operands[-1] if operator == "TJ" else operands[-1:]
            lines[-1] += b"".join(
                item for item in text_items if isinstance(item, bytes)
            )
            on_new_line = False
    return b"\n".join(lines).decode("cp1252", "replace")


def iter_operations(data: bytes) -> Iterator[tuple[str, list]]:
    """Yield each operator of a content stream with its operands."""
    operands = []
    token_type, value, position = _read_value(data, 0)
    while token_type != "end":
        if token_type == "word":
            yield value, operands
            operands = []
        else:
            operands.append(value)
        token_type, value, position = _read_value(data, position)


def _read_objects(content: bytes, max_stream_bytes: int) -> tuple[dict, dict]:
    """Parse the objects and trailer of a file.

    Scans sequentially, so incremental updates override earlier objects and a corrupt xref table is tolerated.
    """
    objects, trailer, position = {}, {}, 0
    while match := _OBJECT_OR_TRAILER_PATTERN.search(content, position):
        _, value, position = _read_value(content, match.end())
        if stream_start := _STREAM_START_PATTERN.match(content, position):
            length = value.get("/Length")
            declared_end = isinstance(length, float) and _STREAM_END_PATTERN.match(
                content, stream_start.end() + max(int(length), 0)
            )
            if not (
                stream_end := declared_end
                or _STREAM_END_PATTERN.search(content, stream_start.end())
            ):
                raise PdfError("a stream never ends")
            value["stream"], position = (
                content[stream_start.end() : stream_end.start()],
                stream_end.end(),
            )
        stream_type = stream_start and value.get("/Type")
        if not match[1] or stream_type == "/XRef":
            trailer.update(value)
        elif stream_type == "/ObjStm":
            object_stream, first_offset = Page({}, objects, max_stream_bytes).stream(
                value
            ), int(value["/First"])
            index = map(int, object_stream[:first_offset].split())
            objects.update(
                (number, _read_value(object_stream, first_offset + offset)[1])
                for number, offset in zip(index, index)
            )
        else:
            objects[int(match[1])] = value
    if "/Root" not in trailer:
        raise PdfError("no trailer dictionary")
    return objects, trailer


def _read_value(data: bytes, position: int) -> tuple[str, Any, int]:
    """Parse the next value and return `(token_type, value, next_position)`."""
    if not (token := _TOKEN_PATTERN.match(data, position)):
        raise PdfError(f"bad syntax at byte {position}")
    token_type = token.lastgroup
    position = token.end()
    text = token[token_type]
    if token_type == "open":
        items = []
        while (item := _read_value(data, position))[0] not in ("close", "end"):
            items.append(item[1])
            position = item[2]
        return (
            token_type,
            items if text == b"[" else dict(zip(items[::2], items[1::2])),
            item[2],
        )
    if token_type == "nested":
        depth = 1
        for match in _PARENTHESIS_PATTERN.finditer(data, position):
            depth += (match[0] == b"(") - (match[0] == b")")
            if depth == 0:
                return (
                    "string",
                    _ESCAPE_PATTERN.sub(_unescape, data[position : match.start()]),
                    match.end(),
                )
        raise PdfError("a string never ends")
    if token_type == "string":
        return token_type, _ESCAPE_PATTERN.sub(_unescape, text), position
    if token_type == "hex":
        digits = b"".join(text.split()).decode("latin-1")
        return token_type, bytes.fromhex(digits + "0" * (len(digits) % 2)), position
    if token_type in ("pointer", "number"):
        return (
            token_type,
            IndirectReference(text) if token_type == "pointer" else float(text),
            position,
        )
    return token_type, text.decode("latin-1"), position


def _unescape(escape: re.Match) -> bytes:
    return (
        bytes([int(escape[1], 8) % 256])
        if escape[1]
        else _ESCAPE_SEQUENCES.get(escape[2], escape[2])
    )
