"""Build small test PDFs: plain-text ones and ones that mimic browser print output."""

import zlib

CORRUPT_STREAM = (
    b"<< /Length 6 /Filter /FlateDecode >>\nstream\n\xff\xffjunk\nendstream"
)
PLAIN_FONT = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)


def stream(data, compress=False, entries=b""):
    if compress:
        data = zlib.compress(data)
        entries = entries + b" /Filter /FlateDecode"
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(data), entries, data)


def pdf_file(objects):
    """Serialize numbered objects to a PDF in reverse order. Object 1 must be the catalog."""
    body, offsets = b"%PDF-1.4\n", {}
    for object_id in sorted(objects, reverse=True):
        offsets[object_id] = len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_id, objects[object_id])
    xref_table = b"".join(
        b"%d 1\n%010d 00000 n \n" % entry for entry in sorted(offsets.items())
    )
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        max(objects) + 1,
        len(body),
    )
    return body + b"xref\n" + xref_table + trailer


def make_pdf_from_streams(streams, font=PLAIN_FONT, extra_objects=None):
    """Build a PDF with one page per content stream. Pages inherit font `/F1` and form XObject `/X1` (object 6)."""
    kids = b" ".join(b"%d 0 R" % (10 + 2 * index) for index in range(len(streams)))
    resources = b"<< /Font << /F1 3 0 R >> /XObject << /X1 6 0 R >> >>"
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Count %d /Resources %s >>"
        % (kids, len(streams), resources),
        3: font,
        **(extra_objects or {}),
    }
    for index, content in enumerate(streams):
        objects[10 + 2 * index] = (
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (11 + 2 * index)
        )
        objects[11 + 2 * index] = content
    return pdf_file(objects)


def make_plain_pdf(page_texts):
    """Build a PDF that renders each page's text line by line. A `None` entry produces a corrupt page."""

    def encode_line(line):
        return b"(%s) Tj" % line.encode("cp1252").replace(b"\\", b"\\\\").replace(
            b"(", b"\\("
        ).replace(b")", b"\\)")

    def make_content_stream(index, text):
        if text is None:
            return CORRUPT_STREAM
        lines = b" T*\n".join(map(encode_line, text.split("\n")))
        return stream(
            b"BT /F1 9 Tf 14 TL 36 770 Td\n%s\nET" % lines if text else b"q Q",
            compress=index % 2 == 1,
        )

    return make_pdf_from_streams(
        [make_content_stream(index, text) for index, text in enumerate(page_texts)]
    )


def make_browser_pdf(pages, shuffle):
    """Build a browser-style PDF from pages of `(x, y, text)` tuples, with y measured from the top.

    Glyphs are drawn individually in a subset font, in shuffled order and without space characters.
    """
    alphabet = sorted(
        {char for page in pages for _, _, text in page for char in text} - {" "}
    )
    codes = {char: code for code, char in enumerate(alphabet, start=300)}
    widths = {char: 300 + 37 * (ord(char) % 11) for char in alphabet}

    def make_content_stream(page):
        glyphs = []
        for x, y, text in page:
            for char in text:
                if char != " ":
                    glyphs.append(
                        b"BT /F1 12 Tf 1 0 0 -1 %.2f %d Tm <%04X> Tj ET"
                        % (x, y, codes[char])
                    )
                x += 12 * widths.get(char, 280) / 1000
        shuffle(glyphs)
        return stream(
            b"q .75 0 0 -.75 0 792 cm\n%s\nQ" % b"\n".join(glyphs), compress=True
        )

    cmap_entries = "\n".join(
        f"<{code:04X}> <{char.encode('utf-16-be').hex()}>"
        for char, code in codes.items()
    )
    cmap = f"/CIDInit /ProcSet findresource begin {len(codes)} beginbfchar\n{cmap_entries}\nendbfchar end"
    cid_font = f"<< /Subtype /CIDFontType2 /DW 0 /W [300 [{' '.join(map(str, widths.values()))}]] >>"
    font = b"<< /Type /Font /Subtype /Type0 /Encoding /Identity-H /DescendantFonts [4 0 R] /ToUnicode 5 0 R >>"
    return make_pdf_from_streams(
        list(map(make_content_stream, pages)),
        font,
        {4: cid_font.encode(), 5: stream(cmap.encode())},
    )
