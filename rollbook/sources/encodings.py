"""Detect the character encoding of saved web pages as a browser would, and decode them entirely in the JVM.

Detection follows the HTML standard: a byte order mark (BOM) takes precedence, then the first `<meta>`
declaration within the first 1,024 bytes. A page with neither is treated as UTF-8 if it is entirely valid UTF-8.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import first_match
from rollbook.jvm import create_java_object

PRESCAN_BYTES = 1024

_BYTE_ORDER_MARKS = {
    "utf-8": b"\xef\xbb\xbf",
    "utf-16le": b"\xff\xfe",
    "utf-16be": b"\xfe\xff",
}


def _build_iso_labels(part: int) -> str:
    return f"iso-8859-{part} iso8859-{part} iso8859{part} iso_8859-{part}"


# Web encodings and their aliases. UTF-16 labels map to UTF-8, because a page whose
# declaration is readable as ASCII cannot actually be UTF-16.
_ENCODING_LABELS = [
    ("utf-8", "utf8 unicode-1-1-utf-8 unicode ucs-2 utf-16 utf-16le utf-16be"),
    *[
        (f"windows-{code_page}", f"cp{code_page} x-cp{code_page}")
        for code_page in range(1250, 1259)
    ],
    *[
        (f"iso-8859-{part}", _build_iso_labels(part))
        for part in (2, 3, 4, 5, 6, 7, 8, 13, 15, 16)
    ],
    (
        "windows-1252",
        f"{_build_iso_labels(1)} latin1 l1 cp819 ibm819 ascii us-ascii ansi_x3.4-1968 x-user-defined",
    ),
    ("windows-1254", f"{_build_iso_labels(9)} latin5 l5"),
    ("windows-874", f"{_build_iso_labels(11)} tis-620"),
    ("iso-8859-2", "latin2 l2"),
    ("iso-8859-8", "iso-8859-8-i"),
    ("ibm866", "cp866"),
    ("koi8-r", "koi8 koi8_r"),
    ("koi8-u", "koi8-ru"),
    ("macintosh", "mac x-mac-roman"),
    ("gbk", "gb2312 x-gbk"),
    ("gb18030", ""),
    ("big5", "big5-hkscs"),
    ("euc-jp", "x-euc-jp"),
    ("iso-2022-jp", ""),
    ("shift_jis", "shift-jis sjis x-sjis ms932 windows-31j"),
    ("euc-kr", "ks_c_5601-1987 windows-949"),
]
ENCODING_BY_LABEL = {
    label: name
    for name, labels in _ENCODING_LABELS
    for label in (name, *labels.split())
}

# Charset overrides for encodings that the JVM names differently, or whose same-named charset is only a subset.
_JVM_CHARSETS = {
    "macintosh": "x-MacRoman",
    "gbk": "GB18030",
    "big5": "Big5-HKSCS",
    "shift_jis": "windows-31j",
    "euc-kr": "x-windows-949",
}

_WHITESPACE_CHARS = "\t\n\f\r "
_ATTRIBUTE_PATTERN = (
    rf"[{_WHITESPACE_CHARS}/]*+([^{_WHITESPACE_CHARS}/>][^{_WHITESPACE_CHARS}/>=]*+)"
    rf"""(?:[{_WHITESPACE_CHARS}]*+=[{_WHITESPACE_CHARS}]*+("[^"]*+"?|'[^']*+'?|[^{_WHITESPACE_CHARS}>]*+))?+"""
)
# Also match comments and other tags, so that declarations inside them are ignored.
_META_ATTRIBUTES_PATTERN = (
    r"(?s)<!(?=--)(?:.*?-->|.*)"
    rf"|<meta([{_WHITESPACE_CHARS}/](?:{_ATTRIBUTE_PATTERN})*+)[{_WHITESPACE_CHARS}/]*+>"
    rf"|</?[a-z][^{_WHITESPACE_CHARS}>]*+(?:{_ATTRIBUTE_PATTERN})*+"
    r"|<[!/?][^>]*+"
)
_CHARSET_PARAMETER_PATTERN = rf"""charset[{_WHITESPACE_CHARS}]*=[{_WHITESPACE_CHARS}]*("[^"]*"|'[^']*'|[^{_WHITESPACE_CHARS};]*)"""


def decode_html(files: DataFrame, fallback: str = "windows-1252") -> DataFrame:
    """Replace `content` with `html`, its `encoding` and the detection source `decided_by`: `bom`, `meta` or `content`.

    A page that has no BOM or declaration and is not valid UTF-8 is decoded with the `fallback` encoding.
    One leading BOM is stripped and malformed bytes become U+FFFD; the text is otherwise unchanged. Declarations
    of unknown encodings are ignored. All three columns are null if `content` is null.
    """
    if fallback.lower() not in ENCODING_BY_LABEL:
        raise ValueError(f"Unknown encoding: {fallback}")
    content = F.col("content")
    encoding = F.col("encoding")
    bom_cases = [
        (F.substring(content, 1, len(bom)) == F.lit(bom), name)
        for name, bom in _BYTE_ORDER_MARKS.items()
    ]
    with_candidates = files.withColumns(
        {"_bom": first_match(bom_cases), "_meta": _detect_declared_encoding(content)}
    )

    is_utf8 = F.is_valid_utf8(content.cast("string"))
    inferred_encoding = F.when(is_utf8, "utf-8").when(
        content.isNotNull(), ENCODING_BY_LABEL[fallback.lower()]
    )
    source_cases = [
        (F.isnotnull("_bom"), "bom"),
        (F.isnotnull("_meta"), "meta"),
        (content.isNotNull(), "content"),
    ]
    with_encoding = with_candidates.withColumns(
        {
            "encoding": F.coalesce("_bom", "_meta", inferred_encoding),
            "decided_by": first_match(source_cases),
        }
    )

    body = F.expr(
        "IF(_bom IS NULL, content, substring(content, IF(_bom = 'utf-8', 4, 3)))"
    )
    charset = first_match(
        [(encoding == name, jvm_name) for name, jvm_name in _JVM_CHARSETS.items()],
        encoding,
    )
    decoded = Column(
        create_java_object(files.sparkSession, "TextDecoder").decode(
            body._jc, charset._jc
        )
    )
    html = F.when(
        encoding == "utf-8", F.make_valid_utf8(body.cast("string"))
    ).otherwise(decoded)
    return with_encoding.withColumn("html", html).drop("content", "_bom", "_meta")


def _detect_declared_encoding(content: Column) -> Column:
    # Latin-1 maps bytes to characters one to one, and markup is ASCII in every encoding that can be declared.
    prefix = F.lower(F.decode(F.substring(content, 1, PRESCAN_BYTES), "ISO-8859-1"))
    meta_tags = F.filter(
        F.regexp_extract_all(prefix, F.lit(_META_ATTRIBUTES_PATTERN), 1),
        lambda meta: meta.contains("charset"),
    )
    return F.get(F.array_compact(F.transform(meta_tags, _parse_meta_encoding)), 0)


def _parse_meta_encoding(attributes: Column) -> Column:
    """Parse the encoding from `charset=...`, falling back to the `content` of a Content-Type pragma.

    If an attribute is duplicated, the first occurrence is used.
    """
    names, values = (
        F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE_PATTERN), group)
        for group in (1, 2)
    )

    def get_attribute(name: str) -> Column:
        return _strip_quotes(
            F.get(values, F.array_position(names, name).cast("int") - 1)
        )

    pragma_charset = _strip_quotes(
        F.regexp_extract(get_attribute("content"), _CHARSET_PARAMETER_PATTERN, 1)
    )
    label = F.coalesce(
        get_attribute("charset"),
        F.when(get_attribute("http-equiv") == "content-type", pragma_charset),
    )
    encoding_map = F.str_to_map(
        F.lit(",".join(f"{label}:{name}" for label, name in ENCODING_BY_LABEL.items()))
    )
    return F.try_element_at(encoding_map, F.btrim(label, F.lit(_WHITESPACE_CHARS)))


def _strip_quotes(value: Column) -> Column:
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")
