"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import csv
import io
import re
import zlib
from collections import defaultdict
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from rollbook.sources.markup import VOID_TAGS


class _TreeParser(HTMLParser):
    """Parse HTML into an element tree in which each text node is a `#text` element."""

    def __init__(self, html):
        super().__init__()
        self.path, self.node = [Element("#page")], None
        self.root = self.path[0]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element, self.node = (
            SubElement(
                self.path[-1], tag, {name: value or "" for name, value in attrs}
            ),
            None,
        )
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        self.path, self.node = self.path[: max(depths, default=None)], None

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            if self.node is None:
                self.node = SubElement(self.path[-1], "#text")
            self.node.text = (self.node.text or "") + data

    def handle_comment(self, data):
        self.node = None

    handle_decl = handle_comment


def _get_text(element):
    return "".join(node.text.strip() for node in element.iter("#text"))


def _find_list_items(html, is_container):
    root = _TreeParser(html).root
    matched = {
        item
        for element in filter(is_container, root.iter())
        for child in element
        for item in child.iter("li")
    }
    return enumerate((item for item in root.iter("li") if item in matched), start=1)


def _parse_anchor(item):
    anchor = next(item.iter("a"), Element("a"))
    return _get_text(anchor), anchor.get("href", "")


def parse_school_items(html, with_item_text=False):
    """Return `(item_no, name, link, address, phone, grades, charter, network)` for each item of a listing."""

    def has_class(css_class):
        return lambda element: css_class in element.get("class", "").split()

    labels = {
        "address": "",
        "phone": "",
        "grades": "Grades Served:",
        "charter": "Charter Type:",
        "network": "Network:",
    }
    rows = []
    for item_no, item in _find_list_items(html, has_class("schools-list")):
        divs = {
            css_class: next(
                filter(has_class(css_class), item.iter("div")), Element("div")
            )
            for css_class in labels
        }
        fields = [
            _get_text(divs[css_class]).replace(label, "").strip()
            for css_class, label in labels.items()
        ]
        rows.append(
            (
                item_no,
                *_parse_anchor(item),
                *fields,
                *[_get_text(item)] * with_item_text,
            )
        )
    return rows


def parse_navigation_items(html):
    return [
        (item_no, *_parse_anchor(item), _get_text(item))
        for item_no, item in _find_list_items(html, lambda e: e.tag == "nav")
    ]


def current_listings(snapshots):
    latest_by_url = {}
    for page_id, url, fetched_at, html in sorted(
        snapshots, key=lambda row: (row[2], row[0])
    ):
        if items := parse_school_items(html):
            latest_by_url[url] = [
                (url, item[0], page_id, fetched_at, *item[1:]) for item in items
            ]
    return [row for rows in latest_by_url.values() for row in rows]


def visits(snapshots):
    sessions = []
    for url, time, ready in sorted(
        (url, time, bool(parse_school_items(html))) for _, url, time, html in snapshots
    ):
        if (
            not sessions
            or sessions[-1][-1][0] != url
            or (time - sessions[-1][-1][1]).total_seconds() > 300
        ):
            sessions.append([])
        sessions[-1].append((url, time, ready))
    rows = []
    for session in sessions:
        (url, start, _), ready_at = session[0], next(
            (time for _, time, ready in session if ready), None
        )
        loaded = ready_at and (ready_at - start).total_seconds() <= 120
        rows.append(
            (
                url,
                start,
                session[-1][1],
                len(session),
                ready_at,
                "loaded" if loaded else "timed_out",
            )
        )
    return rows


def _is_utf8(data):
    return data.decode(errors="ignore").encode() == data


def form_feed_pages(content):
    """Split a text printout on form feeds and return `(page_no, status, text)` for each page."""
    if not content or b"\0" in content:
        return [(None, "file_error", None)]
    pages = enumerate(content.split(b"\f"), start=1)
    return [
        (n, "ok", page.decode()) if _is_utf8(page) else (n, "page_error", None)
        for n, page in pages
    ]


def plain_pdf_pages(content):
    """Return `(page_no, status, text)` for each page of a PDF with a flat page tree and one `Tj` string per line."""
    if (
        not content
        or not content.startswith(b"%PDF-")
        or not content.rstrip().endswith(b"%%EOF")
    ):
        return [(None, "file_error", None)]
    rows = []
    for page_no, page_ref in enumerate(
        re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", content)[1]), start=1
    ):
        stream_ref = re.search(rb"\n%s 0 obj\n.*/Contents (\d+)" % page_ref, content)[1]
        header = re.search(
            rb"\n%s 0 obj\n<< /Length (\d+)(.*)\nstream\n" % stream_ref, content
        )
        data = content[header.end() :][: int(header[1])]
        try:
            strings = re.findall(
                rb"(?m)^\((.*)\) Tj",
                zlib.decompress(data) if b"Flate" in header[2] else data,
            )
            rows.append(
                (
                    page_no,
                    "ok",
                    re.sub(rb"\\(.)", rb"\1", b"\n".join(strings)).decode("cp1252"),
                )
            )
        except zlib.error:
            rows.append((page_no, "page_error", None))
    return rows


def parse_csv_table(content):
    """Return a CSV file's layout, header and data records."""
    records = [
        cells
        for cells in csv.reader(
            io.StringIO((content or b"").decode("utf-8-sig"), newline="")
        )
        if cells
    ]
    if not records:
        return "empty", [], []
    header = records[0]
    return (
        (
            "print"
            if "School_Name" in header
            else "web" if "name" in header else "unknown"
        ),
        header,
        records[1:],
    )


def csv_records(files):
    layout_columns = {
        "print": "School_Name Address Phone_Number Charter_Type Grade_Levels SQRP_Rating School_Profile_URL -",
        "web": "name address phone charter grades - link network",
    }
    rows = []
    for path, _, content in files:
        layout, header, records = parse_csv_table(content)
        for cells in records if layout in layout_columns else []:
            padded = cells + [""] * len(header)
            values = [
                padded[header.index(name)] if name in header else ""
                for name in layout_columns[layout].split()
            ]
            rows.append((path, layout, *values))
    return rows


def find_connected_components(keys_by_node):
    """Map each node to its component's smallest node and size, using breadth-first search.

    Nodes are connected when they share a match key at the same position. `None` keys never match.
    """
    nodes_by_key, components = defaultdict(set), {}
    for node, keys in keys_by_node.items():
        for position, key in enumerate(keys):
            if key is not None:
                nodes_by_key[position, key].add(node)
    for start in keys_by_node:
        component, frontier = set(), set() if start in components else {start}
        while frontier:
            component |= frontier
            neighbors = {
                other
                for node in frontier
                for key in enumerate(keys_by_node[node])
                for other in nodes_by_key[key]
            }
            frontier = neighbors - component
        components.update(
            {node: (min(component), len(component)) for node in component}
        )
    return components


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_nearest_names(names, candidates):
    """Find the closest candidate in the same group, by edit distance, for each name without an exact match.

    Return `(group, name, id, candidate, distance)` from `(group, name)` and `(group, candidate, id)` tuples.
    """
    rows = []
    for group, name in set(names):
        in_group = [
            (text, candidate_id)
            for candidate_group, text, candidate_id in candidates
            if candidate_group == group
        ]
        if name not in dict(in_group):
            distance, candidate_id, text = min(
                ((edit_distance(name, t), n, t) for t, n in in_group),
                default=(None,) * 3,
            )
            rows.append((group, name, candidate_id, text, distance))
    return rows


def resolve_link(base, link):
    """Resolve `link` against `base` per RFC 3986, section 5.2. Return the URL without its fragment, and its path."""
    uri_pattern = re.compile(r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?")
    base_scheme, base_host, base_path, base_query = uri_pattern.match(base).groups()
    scheme, host, path, query = uri_pattern.match(link).groups()
    if scheme is None and host is None:
        host = base_host
        if not path:
            path = base_path
            query = base_query if query is None else query
        elif path[0] != "/":
            path = (base_path[: base_path.rfind("/") + 1] or "/") + path
    output = ""
    while path:
        if dot_segment := re.match(r"\.\.?(/|\Z)", path):
            path = path[dot_segment.end() :]
        elif dot_segment := re.match(r"/(\.\.?)(/|\Z)", path):
            path = "/" + path[dot_segment.end() :]
            output = output if dot_segment[1] == "." else output.rpartition("/")[0]
        else:
            segment = re.match("/?[^/]*", path)[0]
            path = path[len(segment) :]
            output = output + segment
    url = f"{scheme or base_scheme}:{'' if host is None else '//' + host}{output}"
    return url + ("" if query is None else "?" + query), output
