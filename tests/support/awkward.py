"""Generate small random tables with many edge cases: nulls, duplicates, ties, gaps and special characters.

All schools, phone numbers, addresses and corrupted files are synthetic test data.
"""

import csv
import io
import random

from rollbook.presets import PRINT_HEADER, SITE_URL, WEB_FIELDS
from tests.support.frames import at
from tests.support.pdfs import make_plain_pdf

PROFILE_BASE_URL = "https://www.schools.example/school/"
NAMES = [
    "Oak Hill Academy",
    "Oak Hil Academy",
    "Elm Street Lyceum",
    'Birch "Annex", North',
    "École Élémentaire",
    "Maple 🍁 Day School",
    "Juniper Community Charter School Alliance",
    "Lower School",
    "Great Results Prep School",
    "ASPEN UPPER SCHOOL",
    "West Annex",
]
ADDRESSES = [
    "1 Elm St, Alton, IL 62002",
    "1 elm st, ALTON, IL 62002",
    "22 Oak Ave, Suite 3, Straßburg, IL 60601-1234",
    "٣ Pine Rd, Alton, IL\u00a0٦٢٠٠٢",
    "4 Ash\rLn,\u2028Alton, IL\x1c62002",
    "5 Bay St, Gary, IN 46402",
    "6 Fir Ct, Alton, IL 62003Charter",
]
PHONES = [
    "(312) 555-0100",
    "(312) 555-0100Charter",
    "(312)555-0101",
    "Fax: (312) 555-0102",
    "312.555.0100",
    "555-0103",
]
GRADES = [
    *["K - 8", "K-8", "PK - 5", "9 - 12", "6 - 8", "1-1", "00-07"],
    *["12 - 9", "9 - 13", "N/A", "K", "2011-2012", "k - 8"],
]
RATINGS = [
    "Level 1",
    "Level 2",
    "Level 2+",
    "level 2",
    "Level\u00a03",
    "Level 10",
    "Not Applicable",
]
URLS = [
    PROFILE_BASE_URL + slug
    for slug in ("oak/", "elm/", "birch", "maple/ more", "juniper-", "")
]
LINKS = [
    *URLS[:3],
    "/school/oak/",
    "/school/oak/#contact",
    "../school/elm/",
    "./a/../../b/./c/..",
    "//cdn.example/school//x",
    "?school=Oak%20Hill",
    "?",
    "#top",
    "mailto:office@schools.example",
]
OTHER_LINES = [
    "",
    "Charter",
    "SQRP Rating:",
    "SQRP Rating: Level 1",
    "SQRP Rating: SQRP Rating:\u3000pending",
    "School Profile:",
    f"School Profile: {PROFILE_BASE_URL}oak/",
    f"School Profile: {PROFILE_BASE_URL}lower-",
    "school-12/",
    "3/20",
    "7/4/25, 9:00 AM",
    "7/5/25, 9:00 am",
    "12 Results",
    "Showing 007 Results",
    "1234567890 Results",
    "K - 8 Privacy - Terms",
    "Find a Charter School",
    "Example League of Charter Schools",
    "https://www.schools.example/find-a-charter-school/?region=1",
    "12345678901",
    "back\\slash notice",
]
HTML_FRAGMENTS = [
    *[
        '<ul class="wide schools-list">',
        "<DIV CLASS=schools-list>",
        '<ul class="Schools-List">',
        "<nav>",
        "</nav>",
    ],
    *[
        "<li>",
        "<li>",
        "<LI class='x'>",
        "</li>",
        "</li>",
        "</ul>",
        "</div>",
        "</span>",
        "<li/>",
        "<b>",
        "</b>",
        "<br>",
    ],
    *[
        '<a href="/school/oak/">',
        f'<a title="a > b" href="{PROFILE_BASE_URL}elm/">',
        "<A HREF=/x?a=1&amp;b=2>",
        "<a>",
        "</a>",
    ],
    *[
        '<div class="row address">',
        '<div class="phone">',
        '<span class="phone">',
        '<div class="grades">',
    ],
    *[
        '<div class="charter">Charter Type: Charter</div>',
        '<div class="network">Network: Oak Network:</div>',
    ],
    *[
        "<!-- <li> -->",
        "<script>'<li></ul>'</script>",
        "<style>li>a{}</style>",
        '<img src="x.png">',
        "<!DOCTYPE html>",
    ],
    *[
        " Oak Hill Academy ",
        "&nbsp;A &amp; B&#8211;",
        "Grades Served: K - 8",
        "1 < 2",
        "\n\t",
        "(312) 555-0100",
    ],
]
# Cover both sides of block boundaries, gaps that span entire blocks, and invalid page numbers.
PAGE_NUMBERS = [
    -1,
    0,
    1,
    2,
    3,
    4,
    126,
    127,
    128,
    129,
    255,
    256,
    400,
    600,
    700,
    800,
    900,
    1100,
    1200,
    5000,
]


class _TestDataGenerator(random.Random):
    def cell(self, values):
        value = self.choice(values)
        return self.choices(
            [value, None, "", f" {value}\t", f"{value}\n", f"a\r\n\n{value}"],
            [30, 2, 2, 1, 1, 1],
        )[0]

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def time(self):
        return at(
            self.choice([0, 0, 120, 120.000001, 300, 420, 600.000001, 900, 3600]),
            self.choice([0, 0, 0, 8, 31]),
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(rows, len(rows))

    def lines(self):
        while True:
            wrapped = [[NAMES[6], NAMES[7], ADDRESSES[0]], [URLS[4], "school-12/"]]
            entry = [
                self.choice(pool)
                for pool in (NAMES, ADDRESSES, PHONES, GRADES, RATINGS, URLS)
            ]
            for line in self.choice(
                [
                    entry,
                    entry,
                    self.choice(wrapped),
                    self.choices(entry + OTHER_LINES, k=6),
                ]
            ):
                yield self.choice(["{}"] * 9 + ["\u00a0{} \r", "\x1f{}\x85"]).format(
                    line
                )

    def page_texts(self, count):
        lines = self.lines()
        return [
            "\n".join(
                next(lines) for _ in range(self.choice([0, 1, 1, 1, 2, 3, 9, 16]))
            )
            for _ in range(count)
        ]

    def printout_pages(self):
        rows = []
        for doc_id in range(-1, 40):
            sparse_numbers = sorted(self.sample(PAGE_NUMBERS, self.randint(1, 20)))
            page_numbers = self.choice([range(1, self.randint(2, 6)), sparse_numbers])
            for page_no, text in zip(page_numbers, self.page_texts(len(page_numbers))):
                outcome = self.choices(
                    [(text, None), (None, None), (text, "failed"), (None, "")],
                    [20, 1, 1, 1],
                )[0]
                rows.append((doc_id, page_no, *outcome, self.time()))
        return self.with_copies([*rows, (50, 1, None, "failed", at())])

    def files(self, suffix, contents):
        folders = ["", "north/", "north/", "south/deep er/", "_odd [1]/", "50% é+#/"]
        contents = [
            *contents,
            *contents[:2],
            None,
            b"",
            b"\x00\x01 junk",
            b"<html>Not found</html>",
        ]
        paths = (
            f"{self.choice(folders)}file {number}{self.choice([suffix, suffix.upper()])}"
            for number in range(99)
        )
        return [(path, self.time(), content) for path, content in zip(paths, contents)]

    def text_file(self, n_pages):
        pages = [
            self.choice([text.encode()] * 9 + [text.encode() + b"\xe2\x82"])
            for text in self.page_texts(n_pages)
        ]
        return b"\x0c".join(pages)

    def pdf_file(self, n_pages=6):
        texts = [
            text.replace("\r", "").encode("cp1252", "ignore").decode("cp1252")
            for text in self.page_texts(n_pages)
        ]
        content = make_plain_pdf([self.maybe(text) for text in texts])
        return self.choice([content] * 5 + [content[:-9]])

    def csv_file(self):
        columns = list(self.choice([PRINT_HEADER, WEB_FIELDS]))
        header = self.choice(
            [
                columns,
                self.choices([*columns, "Notes", "", "name"], k=self.randint(1, 12)),
            ]
        )
        widths = self.choices(
            [len(header), len(header), 0, 1, len(header) + 2], k=self.randint(0, 8)
        )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_end = self.choice(["\n", "\r\n"])
        dialect = {"quoting": quoting, "lineterminator": line_end}
        cells = [*NAMES, *ADDRESSES[:3], "N/A", '"', "ends in \\", ""]
        csv.writer(buffer, **dialect).writerows(
            [header, *([self.cell(cells) for _ in range(n)] for n in widths)]
        )
        prefix = self.choice(["", "", "\ufeff", "\ufeff\r\n\n"])
        return (prefix + buffer.getvalue().rstrip(self.choice(["", "\r\n"]))).encode()

    def html(self):
        return self.maybe(
            "".join(self.choices(HTML_FRAGMENTS, k=self.choice([0, 8, 70, 70])))
        )


def generate_edge_case_tables(seed):
    """Return a dict mapping each table name to its generated rows."""
    gen = _TestDataGenerator(seed)
    listing_urls = [
        f"{SITE_URL}/find-a-charter-school/?region=1",
        SITE_URL,
        "http://a/b/c",
    ]
    scraped_pools = [
        NAMES,
        LINKS,
        ADDRESSES,
        PHONES,
        GRADES,
        ["Charter"],
        ["Oak Trust", "Elm Trust"],
    ]
    scraped_items = [[gen.cell(pool) for pool in scraped_pools] for _ in range(25)] + [
        [None] * 7,
        list(WEB_FIELDS),
    ]
    archive = [
        (
            run_id,
            item_no,
            listing_urls[run_id % 3],
            gen.time(),
            *gen.choice(scraped_items),
        )
        for run_id in range(24)
        for item_no in range(1, gen.choice([2, 8, 16]))
    ]
    entry_pools = [
        NAMES,
        ADDRESSES,
        PHONES,
        ["Charter", "charter"],
        GRADES,
        RATINGS,
        URLS,
        ['say "hi", \\ bye'],
    ]
    entries = [
        (n, gen.maybe(gen.randint(1, 5)), *map(gen.cell, entry_pools))
        for n in range(-3, 80)
    ]
    pages = gen.printout_pages()
    return {
        "printout_pages": pages,
        "printouts": [
            (
                doc_id,
                gen.maybe(gen.randint(1, 6)),
                gen.maybe(gen.time()),
                gen.maybe(gen.randint(-1, 5)),
            )
            for doc_id in range(2, 44)
        ],
        "printout_files": gen.files(
            ".txt", [gen.text_file(n_pages) for n_pages in [6] * 20 + [300]]
        ),
        "pdf_files": [
            *gen.files(".pdf", [gen.pdf_file() for _ in range(12)]),
            ("no-suffix", at(), gen.pdf_file()),
            ("long!/.pdf", at(), gen.pdf_file(140)),
        ],
        "csv_exports": gen.files(
            ".csv", [gen.csv_file() for _ in range(40)] + [b"\xef\xbb\xbf", b"\n\r\n"]
        ),
        "web_snapshots": [
            (page_id, gen.choice(listing_urls), gen.time(), gen.html())
            for page_id in range(70)
        ],
        "pages": [(page_id, None, gen.html()) for page_id in range(40)],
        "scrape_archive": gen.with_copies(archive),
        "school_list": entries,
        "line_labels": [
            (
                *page[:2],
                gen.randint(1, 4),
                gen.maybe(gen.choice(["name", "noise", "url"])),
            )
            for page in gen.choices(pages, k=300)
        ],
        "match_reviews": [
            (
                pair_id,
                gen.randint(0, 25),
                gen.randint(1, 5),
                gen.randint(0, 90),
                gen.maybe(gen.random() < 0.5),
            )
            for pair_id in range(-5, 90)
        ],
    }
