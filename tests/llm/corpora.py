"""Small synthetic test corpora with many duplicates and edge cases."""

import random
import re

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "size",
    "address",
    "digest",
    "text_key",
    "document",
    "row",
    "value",
    "score",
    "shard",
    "runs",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r "),
    (903, "lonely"),
    (904, "LONELY"),
    (905, "no break \x00 nul é🍁 " * 12),
    (906, "no break \x00 nul é🍁 " * 9),
    (907, "echo " * 300),
    (908, "echo " * 40),
    (-5, "x" * 200),
    (2**62, "x" * 70),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, num_words):
    """Generate random text from a small vocabulary, with occasional line breaks."""
    separators = rng.choices([" ", "\n", "  ", "\t"], [40, 4, 1, 1], k=num_words)
    return "".join(
        f"{rng.choice('wWé')}{int(rng.paretovariate(0.4)) % 500}{sep}"
        for sep in separators
    )


def edited(rng, text, num_edits):
    """Randomly replace, insert or delete up to `num_edits` words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_corpus_rows(seed=0, originals=25):
    """Return `(doc_id, text)` rows with duplicates, edit chains, shared passages, edge cases, and null and repeated IDs."""
    rng = random.Random(seed)
    passages = [generate_text(rng, length) for length in (12, 19, 20, 21, 70)]
    texts = []
    for _ in range(originals):
        parts = [
            generate_text(rng, rng.choice([1, 3, 8, 30, 120])),
            *rng.choices(passages, k=rng.randrange(3)),
        ]
        text = "".join(rng.sample(parts, len(parts)))
        for _ in range(rng.choice([1, 1, 2, 9])):
            texts.append(text)
            text = edited(rng, rng.choice([text, texts[-1]]), rng.randrange(4))
    rows = [*zip(rng.sample(range(800), len(texts)), texts), *EDGE_CASE_ROWS]
    longest_row = max(rows[: len(texts)], key=lambda row: len(row[1]))
    return [
        *rows,
        rows[0],
        longest_row,
        (None, longest_row[1]),
        (None, None),
        (longest_row[0], passages[-1] + "twin"),
    ]


def documents(spark, rows, sources=None):
    """Build a DataFrame from `(doc_id, text)` rows, adding `source` and extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)
