"""Tests for corpus-wide key counts."""

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import mix64
from rollbook.llm.census import map_with_key_counts
from rollbook.workspace import materialize_as_table
from tests.support.frames import assert_same_rows, make_df


def test_counts_keys_within_and_across_chunks(spark):
    def extract_keys(batch):
        keys = mix64(np.array(batch["text"].to_pylist(), np.int64)).view(np.int64)
        yield keys, batch["doc_id"].to_numpy()

    def look_up_counts(batch, key_counts):
        counts, tags = key_counts.look_up(next(extract_keys(batch))[0])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "count": counts, "tag": tags.astype(np.int64)}
        )

    keys = [
        7 if n < 300 else 1000 + n // 2 if n < 600 else 2000 + n for n in range(900)
    ]
    docs_df = make_df(
        spark,
        [(n, str(key)) for n, key in enumerate(keys)],
        "doc_id BIGINT, text STRING",
    )
    result_df = map_with_key_counts(
        docs_df,
        extract_keys,
        look_up_counts,
        "doc_id LONG, count LONG, tag LONG",
        materialize_as_table,
    )
    assert_same_rows(
        result_df,
        [
            (n, keys.count(key), keys.index(key) * (n < 600))
            for n, key in enumerate(keys)
        ],
    )
