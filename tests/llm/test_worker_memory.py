"""Tests for the corpus operators' memory usage outside the JVM heap. All texts are synthetic test data."""

from types import SimpleNamespace

import pyarrow as pa

from rollbook.llm import arrays, census
from rollbook.llm.jaccard_join import find_jaccard_components
from tests.support.frames import assert_same_rows


def test_similarity_join_limits_input_batch_size(spark, configure, monkeypatch):
    original_addressed = census._addressed

    def check_batch_size(batch):
        if batch.nbytes > 3 << 20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        census,
        "_addressed",
        lambda batches: original_addressed(map(check_batch_size, batches)),
    )
    configure({"spark.sql.shuffle.partitions": "1"})
    docs = spark.range(80).selectExpr(
        "id AS doc_id", "repeat('a', 100000) || (id % 40) AS text"
    )
    assert_same_rows(
        find_jaccard_components(docs),
        [(number, 1, number % 40) for number in range(80)],
    )


def test_releases_both_memory_pools_before_and_after_task(monkeypatch):
    events = []
    for name in ("default", "system"):
        pool = SimpleNamespace(release_unused=lambda name=name: events.append(name))
        monkeypatch.setattr(pa, f"{name}_memory_pool", lambda pool=pool: pool)
    for batch in arrays.with_memory_release(reversed)([1, 2]):
        events.append(batch)
    assert events == ["default", "system", 2, 1, "default", "system"]
