"""Tests for batch sizes and memory usage when a Python task expands payloads into rows. The pages are synthetic."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql.types import StructType

from rollbook.operators.expand import expand_rows
from rollbook.operators.glyphs import DRAWING_TYPE


def run_expand_task(num_payloads, expand_fn, output_schema):
    """Run the `mapInArrow` function of `expand_rows` in-process on the payloads in `range(num_payloads)`."""
    stub_df = SimpleNamespace(
        schema=StructType.fromDDL("id BIGINT, payload BIGINT"),
        mapInArrow=lambda func, _: func,
    )
    map_batches = expand_rows(stub_df, "payload", expand_fn, output_schema)
    return map_batches(
        [
            pa.record_batch(
                {"id": list(range(num_payloads)), "payload": list(range(num_payloads))}
            )
        ]
    )


def make_drawing_batches(num_pages, strings, glyphs):
    def make_drawing_rows(page_no):
        text_runs = [
            (line_no, [0] * glyphs, line_no / 2, page_no / 2, 0.0, 9.0, 0.0, 9.0, 0.0)
            for line_no in range(strings)
        ]
        return [(([(b"font", 65, 0.5)], text_runs),)]

    return run_expand_task(num_pages, make_drawing_rows, f"drawing {DRAWING_TYPE}")


def test_pages_drawn_glyph_by_glyph_are_emitted_in_small_batches(spark):
    batches = list(make_drawing_batches(100, strings=2000, glyphs=1))
    assert [row_id for batch in batches for row_id in batch["id"].to_pylist()] == list(
        range(100)
    )
    assert max(map(len, batches)) <= 20


def test_large_nested_values_count_toward_batch_size_limit(spark):
    def make_page_rows(payload):
        return [
            (None,),
            (
                [
                    {"stream": bytes(1 << 20), "forms": {"/X1": payload}},
                    {"stream": None, "forms": None},
                ],
            ),
        ]

    batches = list(
        run_expand_task(
            40,
            make_page_rows,
            "page ARRAY<STRUCT<stream: BINARY, forms: MAP<STRING, INT>>>",
        )
    )
    assert (
        sum(map(len, batches)) == 80
        and max(batch.nbytes for batch in batches) < 10 << 20
    )


def test_task_memory_does_not_grow_with_page_count(spark):
    def measure_peak_memory(num_pages):
        batches = make_drawing_batches(num_pages, strings=45, glyphs=30)
        tracemalloc.start()
        try:
            assert sum(map(len, batches)) == num_pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.5 * measure_peak_memory(400) > measure_peak_memory(1600)
