"""Flat-map a Python generator over one column, in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 8 << 20
# Approximate size of a Python number, or of a string or list excluding its contents.
_OBJECT_OVERHEAD_BYTES = 40


def expand_rows(
    df: DataFrame,
    input_col: str,
    expand_fn: Callable[[Any], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Emit one row per tuple that `expand_fn` yields, replacing `input_col` with the columns in the DDL `schema`.

    The other columns are repeated without being converted to Python objects. Spark cannot prune columns
    through this step, so select the required columns first. Each task buffers only a few megabytes of
    tuples at a time, or a single tuple if it is larger than that.
    """
    added_schema = StructType.fromDDL(schema)
    added_fields = list(to_arrow_schema(added_schema))
    passthrough_fields = [field for field in df.schema if field.name != input_col]
    estimate_size = _make_size_estimator(
        pa.struct([pa.field("source", pa.int64()), *added_fields])
    )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([input_col])
            expanded = (
                (index, *row)
                for index, cell in enumerate(batch[input_col])
                for row in expand_fn(cell.as_py())
            )
            for chunk in _batch_rows(expanded, estimate_size):
                source_indices, *added_columns = zip(*chunk)
                arrays = [
                    column.take(pa.array(source_indices))
                    for column in passthrough.columns
                ]
                arrays += [
                    pa.array(values, field.type)
                    for values, field in zip(added_columns, added_fields)
                ]
                yield pa.record_batch(
                    arrays, names=[*passthrough.schema.names, *added_schema.names]
                )

    return df.mapInArrow(
        expand_batches, StructType([*passthrough_fields, *added_schema])
    )


def _batch_rows(
    rows: Iterable[tuple], estimate_size: Callable[[tuple], int]
) -> Iterator[list[tuple]]:
    """Group rows into batches, flushing when the row count or estimated byte size reaches its limit."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += estimate_size(row)
        if len(chunk) == _ROWS_PER_BATCH or chunk_bytes >= _BYTES_PER_BATCH:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _make_size_estimator(dtype: pa.DataType) -> Callable[[Any], int]:
    """Return a function that estimates the size in bytes of a Python value of a variable-size Arrow type."""
    if pa.types.is_struct(dtype):
        fixed_bytes = _OBJECT_OVERHEAD_BYTES * (1 + dtype.num_fields)
        estimators = [
            (i, field.name, _make_size_estimator(field.type))
            for i, field in enumerate(dtype)
            if _is_variable_size(field.type)
        ]

        def estimate_struct(value: tuple | dict | None) -> int:
            total = fixed_bytes
            is_dict = isinstance(value, dict)
            for i, name, estimate_field in estimators if value else ():
                total += estimate_field(value.get(name) if is_dict else value[i])
            return total

        return estimate_struct
    if pa.types.is_map(dtype):
        estimate_entry = _make_size_estimator(
            pa.struct([dtype.key_field, dtype.item_field])
        )
        return lambda value: sum(
            map(
                estimate_entry,
                value.items() if isinstance(value, dict) else value or (),
            )
        )
    if pa.types.is_list(dtype) and _is_variable_size(dtype.value_type):
        estimate_element = _make_size_estimator(dtype.value_type)
        return lambda value: 0 if value is None else sum(map(estimate_element, value))
    element_bytes = _OBJECT_OVERHEAD_BYTES if pa.types.is_list(dtype) else 1
    return lambda value: 0 if value is None else element_bytes * len(value)


def _is_variable_size(dtype: pa.DataType) -> bool:
    return pa.types.is_nested(dtype) or dtype in (pa.string(), pa.binary())
