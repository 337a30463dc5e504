"""Compute corpus-wide counts for the 64-bit keys (anchors or signatures) of each text.

Most keys are unique, and a unique key cannot produce a match. Counting the keys first means that
only text with a potential match is passed to later stages.

Documents are hash-partitioned into *chunks* of a few megabytes, and keys into the same number of
*buckets*. Each chunk pre-aggregates its keys and sends one packed row to each bucket, which returns
the totals of the repeated keys. A chunk therefore sends each key only once, even if it is a hot key.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import with_memory_release, mark_run_starts, iter_text_slices
from rollbook.workspace import Store

CHUNK_BYTES = 6 << 20

KeyExtractor = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray | int]]]
"""Yields one or more `(keys, tags)` pairs for a batch: uniformly distributed keys, each with a 32-bit tag."""

_KEY_COUNT_DTYPE = np.dtype([("key", "<i8"), ("count", "<u4"), ("tag", "<u4")])
_ROW_BYTES = 64
_MESSAGE_SCHEMA = "sender INT, address INT, tallies BINARY"


class KeyCounts:
    """Lookup table of corpus-wide counts for the keys in one chunk."""

    def __init__(self, tallies: np.ndarray):
        self._keys = pd.Index(tallies["key"])
        self._tallies = np.append(tallies, np.array((0, 1, 0), _KEY_COUNT_DTYPE))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's corpus-wide count and, for repeated keys, its minimum tag."""
        indices = self._keys.get_indexer(keys)
        return (
            self._tallies["count"][indices].astype(np.int64),
            self._tallies["tag"][indices],
        )


def map_with_key_counts(
    texts: DataFrame,
    keys_of: KeyExtractor,
    work: Callable[[pa.RecordBatch, KeyCounts], Iterable[pa.RecordBatch]],
    schema: str,
    store: Store,
) -> DataFrame:
    """Count keys across all `(doc_id, text, ...)` rows, then apply `work` to each slice of rows and its key counts."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_chunks = max(
        total_bytes // CHUNK_BYTES,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    chunked_df = texts.withColumn(
        "address", F.pmod(F.xxhash64("doc_id", "text"), num_chunks).cast("int")
    )

    partial_counts_df = _shuffle_by_address(chunked_df).mapInArrow(
        with_memory_release(partial(_count_chunk_keys, keys_of, num_chunks)),
        _MESSAGE_SCHEMA,
    )
    total_counts_df = store(
        _shuffle_by_address(partial_counts_df).mapInArrow(
            with_memory_release(_reduce_bucket_counts), _MESSAGE_SCHEMA
        )
    )
    combined_df = _shuffle_by_address(
        chunked_df.unionByName(total_counts_df, allowMissingColumns=True),
        F.isnull("tallies"),
    )
    return combined_df.mapInArrow(
        with_memory_release(partial(_process_chunks, work)), schema
    )


def _shuffle_by_address(df: DataFrame, *secondary_sort_cols) -> DataFrame:
    return df.repartition("address").sortWithinPartitions(
        "address", *secondary_sort_cols
    )


def _addressed(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batch slices by `address`. The input must be sorted by that column."""

    def split_by_address() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [
                *np.flatnonzero(mark_run_starts(batch["address"].to_numpy())),
                len(batch),
            ]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(offsets)
            )

    return groupby(split_by_address(), lambda batch: batch["address"][0].as_py())


def _count_chunk_keys(
    keys_of: KeyExtractor, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk_batches in _addressed(batches):
        buffered = [np.empty(0, _KEY_COUNT_DTYPE)]
        for batch in iter_text_slices(chunk_batches):
            for keys, tags in keys_of(batch):
                buffered.append(np.ones(len(keys), _KEY_COUNT_DTYPE))
                buffered[-1]["key"], buffered[-1]["tag"] = keys, tags
            # Aggregate early if the chunk is oversized, which only happens with a very long text or many duplicate rows.
            if sum(map(len, buffered[1:])) > CHUNK_BYTES // 2:
                buffered = [_aggregate_counts(np.concatenate(buffered))[0]]
        totals = _aggregate_counts(np.concatenate(buffered))[0]
        yield _pack_messages(
            chunk_id, ((totals["key"] >> 33) + (1 << 30)) * buckets >> 31, totals
        )


def _reduce_bucket_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket_id, bucket_batches in _addressed(batches):
        messages = pa.concat_batches(list(bucket_batches))
        payloads = messages["tallies"].to_pylist()
        senders = np.repeat(
            messages["sender"].to_numpy(),
            [len(payload) // _KEY_COUNT_DTYPE.itemsize for payload in payloads],
        )
        totals, inverse_indices = _aggregate_counts(
            np.frombuffer(b"".join(payloads), _KEY_COUNT_DTYPE)
        )
        is_repeated = (totals["count"] > 1)[inverse_indices]
        yield _pack_messages(
            bucket_id, senders[is_repeated], totals.take(inverse_indices[is_repeated])
        )


def _process_chunks(
    work: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each chunk's key counts, which sort before its texts, then stream the texts through `work`."""
    for _, chunk_batches in _addressed(batches):
        payloads, key_counts = [], None
        for batch in chunk_batches:
            payloads += batch["tallies"].drop_null().to_pylist()
            for text_batch in iter_text_slices(
                [batch.slice(len(batch) - batch["tallies"].null_count)]
            ):
                key_counts = key_counts or KeyCounts(
                    np.frombuffer(b"".join(payloads), _KEY_COUNT_DTYPE)
                )
                yield from work(text_batch, key_counts)


def _aggregate_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-key totals, sorted by key, and the index of each input record in those totals."""
    sort_indices = np.argsort(tallies["key"])
    sorted_tallies = tallies.take(sort_indices)
    is_group_start = mark_run_starts(sorted_tallies["key"])
    starts = np.flatnonzero(is_group_start)
    totals = sorted_tallies.take(starts)
    totals["count"] = np.add.reduceat(
        sorted_tallies["count"], starts, dtype=np.int64
    ).clip(max=np.iinfo(np.uint32).max)
    totals["tag"] = np.minimum.reduceat(sorted_tallies["tag"], starts)
    inverse_indices = np.empty_like(sort_indices)
    inverse_indices[sort_indices] = np.cumsum(is_group_start) - 1
    return totals, inverse_indices


def _pack_messages(
    sender: int, addresses: np.ndarray, tallies: np.ndarray
) -> pa.RecordBatch:
    """Serialize each run of count records with the same address into one row."""
    starts = np.flatnonzero(mark_run_starts(addresses))
    offsets = (np.append(starts, len(tallies)) * _KEY_COUNT_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tallies.tobytes())]
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "address": addresses[starts].astype(np.int32),
            "tallies": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
