"""NumPy and Arrow helpers for the work that a task does on one batch of rows."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
"""Tasks work on this much text at a time, which keeps their arrays small whatever Arrow's batch size is."""

# The golden-ratio increment and the first multiplier of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Each byte in lower case if it is an ASCII letter or digit or part of another character, and else a space.
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices in which column `text` holds at most `max_bytes`, besides that of the first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(
            mark_run_starts(np.cumsum(sizes + 1, dtype=np.int64) // max_bytes)
        )
        for start, end in zip(cuts, [*cuts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def with_memory_release(
    work: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
) -> Callable:
    """Wrap the `work` of a task, so that its worker returns freed memory to the system before and after it.

    A worker outlives its tasks. Arrow and NumPy allocate apart, and each would keep the most that it ever needed.
    """

    def release() -> None:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def work_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        yield from work(batches)
        release()

    return work_and_release


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list of things into slices whose sizes add up to at most `limit`, besides that of the first."""
    cuts = np.flatnonzero(
        mark_run_starts(np.cumsum(sizes, dtype=np.int64) // limit)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of strings that are not null, end to end, and their bounds."""
    bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), bounds


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where each of several stretches starts if they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return, for each element of stretches that are laid end to end, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def group_into_lists(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.ListArray:
    """Gather values, whose `owners` never decrease, into one list for each of `count` owners."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(owners, minlength=count)).astype(np.int32),
        values,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one onto 64-bit values that look random."""
    mixed = values.astype(np.uint64, copy=False) * np.uint64(_GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def iter_doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts by which windows of one element are doubled until they are `width` wide."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each `width` consecutive values."""
    hashes = values.astype(np.uint64, copy=False)
    for level, step in enumerate(iter_doubling_shifts(width)):
        heads = hashes[:-step] * np.uint64(pow(_GOLDEN_RATIO_64, 1 << level, 1 << 64))
        hashes = np.add(heads, hashes[step:], out=heads)
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The words of some texts, end to end. Words are separated by ASCII white space."""

    words: pa.Array
    bounds: np.ndarray
    """Text `n` holds the words from `bounds[n]` up to `bounds[n + 1]`."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split `texts`, of which none is null."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten()
        filled = pc.binary_length(words).to_numpy() > 0
        return cls(
            words.filter(filled), lengths_to_offsets(filled)[parts.offsets.to_numpy()]
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split `texts` at every ASCII character that is no letter or digit, and put A to Z in lower case."""
        values, bounds = get_bytes_and_offsets(texts)
        buffers = [
            None,
            pa.py_buffer(bounds.astype(np.int32)),
            pa.py_buffer(values.tobytes().translate(_ALPHANUMERIC_TABLE)),
        ]
        return cls.of(pa.Array.from_buffers(pa.string(), len(texts), buffers))

    def filter(self, kept: np.ndarray) -> "Words":
        """Keep the marked words."""
        return Words(self.words.filter(kept), lengths_to_offsets(kept)[self.bounds])

    def joined(self) -> pa.Array:
        """Return the words of each text with single spaces between them."""
        return pc.binary_join(
            pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.words), " "
        )

    def numbers(self) -> np.ndarray:
        """Return a number for each word, equal exactly for equal words."""
        return self.words.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, on which all tasks agree."""
        encoded = self.words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            encoded.indices.to_numpy()
        ]
