"""Pack tokenized documents into fixed-length sequences using bounded-space online best-fit bin packing.

Each task packs documents as it tokenizes them, so there is no shuffle and memory use does not grow
with the input. A task keeps a bounded number of sequences open. Each piece goes into the sequence with
the smallest remaining capacity that fits it, found with a bitset of available capacities. If none fits,
a new sequence is opened, and the fullest one is closed if the limit has been reached.
"""

import os
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import with_memory_release, iter_text_slices
from rollbook.llm.corpus import select_id_and_text
from rollbook.llm.tokenization import TOKEN_ID_DTYPE, Encoder

_BUFFER_BYTES = 4 << 20
_SEQUENCE_BITS = 33
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = 1024,
    end_id: int = 2,
    max_open_sequences: int = 1024,
) -> DataFrame:
    """Pack documents into sequences of at most `length` tokens, returning one row per document piece.

    Each document is tokenized and terminated with `end_id`. It is split only if it exceeds `length`, in
    which case every piece but the first is full length. The output columns are `doc_id`, `piece` (0-based),
    `start` (within the document), `length`, `ids` (little-endian uint32), `sequence_id` and `offset`
    (within the sequence). Pieces in a sequence are contiguous. Output is deterministic for a given partitioning.

    A null or empty text becomes the single token `end_id`. Rows with a null id and duplicate rows are all
    packed. Pieces of equal length are placed in document hash order, and ties between equally full
    sequences go to the oldest. Long texts are not truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    if min(length, max_open_sequences) < 1:
        raise ValueError("length and open_sequences must be positive.")
    tokenizer_json = Path(tokenizer_file or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_json))
    eos_bytes = end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        packer = None
        for batch in iter_text_slices(batches, _BUFFER_BYTES):
            packer = packer or SequencePacker(
                length, max_open_sequences, batch["part"][0].as_py() << _SEQUENCE_BITS
            )
            tokenized_docs = zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
            )
            pieces = [
                piece
                for doc_id, ids in tokenized_docs
                for piece in _split_into_pieces(doc_id, ids + eos_bytes, length)
            ]
            # Place the longest pieces in each buffer first (best-fit decreasing) to reduce unused space.
            pieces.sort(key=lambda piece: -piece["length"])
            for piece in pieces:
                piece["sequence_id"], piece["offset"] = packer.place(piece["length"])
            yield pa.RecordBatch.from_pylist(pieces, _PIECES_SCHEMA)

    # Sort by a hash of the row so that packing is deterministic across task retries.
    texts = select_id_and_text(docs).withColumns(
        {"text": F.make_valid_utf8("text"), "draw": F.xxhash64("doc_id", "text")}
    )
    # A task may process several partitions (e.g. after `coalesce`), so its own id would not distinguish them.
    with_partition_id = texts.sortWithinPartitions("draw").withColumn(
        "part", F.spark_partition_id()
    )
    return with_partition_id.mapInArrow(
        with_memory_release(pack_batches), from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per `sequence_id`, with its `ids` and piece `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


class SequencePacker:
    """Best-fit packer that keeps at most `max_open` sequences of `length` tokens open, with ids from `first_id`."""

    def __init__(self, length: int, max_open: int, first_id: int = 0):
        self._length = length
        self._limit = max_open
        self._next_id = first_id
        self._by_room: dict[int, deque[int]] = {}
        # Bit n is set if an open sequence has a remaining capacity of exactly n tokens.
        self._rooms = 0
        self._open = 0

    def place(self, num_tokens: int) -> tuple[int, int]:
        """Assign a piece to a sequence, and return the sequence id and the piece's offset in it."""
        capacity = self._least_room(num_tokens)
        if capacity:
            sequence_id = self._take(capacity)
        else:
            capacity = self._length
            sequence_id = self._next_id
            self._next_id += 1
        if capacity > num_tokens:
            if self._open == self._limit:
                self._take(self._least_room(1))
            self._by_room.setdefault(capacity - num_tokens, deque()).append(sequence_id)
            self._rooms |= 1 << capacity - num_tokens
            self._open += 1
        return sequence_id, self._length - capacity

    def _least_room(self, num_tokens: int) -> int | None:
        fit_mask = self._rooms >> num_tokens
        return (
            num_tokens + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None
        )

    def _take(self, capacity: int) -> int:
        sequence_id = self._by_room[capacity].popleft()
        if not self._by_room[capacity]:
            self._rooms ^= 1 << capacity
        self._open -= 1
        return sequence_id


def _split_into_pieces(doc_id: int | None, ids: bytes, length: int) -> Iterator[dict]:
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    num_tokens = len(ids) // bytes_per_token
    for piece_index, (start, end) in enumerate(
        pairwise([0, *range((num_tokens - 1) % length + 1, num_tokens + 1, length)])
    ):
        piece_ids = ids[start * bytes_per_token : end * bytes_per_token]
        yield {
            "doc_id": doc_id,
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids": piece_ids,
        }
