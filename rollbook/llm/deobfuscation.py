"""Restore obfuscated words in a corpus using a character language model trained on the same corpus.

Most tokens have a single interpretation. The rest are *ambiguous*, and are deduplicated and decoded once each
by the `lattice` module. The model is a table that grows with the corpus, so ambiguous tokens are partitioned
into chunks and each chunk is joined with only the n-gram counts that its lattices need.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    Words,
    get_bytes_and_offsets,
    with_memory_release,
    iter_text_slices,
)
from rollbook.llm.corpus import doc_id_as_long, text_or_empty
from rollbook.llm.doubtful_tokens import SplitWordTrie, Tokens, bare, has_character_run
from rollbook.llm.lattice import END, START, Decoder, collect_required_ngrams
from rollbook.operators.partitioning import look_up
from rollbook.workspace import Store, materialize_as_table, scratch_tables

VOCABULARY_SLICE_BYTES = 4 << 20
"""Bytes of text per slice. Each distinct token is processed once per slice."""

CHUNK_CHARACTERS = 100_000
"""Approximate total length of the tokens in one chunk."""

# A digit has several interpretations, so it generates as many n-grams as this many letters.
_DIGIT_CHARACTERS = 12
_HEAVY_TOKEN_CHARACTERS = 40
_TOKENS_PER_BATCH = 500


@dataclass(frozen=True)
class CharacterModel:
    """Counts of character n-grams up to length `order` within words, including start and end markers."""

    order: int
    counts: DataFrame
    """One row per n-gram, with columns `gram` and `count`."""

    @classmethod
    def fit(cls, docs_df: DataFrame, order: int = 5) -> "CharacterModel":
        """Count n-grams across all documents and materialize the unpruned counts in the shared directory."""
        if order < 2:
            raise ValueError("order must be at least 2.")
        texts_df = select_valid_texts(docs_df).select("text")
        count_ngrams = with_memory_release(partial(_count_longest_ngrams, order))
        grouped = texts_df.mapInArrow(
            count_ngrams, "longest STRING, count BIGINT"
        ).groupBy("longest")
        prefixes_df = grouped.agg(F.sum("count").alias("count")).selectExpr(
            "*", "explode(sequence(0, length(longest))) AS n"
        )
        counts_df = prefixes_df.groupBy(F.left("longest", "n").alias("gram")).agg(
            F.sum("count").alias("count")
        )
        return cls(order, materialize_as_table(counts_df))

    def decode(self, tokens_df: DataFrame, store: Store) -> DataFrame:
        """Materialize each distinct `token` with its most likely decoding as space-separated `words`."""
        order = self.order
        distinct_df = store(tokens_df.select("token").dropna().distinct())
        weight = F.length("token") + (_DIGIT_CHARACTERS - 1) * F.regexp_count(
            "token", F.lit("[0-9]")
        ).cast("long")
        total_weight = distinct_df.agg(F.sum(weight)).first()[0] or 0
        num_chunks = max(
            total_weight // CHUNK_CHARACTERS,
            tokens_df.sparkSession.sparkContext.defaultParallelism,
        )
        # Tokens with a common suffix share searches and n-grams. Heavy tokens are hash-partitioned to avoid skew.
        chunk_id = F.when(
            weight > _HEAVY_TOKEN_CHARACTERS, F.pmod(F.hash("token"), num_chunks)
        ).otherwise(F.spark_partition_id())
        chunked_df = store(
            distinct_df.repartitionByRange(num_chunks, F.reverse("token")).withColumn(
                "chunk", chunk_id
            )
        )

        def apply_per_chunk(
            df: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
        ) -> DataFrame:
            grouped = df.repartitionById(num_chunks, "chunk").groupBy("chunk")
            return grouped.applyInArrow(lambda chunk: func(order, chunk), schema)

        ngram_counts_df = look_up(
            apply_per_chunk(chunked_df, _list_ngrams, "chunk INT, gram STRING"),
            self.counts,
            ["gram"],
            "inner",
        )
        combined_df = chunked_df.unionByName(ngram_counts_df, allowMissingColumns=True)
        return store(
            apply_per_chunk(combined_df, _decode_chunk, "token STRING, words STRING")
        )


def select_valid_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text` with invalid UTF-8 sequences replaced."""
    return docs_df.select(
        doc_id_as_long().alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )


def restore_texts(
    docs_df: DataFrame, model: CharacterModel, watched: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `doc_id` and most likely original `text`, lowercased and without punctuation.

    A space is ambiguous if it separates single characters or may split one of the `watched` word prefixes.
    Null text becomes an empty string, and long text is not truncated. Duplicate rows and null IDs are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    trie = SplitWordTrie(watched)

    def split_at_ambiguous_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, VOCABULARY_SLICE_BYTES):
            tokens = Tokens.of(batch["text"], trie)
            columns = {
                "doc_id": batch["doc_id"],
                "plain": tokens.between_doubts(),
                "token": tokens.doubts(),
            }
            yield pa.record_batch(columns)

    with scratch_tables(docs_df.sparkSession) as store:
        split_df = select_valid_texts(docs_df).mapInArrow(
            split_at_ambiguous_tokens,
            "doc_id BIGINT, plain ARRAY<STRING>, token ARRAY<STRING>",
        )
        split_df = store(split_df.withColumn("row", F.monotonically_increasing_id()))
        segments_df = split_df.select(
            "row",
            "doc_id",
            F.posexplode(F.arrays_zip("plain", "token")).alias("place", "piece"),
        )
        segments_df = segments_df.select("row", "doc_id", "place", "piece.*")
        decoded_df = look_up(segments_df, model.decode(segments_df, store), ["token"])
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("place", F.array("plain", "words").alias("parts")))
        )["parts"]
        restored_text = F.array_join(
            F.array_remove(F.flatten(sorted_parts), ""), " "
        ).alias("text")
        return materialize_as_table(
            decoded_df.groupBy("row", "doc_id").agg(restored_text).drop("row")
        )


def _count_longest_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the longest n-gram at each position of each unobfuscated word. There are far fewer of these than words."""
    for batch in iter_text_slices(batches, 2 * VOCABULARY_SLICE_BYTES):
        tokens, counts = Words.of(batch["text"]).words.value_counts().flatten()
        words, counts = _sum_counts_by_text(bare(tokens), counts.to_numpy())
        is_plain = pc.utf8_is_alpha(words).to_numpy(
            zero_copy_only=False
        ) & ~has_character_run(words, 3)
        if is_plain.any():
            yield pa.record_batch(
                _extract_longest_ngrams(words.filter(is_plain), counts[is_plain], order)
            )


def _extract_longest_ngrams(words: pa.Array, counts: np.ndarray, order: int) -> dict:
    # Padding stops an n-gram from crossing into the next word. N-grams that start in the padding get zero weight.
    padded = pc.binary_join_element_wise(START, words, END * order, "")
    values = get_bytes_and_offsets(padded)[0]
    lengths = pc.utf8_length(padded).to_numpy()
    weights = np.repeat(counts, lengths)
    weights[np.cumsum(lengths)[:, None] - np.arange(1, order)] = 0
    char_offsets = np.append(np.flatnonzero(values >> 6 != 0b10), len(values))

    # N-grams that start `order` characters apart are contiguous, so they form a zero-copy string array.
    ngrams, ngram_weights = [], []
    for start in range(order):
        offsets = char_offsets[start::order].astype(np.int32)
        ngrams.append(
            pa.StringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(values)
            )
        )
        ngram_weights.append(weights[start::order][: len(offsets) - 1])
    distinct_ngrams, totals = _sum_counts_by_text(
        pa.concat_arrays(ngrams), np.concatenate(ngram_weights)
    )
    return {
        "longest": pc.replace_substring_regex(distinct_ngrams, f"{END}+", END),
        "count": totals,
    }


def _sum_counts_by_text(
    texts: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Sum `counts` by text and return the distinct texts with a positive total, along with those totals."""
    encoded = texts.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)
    return encoded.dictionary.filter(totals > 0), totals[totals > 0]


def _list_ngrams(order: int, chunk: pa.Table) -> pa.Table:
    """Return the n-grams in a chunk's lattices, including their backoff suffixes and the contexts of those."""
    tokens = sorted(chunk["token"].to_pylist(), key=lambda token: token[::-1])
    ngram_batches = (
        collect_required_ngrams(tokens[start : start + _TOKENS_PER_BATCH], order)
        for start in range(0, len(tokens), _TOKENS_PER_BATCH)
    )
    levels = [
        pc.unique(
            pa.chunked_array(
                [pa.array(list(batch), pa.string()) for batch in ngram_batches]
            )
        )
    ]
    for _ in range(order):
        lower_order_ngrams = [
            pc.utf8_slice_codeunits(levels[-1], *bounds)
            for bounds in ((1, order), (0, -1))
        ]
        levels.append(pc.unique(pa.chunked_array(lower_order_ngrams)))
    ngrams = pc.unique(pa.chunked_array(levels))
    return pa.table(
        {"chunk": pa.repeat(chunk["chunk"][0], len(ngrams)), "gram": ngrams}
    )


def _decode_chunk(order: int, chunk: pa.Table) -> pa.Table:
    tokens, ngrams, counts = (
        chunk[name].drop_null().to_numpy().tolist()
        for name in ("token", "gram", "count")
    )
    return pa.table(
        {
            "token": tokens,
            "words": list(
                map(Decoder(order, dict(zip(ngrams, counts))).decode, tokens)
            ),
        }
    )
