"""Tests for tokenization against the reference tokenizer, and round-trip tests for sequence packing."""

import os
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.packing import (
    SequencePacker,
    get_default_tokenizer_path,
    assemble_sequences,
    pack_documents,
)
from rollbook.llm.tokenization import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpora import documents, generate_corpus_rows
from tests.support.frames import collect_tuples

FRAGMENTS = [
    *" \n\t\r.,'<|aZé7🍁  \x85\x00×",
    "  ",
    "'s",
    "'ll",
    " word",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def ids_in(packed):
    return np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=20
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_in, encoder.encode(pa.array(texts, pa.string())))) == expected


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 6))
def test_packer_selects_best_fit_and_closes_fullest_sequence(piece_lengths, max_open):
    packer, open_sequences, num_opened = SequencePacker(20, max_open), [], 0
    for step, num_tokens in enumerate(piece_lengths):
        best_fit = min(
            (entry for entry in open_sequences if entry[0] >= num_tokens), default=None
        )
        remaining, _, sequence_id = best_fit or (20, step, num_opened)
        assert packer.place(num_tokens) == (sequence_id, 20 - remaining)

        num_opened += not best_fit
        open_sequences = sorted(entry for entry in open_sequences if entry != best_fit)
        if remaining > num_tokens:
            open_sequences = [
                *open_sequences[len(open_sequences) == max_open :],
                (remaining - num_tokens, step, sequence_id),
            ]


def test_packing_round_trips_all_documents(spark):
    rows = [
        *generate_corpus_rows(),
        (3000, "a very long text " * 30_000),
        (3001, " x" * 127),
        (3002, " x" * 128),
    ]
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -128)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1

    packed = pack_documents(documents(spark, rows), length=128)
    pieces = sorted(
        packed.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequences = {
        row.sequence_id: ids_in(row.ids) for row in assemble_sequences(packed).collect()
    }
    assert expected == Counter(
        (
            *piece[:3],
            tuple(sequences[piece.sequence_id][piece.offset :][: piece.length]),
        )
        for piece in pieces
    )
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 128
    assert sum(piece.length for piece in pieces) > 0.98 * 128 * len(sequences)


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_sequence_ids_are_unique_when_one_task_packs_multiple_partitions(spark):
    pieces_df = pack_documents(
        documents(spark, [(doc_id, "word " * 40) for doc_id in range(60)]), length=64
    )
    for df in (pieces_df, pieces_df.coalesce(1)):
        assert (
            len(
                {
                    sequence_id
                    for (sequence_id,) in collect_tuples(df.select("sequence_id"))
                }
            )
            == 60
        )
