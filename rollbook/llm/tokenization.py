"""Encode texts as token ids using a `tokenizers` definition, with a per-word cache to avoid re-encoding."""

import json
import re
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_500_000

# The byte-level pre-tokenizer regex never splits a run of Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_VOCAB_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without padding or truncation.

    A byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at guaranteed
    boundaries and the ids of each part are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = _supports_word_splitting(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as the raw bytes of a `TOKEN_ID_DTYPE` array."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]

        data = b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_split = _mark_safe_splits(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(splits, text_offsets).astype(np.int32), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _ids_of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each distinct word. The cache keeps the first words seen, mostly common ones."""
        is_requested = pc.is_in(self._words, words)
        hits = self._words.filter(is_requested)
        hit_ids = self._ids.filter(is_requested)
        misses = words.filter(pc.invert(pc.is_in(words, hits)))
        miss_ids = pa.array(
            list(map(self._encode_word, misses.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays(
                [self._words, misses]
            ), pa.concat_arrays([self._ids, miss_ids])
        return pa.concat_arrays([hit_ids, miss_ids]).take(
            pc.index_in(words, pa.concat_arrays([hits, misses]))
        )

    def _encode_word(self, word: str) -> bytes:
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_VOCAB_CODEPOINT)
            )
            ids = [
                token.id for token in self._tokenizer.model.tokenize(byte_level_word)
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _mark_safe_splits(text: bytes) -> np.ndarray:
    """Mark the offsets, from 0 to `len(text)`, where the byte-level pre-tokenizer splits regardless of wider context.

    It always splits where whitespace follows a visible character, after a single newline between two visible
    characters, and between an ASCII letter and a following comma or period.
    """
    data = np.frombuffer(text, np.uint8)
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_visible = (data > 0x20) & (data < 0x7F) | is_lead_byte
    is_visible[1:] |= is_lead_byte[:-1]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_newline = data == ord("\n")

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & ((data == ord(" ")) | is_newline)[1:]
    is_split[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    is_split[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_split


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting a text at `_mark_safe_splits` offsets leaves its token ids unchanged."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain_bpe = (
        not (definition.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and model.get("type") == "BPE"
    )
    uses_defaults = not any(
        map(
            model.get,
            ["dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix"],
        )
    )
    return (
        is_byte_level
        and is_plain_bpe
        and uses_defaults
        and all(map(_is_split_safe_token, definition.get("added_tokens", [])))
    )


def _is_split_safe_token(added_token: dict) -> bool:
    """Return True if an added token cannot span a split, occur inside a plain word, or depend on adjacent text."""
    content = added_token["content"]
    uses_context = any(map(added_token.get, ["lstrip", "rstrip", "single_word"]))
    return not (
        uses_context
        or _PLAIN_WORD_PATTERN.fullmatch(content)
        or _mark_safe_splits(f"a{content}a".encode()).any()
    )
