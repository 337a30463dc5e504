"""Tokenize texts for the `lattice` decoder and flag ambiguous tokens, which have more than one interpretation."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    Words,
    lengths_to_offsets,
    get_bytes_and_offsets,
    group_into_lists,
    lengths_to_parent_indices,
)
from rollbook.llm.lattice import HOMOGLYPHS

_PUNCTUATION = ".,:;?\"'"
_SPACED_LETTERS_PATTERN = re.compile(r" \S(?: +\S){2,}(?!\w)")

# Prefilter in Arrow's regex syntax (RE2) that selects the few texts that need the Python regex.
_SPACED_LETTERS_PREFILTER = r"(^|\s)\S\s+\S\s+\S([^0-9A-Za-z]|$)"

_DEAD, _ROOT = 0, 1


def bare(tokens: pa.Array) -> pa.Array:
    """Lowercase tokens and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(tokens), _PUNCTUATION)


class SplitWordTrie:
    """A trie for finding spaces that may split a watched word prefix, even if the prefix is obfuscated."""

    def __init__(self, watched: Sequence[str]):
        # Put each letter in an equivalence class with its homoglyphs, except for the `*` wildcard, which matches any vowel.
        self._classes = np.arange(256, dtype=np.uint8)
        for glyph, letters in HOMOGLYPHS.items():
            if glyph != "*":
                equivalent_classes = self._classes[
                    list((glyph + letters).encode("ascii", "ignore"))
                ]
                self._classes[np.isin(self._classes, equivalent_classes)] = (
                    equivalent_classes.max()
                )

        values, offsets = self._folded(
            pa.array([prefix.strip() for prefix in watched], pa.string())
        )
        self._depth = np.diff(offsets).max(initial=0)
        transitions = [{}, {}]
        accept_states = []
        for prefix in np.split(values, offsets[1:-1]):
            state = _ROOT
            for value in prefix.tolist():
                if transitions[state].get(value, state) == state:
                    transitions[state][value] = len(transitions)
                    transitions.append({value: len(transitions)})
                state = transitions[state][value]
            accept_states.append(state)
        self._steps = np.zeros((len(transitions), 256), np.int32)
        self._is_end = np.isin(np.arange(len(transitions)), accept_states)
        for state, edges in enumerate(transitions):
            self._steps[state, list(edges)] = list(edges.values())

    def suspect_gaps(
        self, vocabulary: pa.Array, token_ids: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token occurrences whose preceding space may fall inside a watched prefix."""
        values, byte_offsets = self._folded(vocabulary)

        def advance_states(states: np.ndarray, input_ids: np.ndarray) -> np.ndarray:
            """Advance each state in place through its token, and return whether it visited an accepting state."""
            cursors = byte_offsets[input_ids]
            ends = byte_offsets[input_ids + 1]
            active = np.arange(len(input_ids))
            matched = np.zeros(len(input_ids), bool)
            while len(active):
                states[active] = next_states = self._steps[
                    states[active], values[cursors]
                ]
                matched[active[self._is_end[next_states]]] = True
                remaining = np.flatnonzero(
                    (next_states != _DEAD) & (cursors + 1 < ends)
                )
                active = active[remaining]
                cursors = cursors[remaining] + 1
                ends = ends[remaining]
            return matched

        advance_states(
            vocabulary_states := np.full(len(vocabulary), _ROOT, np.int32),
            np.arange(len(vocabulary)),
        )
        is_suspect = np.zeros(len(token_ids), bool)
        is_text_start = np.bincount(text_offsets) > 0
        positions = np.flatnonzero(vocabulary_states[token_ids] != _DEAD)
        states = vocabulary_states[token_ids[positions]]
        for num_gaps in range(1, self._depth):
            candidates = np.flatnonzero(
                (states != _DEAD) & ~is_text_start[positions + 1]
            )
            positions, states = positions[candidates] + 1, states[candidates]
            is_suspect[
                positions[advance_states(states, token_ids[positions]), None]
                - np.arange(num_gaps)
            ] = True
        return is_suspect

    def _folded(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the equivalence classes of the token bytes, with runs capped at two, and the token offsets."""
        values, offsets = get_bytes_and_offsets(tokens)
        values, keep_mask = self._classes[values], np.ones(len(values) + 2, bool)
        keep_mask[2:-2] = (values[2:] != values[1:-1]) | (values[2:] != values[:-2])
        keep_mask[offsets] = keep_mask[offsets + 1] = True
        return values[keep_mask[:-2]], lengths_to_offsets(keep_mask)[offsets]


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch of texts, normalized with `bare`.

    Spaced-out characters, and fragments separated by a suspect space, are merged into a single token.
    """

    distinct: pa.Array
    is_doubtful: np.ndarray
    uses: np.ndarray
    """Index into `distinct` for each token occurrence."""
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, trie: SplitWordTrie) -> "Tokens":
        """Tokenize `texts`, which must not contain nulls."""
        has_spaced_letters = pc.match_substring_regex(texts, _SPACED_LETTERS_PREFILTER)
        merged_texts = pa.array(
            map(_merge_spaced_letters, texts.filter(has_spaced_letters).to_pylist()),
            texts.type,
        )
        words = Words.of(pc.replace_with_mask(texts, has_spaced_letters, merged_texts))
        raw_encoded = words.words.dictionary_encode()
        normalized = bare(raw_encoded.dictionary)
        encoded = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        vocabulary = encoded.dictionary
        token_ids = encoded.indices.fill_null(-1).to_numpy()[
            raw_encoded.indices.to_numpy()
        ]
        token_ids, offsets = _drop_token_occurrences(
            token_ids, words.bounds, token_ids < 0
        )

        if (is_suspect := trie.suspect_gaps(vocabulary, token_ids, offsets)).any():
            fragment_positions = np.flatnonzero(is_suspect | np.roll(is_suspect, -1))
            group_starts = np.flatnonzero(~is_suspect[fragment_positions])
            merged_tokens = Words(
                vocabulary.take(token_ids[fragment_positions]),
                np.append(group_starts, len(fragment_positions)),
            ).joined()
            token_ids[fragment_positions[group_starts]] = len(vocabulary) + np.arange(
                len(merged_tokens)
            )
            vocabulary, (token_ids, offsets) = pa.concat_arrays(
                [vocabulary, merged_tokens]
            ), _drop_token_occurrences(token_ids, offsets, is_suspect)
        is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        return cls(
            vocabulary, ~is_alpha | has_character_run(vocabulary, 2), token_ids, offsets
        )

    def doubts(self) -> pa.ListArray:
        """Return the ambiguous tokens of each text."""
        positions = np.flatnonzero(self.is_doubtful[self.uses])
        offsets = np.searchsorted(positions, self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.distinct.take(self.uses[positions])
        )

    def between_doubts(self) -> pa.ListArray:
        """Return the plain segments of each text: one before each ambiguous token and one after the last."""
        is_ambiguous = self.is_doubtful[self.uses]
        positions = np.flatnonzero(is_ambiguous)
        segment_offsets = np.sort(np.concatenate([self.bounds, positions]))
        segments = (
            Words(self.distinct.take(self.uses), segment_offsets)
            .filter(~is_ambiguous)
            .joined()
        )
        segment_counts = np.diff(np.searchsorted(positions, self.bounds)) + 1
        return group_into_lists(
            segments, lengths_to_parent_indices(segment_counts), len(segment_counts)
        )


def _drop_token_occurrences(
    token_ids: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return token_ids[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _merge_spaced_letters(text: str) -> str:
    """Join spaced-out letters into one token with underscores. The lattice treats each as an optional word boundary."""
    return _SPACED_LETTERS_PATTERN.sub(
        lambda match: " " + "_".join(match[0].split()), " " + text.replace("\n", " ")
    )


def has_character_run(tokens: pa.Array, run_length: int) -> np.ndarray:
    """Return a mask of the tokens that contain `run_length` consecutive identical non-space characters."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), " ")[
        0
    ].as_py()
    code_points = np.frombuffer(
        (joined + " " * run_length).encode("utf-32-le"), np.uint32
    )
    windows = np.lib.stride_tricks.sliding_window_view(code_points, run_length).T
    run_starts = np.flatnonzero(
        (windows[0] != ord(" "))
        & np.all([shifted == windows[0] for shifted in windows[1:]], axis=0)
    )
    token_ends = np.cumsum(pc.utf8_length(tokens).to_numpy() + 1)
    return (
        np.bincount(
            np.searchsorted(token_ends, run_starts, side="right"), minlength=len(tokens)
        )
        > 0
    )
