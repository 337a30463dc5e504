"""Noisy-channel decoding of a single token, such as `1d10t`, `id iot` or `idiooot`.

Each input character has a few candidate readings, each with a cost: a digit or symbol may stand for a
letter, a separator may be a word boundary or noise, and a repeated character may be redundant. These form
a lattice. Viterbi search finds the path that minimizes the sum of these costs and those of a character-level
language model. Costs are negative log probabilities (natural log).
A token without letters can also be read as a number or decoration, which decodes to an empty string.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

# The letters that each digit or symbol can stand for. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "eéèê",
    "4": "aä",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "aä",
    "|": "il",
    "€": "e",
}

_HOMOGLYPH_COST = 1.0
_DIGIT_AS_BREAK_COST = 5.0
_SYMBOL_AS_BREAK_COST = 2.0
_DIGIT_IN_NUMBER_COST = 3.0
_SIGN_AS_DECORATION_COST = 6.0
_SKIPPED_SEPARATOR_COST = 1.0
_SKIPPED_SPACE_COST = 4.0
_DOUBLING_COST = 6.0
_ELONGATION_COST = 0.3
_BACK_OFF_COST = 2.0

START, END = "<", " "
"""The language model's start-of-word and end-of-word markers."""

# Unlike the other symbols, these are not punctuation, so they are rarely just decoration.
_SIGNS = "$@€"
_FIRST_AMBIGUITY_PATTERN = re.compile(r"[\W\d_]|(.)\1|\Z")


def collect_required_ngrams(tokens: Iterable[str], order: int) -> set[str]:
    """Return every n-gram whose cost may be looked up while decoding `tokens`."""
    ngrams = set()
    for initial_context, suffix in {
        _split_unambiguous_prefix(token, order)[1:] for token in tokens
    }:
        contexts = {initial_context}
        for readings in (
            *build_lattice(suffix, is_letterless(initial_context + suffix)),
            [(END, 0.0)],
        ):
            next_contexts = set()
            for letter, _ in readings:
                if not letter:
                    next_contexts |= contexts
                    continue
                for context in contexts:
                    ngrams.add(ngram := context + letter)
                    next_contexts.add(START if letter == END else ngram[1 - order :])
            contexts = next_contexts
    return ngrams


def _split_unambiguous_prefix(token: str, order: int) -> tuple[str, str, str]:
    """Return a token's unambiguous prefix, the language model context after it, and the remaining suffix."""
    prefix = token[: _FIRST_AMBIGUITY_PATTERN.search(token).start()]
    return prefix, (START + prefix)[1 - order :], token[len(prefix) :]


class Decoder:
    """Decodes tokens, given `counts` for the n-grams from `collect_required_ngrams` and all their substrings."""

    def __init__(self, order: int, counts: Mapping[str, int]):
        self._order, self._counts = order, counts
        self.cost, self._search = cache(self._cost), cache(self._viterbi)

    def _cost(self, ngram: str) -> float:
        """Return the cost of the last character of `ngram` given the preceding ones, backing off to shorter contexts."""
        for backoff_steps in range(len(ngram)):
            if count := self._counts.get(ngram[backoff_steps:]):
                return backoff_steps * _BACK_OFF_COST + math.log(
                    self._counts[ngram[backoff_steps:-1]] / count
                )
        return len(ngram) * _BACK_OFF_COST + math.log1p(self._counts.get("", 0))

    def decode(self, token: str) -> str:
        """Return the most likely decoding of a token as space-separated words."""
        prefix, initial_context, suffix = _split_unambiguous_prefix(token, self._order)
        return (prefix + self._search(initial_context, suffix)).strip()

    def _viterbi(self, initial_context: str, token: str) -> str:
        letterless = is_letterless(initial_context + token)
        lattice = list(build_lattice(token, letterless))
        non_word_cost = (
            sum(map(_get_non_word_cost, token, lattice)) if letterless else math.inf
        )
        # Maps each language model context to its minimum cost and best path, stored as a linked list in reverse order.
        paths = {initial_context: (0.0, None)}
        for readings in (*lattice, [(END, 0.0)]):
            next_paths = {}
            for context, (cost, path) in paths.items():
                for letter, total_cost in readings:
                    total_cost += cost
                    if not letter or (letter == END and context == START):
                        next_context, next_path = context, path
                    else:
                        total_cost += self.cost(context + letter)
                        next_context = (
                            START
                            if letter == END
                            else (context + letter)[1 - self._order :]
                        )
                        next_path = (letter, path)
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (total_cost, next_path)
            paths = next_paths
            # Costs never decrease, so exit early once no path is cheaper than the non-word reading.
            if letterless and all(cost >= non_word_cost for cost, _ in paths.values()):
                return ""

        letters, path = [], paths[START][1]
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))


def is_letterless(token: str) -> bool:
    """Return whether a token has no letters, and so may be a number or decoration."""
    return not any(map(str.isalpha, token))


def _get_non_word_cost(character: str, readings: list[tuple[str, float]]) -> float:
    """Return the minimum cost of reading a character as part of a number or decoration."""
    costs = [cost for letter, cost in readings if not letter.isalpha()]
    return min([*costs, _DIGIT_IN_NUMBER_COST] if character.isdigit() else costs)


def build_lattice(token: str, letterless: bool) -> Iterator[list[tuple[str, float]]]:
    """Yield the `(reading, cost)` candidates for each character. A reading is a letter, `END` or an empty string.

    In a `letterless` token, either all digits are part of a number or none are, so the lattice treats them as letters.
    """
    for index, character in enumerate(token):
        if character.isalpha():
            readings = [(character, 0.0)]
        elif character in HOMOGLYPHS:
            readings = [(letter, _HOMOGLYPH_COST) for letter in HOMOGLYPHS[character]]
            if not character.isdigit():
                is_decorative = (
                    letterless or character * 3 in token[max(index - 2, 0) : index + 3]
                )
                cost = (
                    _SIGN_AS_DECORATION_COST
                    if is_decorative and character in _SIGNS
                    else _SYMBOL_AS_BREAK_COST
                )
                readings += [(END, cost), ("", cost)]
            elif not letterless:
                readings += [(END, _DIGIT_AS_BREAK_COST), ("", _DOUBLING_COST)]
        else:
            readings = [
                (END, 0.0),
                (
                    "",
                    (
                        _SKIPPED_SPACE_COST
                        if character == " "
                        else _SKIPPED_SEPARATOR_COST
                    ),
                ),
            ]
        if index and character == token[index - 1]:
            is_elongated = character * 3 in token[max(index - 2, 0) : index + 2]
            readings.append(("", _ELONGATION_COST if is_elongated else _DOUBLING_COST))
        yield readings
