"""Longest common extension (LCE) queries on a run-length grammar, based on Jeż's recompression and I (2017).

Two steps alternate until each text is a single symbol. *Block compression* replaces every maximal run of one
symbol with a nonterminal. *Pair compression* partitions the alphabet into left and right symbols and replaces
every left-right pair with a nonterminal. Both steps are local, so equal substrings are parsed identically,
except for one rule at each end per level. A query therefore walks up the levels and back down, one step per level.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from rollbook.llm.arrays import mark_run_starts

SENTINEL = 0
"""Delimiter symbol placed before, between and after the texts. It is never part of a rule."""


@dataclass(frozen=True)
class _Level:
    """A symbol sequence and its segmentation into the right-hand sides of the next level's rules."""

    symbols: np.ndarray
    parents: np.ndarray
    cuts: np.ndarray
    has_blocks: bool

    def rest(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Count the symbols from each position to the end of its rule in the given direction."""
        parents = self.parents[positions]
        return (
            self.cuts[parents + 1] - positions
            if direction > 0
            else positions - self.cuts[parents] + 1
        )

    def entry(self, parents: np.ndarray, direction: int) -> np.ndarray:
        """Return the first position of each rule when scanning in the given direction."""
        return self.cuts[parents] if direction > 0 else self.cuts[parents + 1] - 1

    def agree(self, pairs: np.ndarray) -> np.ndarray:
        return self.symbols[pairs[0]] == self.symbols[pairs[1]]

    def stride(self, pairs: np.ndarray, direction: int) -> np.ndarray:
        """Return the signed distance each position pair can advance: one matching symbol, or the shorter remaining block."""
        return (
            direction
            * self.agree(pairs)
            * (self.rest(pairs, direction).min(axis=0) if self.has_blocks else 1)
        )


class Grammar:
    """Grammar for concatenated texts, encoded as positive 32-bit integers with a `SENTINEL` around each text."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[_Level] = []
        self._unused = int(symbols.max()) + 1
        rng = np.random.default_rng(0)
        while ((symbols[:-1] != SENTINEL) & (symbols[1:] != SENTINEL)).any():
            symbols = self._compress(
                symbols,
                mark_run_starts(symbols) | (symbols == SENTINEL),
                has_blocks=True,
            )
            # A random partition merges a quarter of adjacent pairs on average, so the number of levels is logarithmic.
            multiplier, increment = rng.integers(1 << 32, size=2, dtype=np.uint32)
            is_left = (symbols.view(np.uint32) * multiplier + increment).view(
                np.int32
            ) < 0
            is_text = symbols != SENTINEL
            is_pair = (is_left & is_text)[:-1] & (~is_left & is_text)[1:]
            symbols = self._compress(
                symbols, np.append(True, ~is_pair), has_blocks=False
            )

    def _compress(
        self, symbols: np.ndarray, is_rule_start: np.ndarray, has_blocks: bool
    ) -> np.ndarray:
        """Split the symbols at each rule start and replace each distinct block or pair with a new nonterminal."""
        if is_rule_start.all():
            return symbols
        bounds = np.flatnonzero(np.append(is_rule_start, True))
        self.levels.append(
            _Level(
                symbols,
                np.cumsum(is_rule_start, dtype=np.int32) - 1,
                bounds.astype(np.int32),
                has_blocks,
            )
        )
        compressed = symbols[bounds[:-1]]
        sizes = np.diff(bounds)
        rule_indices = np.flatnonzero(sizes > 1)
        secondary_keys = (
            sizes[rule_indices] if has_blocks else symbols[bounds[rule_indices] + 1]
        )
        rule_ids, unique_rules = pd.factorize(
            compressed[rule_indices].astype(np.int64) << 32 | secondary_keys
        )
        compressed[rule_indices] = rule_ids + self._unused
        self._unused += len(unique_rules)
        return compressed

    def extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions in a text, scanning right (1) or left (-1)."""
        pairs, stack = np.stack([first, second]), []
        for level in self.levels:
            if not pairs.size:
                break
            inside_rule = level.rest(pairs, -direction).max(axis=0) > 1
            pairs = pairs + level.stride(pairs, direction) * inside_rule
            active_indices = np.flatnonzero(level.agree(pairs))
            stack.append((level, pairs, active_indices))
            pairs = level.parents[pairs[:, active_indices]]
        for level, child_pairs, active_indices in reversed(stack):
            entry_positions = level.entry(pairs, direction)
            child_pairs[:, active_indices] = entry_positions + level.stride(
                entry_positions, direction
            )
            pairs = child_pairs
        return (pairs[0] - first) * direction
