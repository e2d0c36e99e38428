"""Run-length grammars of integer sequences by recompression, and what they answer.

A sequence is rewritten in levels until one symbol is left. Odd levels turn each block of equal
symbols into one symbol; even ones split the alphabet in two and join each pair that goes from
one half to the other. Whether two neighbours are joined depends on these two alone. So equal
stretches are rewritten alike, except at their ends, and how far two positions agree is found by
climbing while they do and descending where they stop: a few steps per level, for many
positions at once.
"""

from __future__ import annotations

import numpy as np

MIX = 0x9E3779B97F4A7C15


class _Level:
    """One rewriting: the symbols before it, which new symbol each belongs to, and where each new one begins."""

    def __init__(self, symbols: np.ndarray, opens: np.ndarray):
        self.symbols = np.append(symbols, -1)
        self.up = np.append(np.cumsum(opens) - 1, np.count_nonzero(opens))
        self.down = np.append(np.flatnonzero(opens), len(symbols))

    def rest(self, at: np.ndarray) -> np.ndarray:
        """How many symbols are left, from a position to the end of its new symbol."""
        return self.down[np.minimum(self.up[at] + 1, len(self.down) - 1)] - at


def _renamed(symbols: np.ndarray, opens: np.ndarray, second: np.ndarray, fresh: int) -> tuple[np.ndarray, int]:
    """The new symbols. Those with a ``second`` part (a partner or a count) get new names, equal ones the same."""
    heads = symbols[opens]
    joined = np.flatnonzero(second >= 0)
    names, place = np.unique(heads[joined] * (second.max(initial=0) + 1) + second[joined], return_inverse=True)
    heads[joined] = fresh + place
    return heads, fresh + len(names)


class Grammar:
    """The levels of one sequence of non-negative integers."""

    def __init__(self, sequence: np.ndarray):
        symbols, fresh = sequence.astype(np.int64), int(sequence.max(initial=0)) + 1
        self.levels: list[_Level] = []
        while len(symbols) > 1:
            if len(self.levels) % 2 == 0:
                opens = np.append(True, symbols[1:] != symbols[:-1])
                counts = np.diff(np.append(np.flatnonzero(opens), len(symbols)))
                second = np.where(counts > 1, counts, -1)
            else:
                half = symbols.astype(np.uint64) * np.uint64(MIX * (2 * len(self.levels) + 1) % (1 << 64)) >> np.uint64(63)
                rising, falling = half[:-1] < half[1:], half[:-1] > half[1:]
                joins = rising if np.count_nonzero(rising) >= np.count_nonzero(falling) else falling
                opens = np.append(True, ~joins)
                follows = np.append(np.where(joins, symbols[1:], -1), -1)
                second = follows[opens]
            self.levels.append(_Level(symbols, opens))
            symbols, fresh = _renamed(symbols, opens, second, fresh)

    def agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols are equal from each position of ``left`` and the different one of ``right`` on."""
        i, j = left.astype(np.int64), right.astype(np.int64)
        stopped = np.full(len(i), len(self.levels))
        climbing = np.arange(len(i))
        for depth, level in enumerate(self.levels):
            a, b = i[climbing], j[climbing]
            inside = (level.down[level.up[a]] != a) | (level.down[level.up[b]] != b)
            equal = level.symbols[a] == level.symbols[b]
            rest_a, rest_b = level.rest(a), level.rest(b)
            step = np.where(inside & equal, np.minimum(rest_a, rest_b), 0)
            a, b = a + step, b + step
            stops = inside & (~equal | (rest_a != rest_b))
            i[climbing], j[climbing] = np.where(stops, a, level.up[a]), np.where(stops, b, level.up[b])
            stopped[climbing[stops]] = depth
            climbing = climbing[~stops]
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            falling = np.flatnonzero(stopped > depth)
            a, b = level.down[i[falling]], level.down[j[falling]]
            rest_a, rest_b = level.rest(a), level.rest(b)
            # Different new symbols that begin alike are blocks of different counts, or pairs that differ in the second part.
            step = np.where(level.symbols[a] == level.symbols[b], np.where(rest_a == rest_b, 1, np.minimum(rest_a, rest_b)), 0)
            i[falling], j[falling] = a + step, b + step
        return i - left
