"""Longest common extensions of positions in a sequence, by recompression.

Block compression turns each stretch of one repeated letter into a letter of
its own; pair compression splits the alphabet in two and merges every letter of
the first half with a following one of the second half. Alternating both shrinks
a sequence to one letter in about log(n) levels, a grammar with run lengths.
Equal stretches are compressed alike except near their ends. So two positions
are compared by climbing levels, one step at most being taken in each, until
their letters differ, and then by descending to the exact place.
"""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _side(letters: np.ndarray, level: int) -> np.ndarray:
    """The half of the alphabet that each letter falls in at this level."""
    return ((letters.astype(np.uint64) + np.uint64(level)) * _FACTOR * np.uint64(2 * level + 1) >> np.uint64(40)).astype(np.int64) & 1


class Grammar:
    """The levels of a sequence of small numbers; its last one must occur once."""

    def __init__(self, letters: np.ndarray):
        self.letters = [letters.astype(np.int64)]
        self.starts: list[np.ndarray] = []  # first letter below, by letter of the next level
        self.holders: list[np.ndarray] = []  # letter above, by letter of the level
        fresh = int(letters.max()) + 1
        while len(self.letters[-1]) > 1:
            below, level = self.letters[-1], len(self.starts)
            opens = np.ones(len(below), bool)
            if level % 2 == 0:
                opens[1:] = below[1:] != below[:-1]
            else:
                side = _side(below, level)
                opens[1:] = (side[1:] == 0) | (side[:-1] == 1)
            start = np.flatnonzero(opens)
            size = np.diff(start, append=len(below))
            above = below[start]
            many = np.flatnonzero(size > 1)
            if len(many):
                more = size[many] if level % 2 == 0 else below[start[many] + 1]
                names, number = np.unique(above[many] * (max(fresh, len(below)) + 1) + more, return_inverse=True)
                above[many] = fresh + number
                fresh += len(names)
            self.letters.append(above)
            self.starts.append(start)
            self.holders.append(np.cumsum(opens) - 1)

    def _left_in_block(self, level: int, at: np.ndarray) -> np.ndarray:
        """Letters from ``at`` to the end of its letter of the next level."""
        start, above = self.starts[level], self.holders[level][at] + 1
        return np.where(above < len(start), start[np.minimum(above, len(start) - 1)], len(self.letters[level])) - at

    def extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different positions, the length of the longest stretch that starts at both."""
        p, q = a.astype(np.int64), b.astype(np.int64)
        parted = np.full(len(p), -1)  # level at which the letters differ
        climbing = np.arange(len(p))
        for level, start in enumerate(self.starts):
            letters = self.letters[level]
            x, y = p[climbing], q[climbing]
            same = letters[x] == letters[y]
            parted[climbing[~same]] = level
            climbing, x, y = climbing[same], x[same], y[same]
            if not len(climbing):
                break
            inside = (start[self.holders[level][x]] < x) | (start[self.holders[level][y]] < y)
            left_x, left_y = self._left_in_block(level, x), self._left_in_block(level, y)
            taken = np.where(inside, np.minimum(left_x, left_y) if level % 2 == 0 else 1, 0)
            p[climbing], q[climbing] = x + taken, y + taken
            stays = inside & (left_x != left_y) if level % 2 == 0 else np.zeros(len(x), bool)
            parted[climbing[stays]] = level
            climbing = climbing[~stays]
            p[climbing], q[climbing] = self.holders[level][p[climbing]], self.holders[level][q[climbing]]
        for level in range(len(self.starts) - 1, -1, -1):
            down = np.flatnonzero(parted > level)
            if not len(down):
                continue
            letters, start = self.letters[level], self.starts[level]
            x, y = start[p[down]], start[q[down]]
            same = letters[x] == letters[y]
            taken = np.where(same, np.minimum(self._left_in_block(level, x), self._left_in_block(level, y)) if level % 2 == 0 else 1, 0)
            p[down], q[down] = x + taken, y + taken
        return p - a
