"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of characters other than the six ASCII white-space characters;
only A-Z are lower-cased. Two texts share a shingle when they share the same
run of words, up to collisions of a 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_CACHE_WORDS = 50_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of one text; none for null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHasher(dict):
    """Word to 64-bit hash, remembered for the words met most recently."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def hashes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A shorter text has one shingle, its whole word sequence; a text without
    words has none.
    """
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    width = min(width, n)
    rolled = np.zeros(n - width + 1, np.uint64)
    for i in range(width):
        rolled = rolled * _MULTIPLIER + word_hashes[i:n - width + 1 + i]
    return np.unique(mix(rolled))
