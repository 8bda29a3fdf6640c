"""Word ids and word shingles as integer arrays.

A word is a run of letters, digits and underscores in lower case. Its id is a
64-bit hash, so arrays made in different tasks can be compared.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
REMEMBERED = 150_000
SHINGLE = 5
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
#: What is added to a word's id at each place of a shingle, so that order counts.
PLACES = FACTORS * np.arange(1, 6, dtype=np.uint64)


class WordIds(dict):
    """Word to id; remembers the words seen so far, up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Ids of a text's words in order; empty for null."""
        words = WORD.findall(text.lower()) if text else []
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(ids: np.ndarray) -> np.ndarray:
    """Hash of every run of five words; of the whole text when it is shorter.

    A text without words has none.
    """
    size = min(SHINGLE, len(ids))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(ids) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += mixed(ids[k:k + n] + PLACES[k])
    return mixed(total)
