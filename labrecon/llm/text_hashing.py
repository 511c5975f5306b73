"""Hashes of words and byte strings, computed for many texts at a time in numpy."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte.
BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * _ODD)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word in order, a word being a run of anything but ASCII blanks."""
    raw = np.frombuffer(text, np.uint8)
    solid = np.concatenate([[False], ~_BLANK[raw], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # Each byte counts by its place in the word; sums between word edges are differences of running sums.
    firsts = np.concatenate([[0], starts])
    place = np.arange(len(raw)) - np.repeat(firsts, np.diff(np.append(firsts, len(raw))))
    powers = np.cumprod(np.full(place.max() + 1, _ODD))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[raw] * powers[place], dtype=np.uint64)])
    return scramble(sums[ends] - sums[starts])


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct hashes of all runs of so many words; of the whole sequence, if it is shorter."""
    found = word_hashes(text)
    if not len(found):
        return found
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * _ODD + found[i:len(found) - width + 1 + i]
    return np.unique(scramble(total))
