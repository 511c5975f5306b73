"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words are paths of bytes through an automaton in which equal endings are stored
once. Every edge carries the number of words that lie before it, so the sum along
a path is the word's rank, and the rank leads to the word's output: a list of ids.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable, Mapping

import numpy as np

_HEADER = 5


def compile_lexicon(outputs: Mapping[str, Iterable[int]]) -> bytes:
    """The file for words and their ids. Words are added in order; a state is settled once no word can extend it."""
    states: dict[tuple, int] = {}
    settled: list[tuple] = []  # (final, words below, ((byte, state), ...))
    path: list[list] = [[False, []]]  # states of the last word: final, edges

    def settle(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in states:
                states[key] = len(settled)
                settled.append((final, final + sum(settled[s][1] for _, s in edges), key[1]))
            if path:
                path[-1][1][-1] = (path[-1][1][-1][0], states[key])

    last, ids, starts = b"", [], [0]
    for raw, word in sorted((w.encode(), w) for w in outputs):
        common = next((i for i, (a, b) in enumerate(zip(last, raw, strict=False)) if a != b), min(len(last), len(raw)))
        settle(common + 1)
        for byte in raw[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = raw
        ids += outputs[word]
        starts.append(len(ids))
    settle(0)

    keys, target, before = [], [], []  # of edges: state and byte, in order
    for number, (is_final, _, edges) in enumerate(settled):
        rank = int(is_final)
        for byte, state in edges:
            keys.append(number << 8 | byte)
            target.append(state)
            before.append(rank)
            rank += settled[state][1]
    header = [len(settled) - 1, len(settled), len(target), len(starts), len(ids)]
    parts = [header, [int(f) for f, _, _ in settled], keys, target, before, starts, ids]
    return b"".join(np.asarray(p, dtype="<i4").tobytes() for p in parts)


class Lexicon:
    """Looks many words up at a time in a compiled file, without loading it."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            whole = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        root, states, edges, words, ids = np.frombuffer(whole, "<i4", _HEADER).tolist()
        at, fields = 4 * _HEADER, []
        for n in (states, edges, edges, edges, words, ids):
            fields.append(np.frombuffer(whole, "<i4", n, at))
            at += 4 * n
        self._root = root
        self._final, self._keys, self._target, self._before, self._starts, self._ids = fields

    def find(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word, four bytes each, or None where the lexicon lacks it. All words take a step at a time."""
        raw = [w.encode() for w in words]
        text, length = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw], np.int64)
        start = np.cumsum(length) - length
        state, rank = np.full(len(raw), self._root), np.zeros(len(raw), np.int64)
        going, step = np.arange(len(raw)), 0
        while len(going := going[(length[going] > step) & (state[going] >= 0)]) and len(self._keys):
            key = state[going] << 8 | text[start[going] + step]
            edge = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            state[going] = np.where(self._keys[edge] == key, self._target[edge], -1)
            rank[going] += self._before[edge]
            step += 1
        known = (state >= 0) & (self._final[state] == 1) & (length > 0)
        rank = np.where(known, rank, 0)
        ends = 4 * self._starts[np.minimum(rank + 1, len(self._starts) - 1)].astype(np.int64)
        ids = memoryview(self._ids).cast("B")
        return [bytes(ids[a:b]) if k else None for k, a, b in zip(known.tolist(), (4 * self._starts[rank].astype(np.int64)).tolist(), ends.tolist(), strict=True)]
