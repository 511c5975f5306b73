"""Bit-wise prediction of words by logistic context mixing.

A word is spelled bit by bit, ending in a blank. For each bit, several contexts (the last
none to four bytes) look up how often a 1 followed in all words that the model was fitted to,
in tables addressed by hash. These predictions are combined in the logistic domain by weights,
of which each bit place has its own set, and a final map corrects the result.

What decides a bit is its byte's history: the byte and the four before it. Words have far fewer
different histories than bytes, so Spark counts these first, and all steps of the fit go over
them: the tables are sums, and the weights are found by Newton's method, whose sums every task
adds up for its part. A word never helps to predict itself there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.llm.shared_files import kept

ORDERS = 5
TABLE_BITS = 20
GATES = 8 * 4
FITTING_ROUNDS, LONGEST_STEP = 5, 0.3
#: Bytes whose histories a task counts before it passes them on.
COUNTED_BYTES = 1_000_000
_FIRST_WEIGHT = 0.35
_STEPS = 33


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def histories(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The history of every byte of the words, blanks at their ends included, as one number; and the place of its word."""
    ended = [w + b" " for w in words.to_pylist()]
    length = np.array([len(w) for w in ended], np.int64)
    word = np.repeat(np.arange(len(ended)), length)
    place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    letters = np.frombuffer(b"".join(ended), np.uint8).astype(np.int64)
    found = letters.copy()
    for back in range(1, ORDERS):
        found[back:] |= np.where(place[back:] >= back, letters[:-back], 0) << 8 * back
    return found, word


def _bits(history: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the last byte: its set of weights, the bits before it, its slots in the tables, and the bit."""
    past = history >> 8
    before = sum(((past >> 8 * i & 255) > 0).astype(np.int64) for i in range(3))
    contexts = np.stack([past & (1 << 8 * order) - 1 for order in range(ORDERS)], axis=1).astype(np.uint64) << np.uint64(8)
    for bit in range(7, -1, -1):
        node = (history & 255 | 256) >> bit + 1
        slot = (contexts | node[:, None].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)
        yield bit * 4 + before, node, slot.astype(np.int64) + (np.arange(ORDERS) << TABLE_BITS), history >> bit & 1


def _inputs(ones: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """What contexts say. One that has rarely been met has little to say."""
    return _stretch(np.clip((ones + 0.4) / (seen + 0.8), 5e-4, 1 - 5e-4)) * np.minimum(1, (seen + 0.2) / 3)


def _step(mixed: np.ndarray) -> np.ndarray:
    return np.clip(np.rint((_stretch(mixed) + 8) * 2), 0, _STEPS - 1).astype(np.int64)


class SpellingModel:
    """Gives words a probability; those of all words add up to no more than 1."""

    def __init__(self, inputs: np.ndarray, weights: np.ndarray, refined: np.ndarray):
        self.inputs, self.weights, self.refined = inputs, weights, refined

    def spell(self, words: pa.Array) -> np.ndarray:
        """log10 of each word's probability."""
        history, word = histories(words)
        different, place = np.unique(history, return_inverse=True)
        total = np.zeros(len(different))
        for gate, node, slot, came in _bits(different):
            mixed = _squash((self.inputs[slot] * self.weights[gate]).sum(axis=1))
            final = np.clip((mixed + self.refined[node, _step(mixed)]) / 2, 1e-5, 1 - 1e-5)
            total += np.log10(np.where(came == 1, final, 1 - final))
        return np.bincount(word, total[place], len(words))


def count_histories(words: DataFrame) -> DataFrame:
    """``history`` and ``n``, how often it occurs in the column ``word`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = [np.empty(0, np.int64)]

        def passed_on() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting[1:] = []
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["history", "n"])

        for batch in batches:
            waiting.append(histories(batch.column(0))[0])
            if sum(map(len, waiting)) > COUNTED_BYTES:
                yield passed_on()
        yield passed_on()

    return words.select("word").mapInArrow(count, "history long, n long").groupBy("history").agg(F.sum("n").alias("n"))


def fit(words: DataFrame) -> SpellingModel:
    """A model of the column ``word`` (binary, not NULL) of all rows. Without rows, it takes every bit for even."""
    context = words.sparkSession.sparkContext
    counted = kept(count_histories(words).repartition(context.defaultParallelism), "histories")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, seen = np.zeros((2, ORDERS << TABLE_BITS), np.int64)
        for batch in batches:
            history, n = (c.to_numpy() for c in batch.columns)
            for _, _, slot, came in _bits(history):
                np.add.at(seen, slot.ravel(), np.repeat(n, ORDERS))
                np.add.at(ones, slot.ravel(), np.repeat(n * came, ORDERS))
        used = np.flatnonzero(seen)
        for at in range(0, len(used), 100_000):
            part = used[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(ones[part]), pa.array(seen[part])], ["slot", "ones", "seen"])

    slots = (counted.mapInArrow(tally, "slot long, ones long, seen long").groupBy("slot")
             .agg(F.sum("ones").alias("ones"), F.sum("seen").alias("seen")).toArrow())
    ones, seen = np.zeros((2, ORDERS << TABLE_BITS), np.float32)
    ones[slots["slot"].to_numpy()], seen[slots["slot"].to_numpy()] = slots["ones"].to_numpy(), slots["seen"].to_numpy()
    tables = context.broadcast((ones, seen))

    def added_up(add: Callable[..., None], shape: tuple[int, ...]) -> np.ndarray:
        """The sum over all tasks of what ``add`` puts into an array, from each bit's weights, node, inputs, value and number."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, (ones, seen) = np.zeros(shape), tables.value
            for batch in batches:
                history, n = (c.to_numpy() for c in batch.columns)
                for gate, node, slot, came in _bits(history):
                    add(total, gate, node, _inputs(ones[slot] - came[:, None], seen[slot] - 1), came, n)
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

        parts = [r.total for r in counted.mapInArrow(run, "total array<double>").collect()]
        return np.sum([np.zeros(np.prod(shape)), *parts], axis=0).reshape(shape)

    weights = np.full((GATES, ORDERS), _FIRST_WEIGHT)

    def slopes(total: np.ndarray, gate: np.ndarray, node: np.ndarray, inputs: np.ndarray, came: np.ndarray, n: np.ndarray) -> None:
        mixed = _squash((inputs * weights[gate]).sum(axis=1))
        sides = np.column_stack([inputs * (mixed * (1 - mixed))[:, None], came - mixed]) * n[:, None]
        for g in np.unique(gate):
            total[g] += inputs[gate == g].T @ sides[gate == g]

    for _ in range(FITTING_ROUNDS):
        sums = added_up(slopes, (GATES, ORDERS, ORDERS + 1))
        pull = (_FIRST_WEIGHT - weights)[:, :, None]
        step = np.linalg.solve(sums[:, :, :ORDERS] + np.eye(ORDERS), sums[:, :, ORDERS:] + pull)[:, :, 0]
        # Where bits are nearly certain, the curve is flat and a whole step would lead far away.
        weights = weights + step * np.minimum(1, LONGEST_STEP / np.maximum(np.abs(step).max(axis=1, keepdims=True), LONGEST_STEP))

    def outcomes(total: np.ndarray, gate: np.ndarray, node: np.ndarray, inputs: np.ndarray, came: np.ndarray, n: np.ndarray) -> None:
        step = _step(_squash((inputs * weights[gate]).sum(axis=1)))
        np.add.at(total, (came, node, step), n)

    zeros, ones_came = added_up(outcomes, (2, 256, _STEPS))
    expected = _squash(np.linspace(-8, 8, _STEPS))
    refined = (ones_came + 2 * expected) / (zeros + ones_came + 2)
    tables.unpersist()
    return SpellingModel(_inputs(ones, seen).astype(np.float32), weights, refined)
