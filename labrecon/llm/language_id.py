"""Language identification by a convolutional network over bytes.

Filters of several widths slide over a window of text; each filter keeps its
strongest response in the window, and a softmax layer turns these into language
probabilities. A filter's response is a sum of one learned number per byte and
place, so both training and prediction are table look-ups in numpy. Whole texts
are cut into windows of fixed length, whose probabilities are averaged.

The network always prefers some language. Whether a text is in any of them is told by its
trigrams: of a text in a known language, nearly all occur in that language's training texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labrecon.llm.text_hashing import scramble

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: The network is fitted on at most so many texts of each language, one window of each.
TEXTS_PER_LANGUAGE = 1500
SLICES = 64
UNDETERMINED = "und"
#: Trigrams are told apart by so many bits of a hash.
TRIGRAM_BITS = 20
#: One training text in so many is held out to see how familiar texts of known languages are.
HELD_OUT = 5
#: So large a share of the held-out texts may be less familiar than a text has to be.
STRANGE_SHARE = 0.01


def windows(raw: bytes) -> np.ndarray:
    """A text's bytes as rows of fixed length; the last is filled up with zeros."""
    rows = max(1, -(-len(raw) // WINDOW_BYTES))
    return np.frombuffer(raw.ljust(rows * WINDOW_BYTES, b"\0"), np.uint8).reshape(rows, WINDOW_BYTES)


@dataclass
class ByteNetwork:
    """Filters by width (place, byte, filter) and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    #: By language, which trigrams occur in its training texts; and the least share of them in a text of a known language.
    trigrams: list[np.ndarray] = field(default_factory=list)
    least_familiar: float = 0.0

    def responses(self, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Each filter's response at every place of every row."""
        width, n = len(table), rows.shape[1] - len(table) + 1
        total = table[0].take(rows[:, :n], axis=0)
        for i in range(1, width):
            total += table[i].take(rows[:, i:i + n], axis=0)
        return total

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self.responses(rows, t).max(axis=1) for t in self.filters], axis=1)
        return softmax(np.maximum(pooled, 0) @ self.weights + self.bias)


def trigrams_of(text: str) -> np.ndarray:
    """The hashed runs of three bytes of a text in lower case, after a blank."""
    raw = np.frombuffer(b" " + text.lower().encode() + b" ", np.uint8).astype(np.uint64)
    return (scramble((raw[:-2] << np.uint64(16)) + (raw[1:-1] << np.uint64(8)) + raw[2:]) >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64)


def familiarity(text: str, trigrams: list[np.ndarray]) -> float:
    """The largest share of a text's trigrams that one language knows."""
    found = trigrams_of(text)
    return max(float(known[found].mean()) for known in trigrams) if len(found) else 0.0


def learn_trigrams(pieces: list[str], labels: np.ndarray, languages: int) -> tuple[list[np.ndarray], float]:
    """Each language's trigrams, and how familiar a text must be, from texts that were held out."""
    trigrams = [np.zeros(1 << TRIGRAM_BITS, bool) for _ in range(languages)]
    held_out = np.arange(len(pieces)) % HELD_OUT == HELD_OUT - 1
    for i in np.flatnonzero(~held_out):
        trigrams[labels[i]][trigrams_of(pieces[i])] = True
    shares = [familiarity(pieces[i], trigrams) for i in np.flatnonzero(held_out)]
    return trigrams, float(np.quantile(shares, STRANGE_SHARE)) if shares else 0.0


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64,
        rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Gradient descent (Adam) on cross-entropy. Only the place of a filter's strongest response learns."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = ByteNetwork(languages, filters, rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    values = [*net.filters, net.weights, net.bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            x, y = rows[order[at:at + batch]], labels[order[at:at + batch]]
            found = [net.responses(x, t) for t in net.filters]
            places = [r.argmax(axis=1) for r in found]
            pooled = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(found, places, strict=True)], axis=1)
            active = np.maximum(pooled, 0)
            error = softmax(active @ net.weights + net.bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = []
            for k, (table, place) in enumerate(zip(net.filters, places, strict=True)):
                slope, part = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(table)):
                    np.add.at(slope[i], (np.take_along_axis(x, place + i, 1), np.arange(FILTERS)), part)
                slopes.append(slope)
            step += 1
            for v, g, m, s in zip(values, [*slopes, active.T @ error, error.sum(axis=0)], first, second, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit a network on ``text`` and ``lang``; rows lacking either, or without letters, teach nothing.

    Texts are drawn by hash, so that reruns agree; copies count once. Of a long text, a window from its middle is used.
    Returns None if nothing is left to learn from.
    """
    # A language with very many texts is thinned out in slices before one task ranks what may be left of it.
    part = F.pmod("key", F.lit(SLICES))
    within, drawn = Window.partitionBy("lang", part).orderBy("key"), Window.partitionBy("lang").orderBy("key")
    size = F.length("text")
    pieces = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", F.xxhash64("text").alias("key"),
                      F.substring("text", F.greatest(F.lit(1), F.floor((size - WINDOW_BYTES) / 2)).cast("int"),
                                  F.lit(WINDOW_BYTES)).alias("piece"))
              .dropDuplicates(["lang", "key"])
              .withColumn("n", F.row_number().over(within)).where(F.col("n") <= texts_per_language)
              .withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= texts_per_language)
              .select("lang", "piece").toPandas().sort_values(["lang", "piece"]))
    if pieces.empty:
        return None
    languages = sorted(pieces.lang.unique())
    rows = np.concatenate([windows(p.encode())[:1] for p in pieces.piece])
    labels = np.searchsorted(languages, pieces.lang)
    network = fit(rows, labels, languages)
    # Sorted texts would hold out similar ones together.
    order = np.random.default_rng(5).permutation(len(pieces))
    network.trigrams, network.least_familiar = learn_trigrams([pieces.piece.iloc[i] for i in order], labels[order], len(languages))
    return network


def identify(text: Column, network: ByteNetwork | None) -> Column:
    """Language and score of each whole text, as ``struct<lang string, score double>``.

    The score is the language's mean probability over the text's windows. NULL, texts without a
    letter, and every text where there is no network, are ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(texts), 64):
            parts = [windows((t.as_py() or "").encode()) for t in texts[start:start + 64]]
            rows, firsts = np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
            chance = np.concatenate([network.probabilities(rows[i:i + 128]) for i in range(0, len(rows), 128)])
            mean = np.add.reduceat(chance.astype(float), firsts) / np.array([[len(p)] for p in parts])
            names += [network.languages[i] for i in mean.argmax(axis=1)]
            scores += mean.max(axis=1).clip(0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def is_familiar(text: Column, network: ByteNetwork) -> Column:
    """Whether a text is in one of the network's languages, rather than in another or none. False for NULL."""

    @F.arrow_udf("boolean")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([t.is_valid and familiarity(t.as_py(), network.trigrams) >= network.least_familiar for t in texts], pa.bool_())

    return judge(text)
