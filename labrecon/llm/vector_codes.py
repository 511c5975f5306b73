"""Short codes for vectors: every part of a vector is replaced by its nearest codebook entry.

Components are whole numbers and take few different values, so squared differences are
tabulated once for each dimension: one row for every value that occurs, one column for every
entry. A part's distances to all entries are then rows of these tables, looked up by the value's
place in the dimension's dictionary and added up; nothing is multiplied for single vectors.
Sums of whole numbers don't depend on their order, so reruns give the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components become ``floor(SCALE * x)``.
SCALE = 256
#: Larger components than this could make a squared distance too long for 64 bits.
LARGEST = 1 << 27


def usable(vector: Column) -> Column:
    """True for vectors without NULL or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def whole_numbers(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A matrix of the vectors' scaled components."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    x = x.reshape(len(lists), len(x) // max(1, len(lists)))
    if np.abs(x).max(initial=0) > LARGEST:
        raise ValueError(f"vectors have components beyond {LARGEST // SCALE}")
    return x.astype(np.int64)


def assign(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry (the first of equals) per part, and its squared distances summed over the parts.

    ``books`` has the axes part, entry and position within the part.
    """
    parts, entries, length = books.shape
    codes, errors = np.empty((len(x), parts), np.uint8), np.zeros(len(x), np.int64)
    for part, book in enumerate(books if len(x) else ()):
        distances = np.zeros((len(x), entries), np.int64)
        for position in range(length):
            values, places = np.unique(x[:, part * length + position], return_inverse=True)
            distances += ((values[:, None] - book[:, position]) ** 2)[places]
        codes[:, part] = distances.argmin(axis=1)
        errors += distances.min(axis=1)
    return codes, errors


def _first_vectors(vectors: DataFrame, n: int) -> np.ndarray:
    """The vectors of the ``n`` smallest ids. The ids go ahead alone, so that no task sends ``n`` vectors."""
    by_id = F.col("vec_id").asc_nulls_last()
    ids = vectors.select("vec_id").orderBy(by_id).limit(n).collect()
    if ids and ids[-1].vec_id is not None:
        vectors = vectors.where(F.col("vec_id") <= ids[-1].vec_id)
    return whole_numbers(vectors.orderBy(by_id, "embedding").limit(n).select("embedding").toArrow()["embedding"])


def train(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray | None:
    """Codebooks for ``vectors`` (``vec_id``, ``embedding``), with the axes part, entry and position; None without vectors.

    The books start as the parts of the vectors with the smallest ids (fewer entries, if there are fewer
    vectors). Each round assigns all vectors and moves every entry to the floor of its vectors' mean;
    an entry without vectors stays. Vectors must be usable and of one length that ``parts`` divides.
    Tasks send sums for each entry, never vectors.
    """
    first = _first_vectors(vectors, entries)
    if not first.size:
        return None
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    length = books.shape[2]
    sums = [f"s{i}" for i in range(length)]
    fields = ", ".join(f"{name} long" for name in ["cell", "n", *sums])

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((books.shape[0] * books.shape[1], length + 1), np.int64)
            for batch in batches:
                x = whole_numbers(batch["embedding"])
                cells = assign(x, books)[0] + np.arange(parts) * books.shape[1]
                np.add.at(totals, cells.ravel(), np.insert(x.reshape(-1, length), 0, 1, axis=1))
            used = np.flatnonzero(totals[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[used].T)], ["cell", "n", *sums])

        # One row for each entry, whatever the number of vectors.
        moved = vectors.select("embedding").mapInArrow(add_up, fields).groupBy("cell").agg(*[F.sum(c).alias(c) for c in ["n", *sums]])
        books = books.copy()
        for cell, n, *total in moved.collect():
            books[divmod(cell, books.shape[1])] = [s // n for s in total]
    return books


def encode(vector: Column, books: np.ndarray) -> Column:
    """``code`` (two hex digits for each part) and ``error`` (squared distance to the coded vector) of a vector."""

    @F.arrow_udf("code string, error long")
    def coded(vectors: pa.Array) -> pa.Array:
        codes, errors = assign(whole_numbers(vectors), books)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["code", "error"])

    # Or Spark would repeat the work for each of the two fields.
    return coded.asNondeterministic()(vector)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray | None]:
    """``vectors`` with ``code`` and ``error`` in place of ``embedding``, and the codebooks.

    Vectors that are NULL or empty, hold NULL or non-finite components, or differ in length from the
    usable vector of the smallest id are left out. Repeated rows and NULL ids are coded like others (NULL
    ids come last when codebooks start). Other columns stay, but for any named ``code`` or ``error``. An empty table
    gives an empty one and no codebooks.
    """
    vectors = vectors.drop("code", "error").where(usable(F.col("embedding")) & (F.size("embedding") > 0))
    first = vectors.select("vec_id", F.size("embedding").alias("width")).orderBy(F.col("vec_id").asc_nulls_last(), "width").first()
    if first is not None:
        vectors = vectors.where(F.size("embedding") == first.width)
    books = train(vectors.select("vec_id", "embedding"), parts, entries, rounds)
    if books is None:
        return vectors.drop("embedding").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), None
    rest = [c for c in vectors.columns if c != "embedding"]
    return vectors.select(*rest, encode(F.col("embedding"), books).alias("coded")).select(*rest, "coded.*"), books
