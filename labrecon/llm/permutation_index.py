"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a set of pivots. Each pivot
has an inverted file of the vectors that count it among their nearest, with its
place in their order. A query reads the files of its own nearest pivots and adds up,
per vector, how well the places agree (the footrule distance); the vectors that
agree best are ranked by their true inner product.

Rows are indexed in blocks and queries are dealt out in chunks, so every task holds
one block and one chunk, whatever the size of the tables.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots are rows drawn by hash; a vector's representation is the order of its nearest quarter.
PIVOTS = 256
BLOCK_ROWS = 8192
CHUNK_QUERIES = 4096
#: The share of a block, and the least number of its rows, that is ranked by true inner product.
RERANKED_SHARE, RERANKED_ROWS = 0.15, 600


def usable(vector: Column) -> Column:
    """True for vectors without NULL or non-finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors of one more component, among which the nearest have the largest inner product."""
    x = x / longest
    return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))])


def permutation(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest quarter of the pivots, in order, for every row."""
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :max(1, len(pivots) // 4)]


class Block:
    """The inverted files of one block of rows."""

    def __init__(self, x: np.ndarray, pivots: np.ndarray, longest: float):
        self.x = x
        orders = permutation(lifted(x, longest), pivots)
        self.depth = orders.shape[1]
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(orders.ravel(), minlength=len(pivots)))[:-1]
        self.rows = np.split(by_pivot // self.depth, ends)
        self.places = np.split((by_pivot % self.depth).astype(np.int32), ends)

    def candidates(self, order: np.ndarray) -> np.ndarray:
        """The rows of least footrule distance to a query's pivot order; rows as near as the last come too."""
        agreement = np.zeros(len(self.x), np.int32)
        for place, pivot in enumerate(order):
            agreement[self.rows[pivot]] += self.depth - np.abs(self.places[pivot] - place)
        wanted = max(RERANKED_ROWS, math.ceil(len(agreement) * RERANKED_SHARE))
        if wanted >= len(agreement):
            return np.arange(len(agreement))
        return np.flatnonzero(agreement >= np.partition(agreement, -wanted)[-wanted])


def nearest(items: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items of largest inner product found for each query, in double precision.

    ``items`` has ``vec_id`` and ``embedding``, ``queries`` has ``query_id`` and ``embedding``. Items
    with the query's own id are no candidates; ties go to the smaller ``vec_id``. Rows without id and
    vectors that are NULL, all zero, not finite or of another length than most take no part; exact
    repetitions count once. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    fields = "query_id long, rank int, vec_id long, score double"
    spark = items.sparkSession
    items = items.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    shape = (items.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
             .orderBy(F.desc("n"), "width").first())
    if shape is None:
        return spark.createDataFrame([], fields)
    fits = F.size("embedding") == shape.width
    items = items.where(fits)
    drawn = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    pivots, longest = lifted(np.stack(drawn.embedding).astype(np.float64), shape.longest), shape.longest
    blocks = math.ceil(shape.n / BLOCK_ROWS)
    queries = (queries.select("query_id", "embedding").distinct()
               .where(F.col("query_id").isNotNull() & usable(F.col("embedding")) & fits))
    chunks = max(1, math.ceil(queries.count() / CHUNK_QUERIES))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(found) and len(asked):
            block, ids = Block(matrix(found["embedding"]), pivots, longest), found["vec_id"].to_numpy()
            x = matrix(asked["embedding"])
            orders = permutation(np.hstack([x, np.zeros((len(x), 1))]), pivots)
            for query, vector, order in zip(asked["query_id"].to_pylist(), x, orders, strict=True):
                rows = block.candidates(order)
                rows = rows[ids[rows] != query]
                scores = (block.x[rows] * vector).sum(axis=1)
                best = np.lexsort((ids[rows], -scores))[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[rows[best]].tolist()
                out["score"] += scores[best].tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = items.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                          spread(chunks).alias("chunk"))
    dealt = queries.select("query_id", "embedding", F.pmod(F.xxhash64("query_id", F.lit(2)), F.lit(chunks)).cast("int").alias("chunk"),
                           spread(blocks).alias("block"))
    found = (placed.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
