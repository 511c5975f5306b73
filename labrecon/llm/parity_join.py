"""Similarity join of texts by parity sketches of their word shingles.

Every shingle flips bits of a sketch, so shingles that two texts share cancel out: two
sketches differ in no more places than the sets have shingles apart. Texts are sorted into
size bands, and for each band it is known how many shingles, D, similar sets can differ in.
Their shingles are dealt into more than D parts by hash; each part has the exclusive or of its
shingles as its sketch. By the pigeonhole principle, similar sets agree in at least one part,
so joining on the parts' sketches misses nothing. Of the pairs found, sketches of whole sets, as long
as the sets need, rule out most of those that only share a passage; the others are checked on the shingles.

Copies and near copies would make the square of their number in pairs. Texts of one part are
therefore first compared with one text only, among the smallest of their parts the one they meet
most often; what this links is one component, and the other pairs are checked only where they would join two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrecon.llm.shared_files import kept
from labrecon.llm.text_hashing import scramble, shingle_set
from labrecon.operators.components import link_components
from labrecon.session import work_dir

SHINGLE_WORDS = 5
PERCENT = 80
#: 64-bit numbers in the short sketch of a whole set. It tells sets of up to about a thousand shingles apart.
SKETCH_LONGS = 16


@lru_cache(maxsize=8)
def band_edges(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """First set size of each band. A set's similar partners are in its own band or a neighbouring one."""
    edges = [1, 2]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    return np.array(edges)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys on which a set meets similar sets: its parts' sketches in its own band and in the next.

    With D + spare parts, similar sets agree in ``spare`` parts or more. A set with fewer empty parts
    than that agrees with each partner in one that isn't empty, so only sets with many post the empty ones.
    """
    edges, keys = band_edges(percent), [np.empty(0, np.uint64)]
    own = int(np.searchsorted(edges, len(shingles), side="right"))
    for band in (own, own + 1):
        apart = (100 - percent) * 2 * (int(edges[band]) - 1) // (100 + percent)
        if not len(shingles) or not apart:
            continue  # only equal sets are similar
        spare = 1 + apart // 16
        count = apart + spare
        part = (scramble(shingles + np.uint64(band)) % np.uint64(count)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        filled, first = np.unique(part[order], return_index=True)
        sketch = np.zeros(count, np.uint64)
        sketch[filled] = np.bitwise_xor.reduceat(shingles[order], first)
        posted = np.arange(count) if count - len(filled) >= spare else filled
        keys.append(scramble(sketch[posted] + scramble(posted.astype(np.uint64) + np.uint64(band << 32))))
    return np.concatenate(keys)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        yield key, shingle_set((text.as_py() or "").encode().lower(), words)


def long_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch with at least two bits for each shingle; its length is a power of two."""
    bits = 64 * SKETCH_LONGS
    while bits < 2 * len(shingles):
        bits *= 2
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(flips & 1 == 1).view(np.int64)


def long_distance(a: Column, b: Column) -> Column:
    """In how many places two long sketches differ. The longer one is folded to the length of the other."""
    length = F.least(F.size(a), F.size(b))
    none = F.lit(0).cast("long")

    def folded(sketch: Column) -> Column:
        one = lambda i: F.aggregate(F.sequence(i, F.size(sketch), length), none, lambda x, j: x.bitwiseXOR(F.element_at(sketch, j)))
        return F.when(F.size(sketch) == length, sketch).otherwise(F.transform(F.sequence(F.lit(1), length), one))

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)


def _lists(ids: list[int], arrays: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
                                      ["doc_id", "hashes"])


def _distance(a: str, b: str, sketches: list[str]) -> Column:
    return sum(F.bit_count(F.expr(f"{a}.{s}").bitwiseXOR(F.expr(f"{b}.{s}"))) for s in sketches)


def _within(a: str, b: str, percent: int, distance: Column) -> Column:
    """Whether sizes and the distance of sketches allow two sets to be similar."""
    size = lambda x: F.col(f"{x}.n_shingles")
    return ((F.least(size(a), size(b)) * 100 >= F.greatest(size(a), size(b)) * percent)
            & (distance * (100 + percent) <= (size(a) + size(b)) * (100 - percent)))


def _kept(df: DataFrame) -> DataFrame:
    return kept(df, "parity-join")


def similar_components(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) of every row.

    Two texts (``text``; ASCII case is ignored) are linked when their shingle sets have a Jaccard
    similarity of ``percent`` or more. NULL and blank texts have no shingle and no link. Repeated rows
    stay, rows without ``doc_id`` too, as texts of their own component NULL; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, s in _sets(batch, words):
                bits = np.bincount((s >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
                low, high = np.packbits(bits.reshape(128, -1).sum(axis=1) % 2 == 1).view(np.int64).tolist()
                sketch = np.packbits(bits == 1).view(np.int64).tolist()
                rows.append((key, len(s), int(scramble(s).sum(dtype=np.uint64).view(np.int64)), low, high, sketch, long_sketch(s)))
            columns = zip(*rows, strict=True) if rows else ((),) * 7
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "n_shingles", "digest", "low", "high", "sketch", "long_sketch"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = [(k, part_keys(s, percent)) for k, s in _sets(batch.slice(at, 1000), words) if k is not None]
                ids = np.repeat(np.array([k for k, _ in found], np.int64), [len(x) for _, x in found])
                keys = np.concatenate([np.empty(0, np.uint64), *[x for _, x in found]]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["key", "doc_id"])

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [*_sets(part, words)]
                yield _lists([k for k, _ in found], [s for _, s in found]).append_column("partners", part.column(2))

    sizes = _kept(docs.mapInArrow(digest, "doc_id long, n_shingles long, digest long, low long, high long, sketch array<long>, long_sketch array<long>"))
    # Equal sets are one node, named by its smallest document.
    nodes = _kept(sizes.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "digest", "low", "high")
                  .agg(F.min("doc_id").alias("node")))
    alike = ["n_shingles", "digest", "low", "high"]
    node_of = sizes.join(nodes, alike, "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))

    posted = docs.mapInArrow(post, "key long, doc_id long")
    shared = posted.groupBy("key").count().where("count > 1").select("key")
    members = _kept(posted.join(shared, "key", "left_semi").join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                    .select("key", F.col("doc_id").alias("node")).distinct())
    several = members.groupBy("key").count().where("count > 1").select("key")
    members = _kept(members.join(several, "key", "left_semi").join(nodes.drop("digest"), "node"))

    def verified(pairs: DataFrame) -> DataFrame:
        sketches = sizes.select("doc_id", "n_shingles", "long_sketch")
        close = _kept(pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
                      .where(_within("x", "y", percent, long_distance(F.col("x.long_sketch"), F.col("y.long_sketch")))).select("a", "b").distinct())

        def sets_of(end: str, other: str) -> DataFrame:
            partners = close.groupBy(F.col(end).alias("doc_id")).agg(F.collect_list(other).alias("partners"))
            return docs.join(partners, "doc_id").select("doc_id", "text", "partners").mapInArrow(
                list_sets, "doc_id long, hashes array<long>, partners array<long>")

        # Sets take more room than anything else. Each a waits in its place, and each b goes there once for every pair.
        a = sets_of("a", "b").select(F.col("doc_id").alias("a"), F.col("hashes").alias("a_set")).dropDuplicates(["a"])
        b = sets_of("b", "a").select(F.explode("partners").alias("a"), F.col("doc_id").alias("b"), F.col("hashes").alias("b_set"))
        common = F.size(F.array_intersect("a_set", "b_set"))
        return (b.join(a, "a")
                .where(common * 100 >= (F.size("a_set") + F.size("b_set") - common) * percent).select("a", "b"))

    smallest = members.groupBy("key").agg(F.min_by(F.struct("node", "n_shingles", "low", "high"), "node").alias("first")).select("key", "first.*")
    stars = (members.alias("m").join(smallest.alias("f"), "key").where("m.node <> f.node").where(_within("m", "f", percent, _distance("m", "f", ["low", "high"])))
             .groupBy(F.col("m.node").alias("b"), F.col("f.node").alias("a")).count()
             .groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")))
    links = _kept(verified(stars))
    grouped = members.join(link_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    # The whole sketch rules out most meetings before they become pairs.
    open_members = _kept(grouped.join(split, "key", "left_semi")
                         .join(sizes.select(F.col("doc_id").alias("node"), "sketch"), "node"))
    across = (open_members.alias("m").join(open_members.alias("o"), "key").where("m.component < o.component")
              .where(_within("m", "o", percent, _distance("m", "o", [f"sketch[{i}]" for i in range(SKETCH_LONGS)]))).select(F.col("m.node").alias("a"), F.col("o.node").alias("b")).distinct())
    components = link_components(links.unionByName(verified(across)))
    return (node_of.join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))
