"""A manifest of a dataset: one hash tree for each group of rows, and one over the groups' roots.

The trees are stored at every sixth level only, as aligned subtrees of up to 64 nodes. Whoever
needs a proof gets the missing levels of a subtree by hashing its stored nodes again, takes the
siblings on the way up, and drops the rest. So storage stays near one hash for each row, no task
holds more than 64 nodes of a tree at a time, and a row's proof needs one subtree at each stored level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labrecon.session import scratch_path

#: Levels from one stored level to the next.
LEVELS = 6


def digest(*inputs: Column) -> Column:
    """SHA-256 of the joined inputs, as lower-case hex text."""
    return F.sha2(F.concat(*inputs), 256)


def record(values: Sequence[Column]) -> Column:
    """Values written one after another with their lengths in bytes, so that different rows never read the same."""
    texts = [v.cast("string") for v in values]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from a file of their own below the shared work folder."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``number`` in ascending ``order`` (NULL first), counted from 0 in parallel."""
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    # The last part of the order deals rows that are equal in the rest to several tasks.
    placed = stored(rows.withColumn("any", F.monotonically_increasing_id()).repartitionByRange(*order, "any")
                    .sortWithinPartitions(*order, "any").drop("any")
                    .withColumns({"task": F.spark_partition_id(), "number": in_task}), "numbered")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote.
    before = placed.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(before), "task").withColumn("number", F.col("number") + F.col("before")).drop("task", "before")


def _halved(nodes: Column) -> Column:
    """The next level: the hash of every two nodes, and of the last one alone if their number is odd."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")),
                       lambda i: digest(F.get(nodes, i * 2), F.coalesce(F.get(nodes, i * 2 + 1), F.lit(""))))


def _levels() -> Column:
    """All levels of a stored subtree, from its stored nodes to the one on top."""
    steps = F.slice(F.array(*[F.lit(i) for i in range(LEVELS)]), F.lit(1), F.least("depth", F.lit(LEVELS)))
    return F.aggregate(steps, F.array(F.transform("nodes", lambda n: n["node"])),
                       lambda found, _: F.concat(found, F.array(_halved(F.element_at(found, -1)))))


def build(leaves: DataFrame, largest: int, carry: Sequence[str] = ()) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of all trees, and each tree's ``root``.

    ``leaves``: ``tree``, ``size`` (its leaves), ``place`` (from 0), ``node`` (hash), and the columns to ``carry``.
    ``largest`` is the largest ``size``.
    """
    kept = []
    # The number of levels above the leaves: the length of size - 1 in binary.
    nodes = leaves.withColumn("depth", F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)).drop("size")
    for _ in range(max(1, -(-(largest - 1).bit_length() // LEVELS))):
        own = F.struct("place", "node", *([] if kept else carry))
        subtrees = stored(nodes.groupBy("tree", "depth", F.shiftright("place", LEVELS).alias("subtree"))
                          .agg(F.sort_array(F.collect_list(own)).alias("nodes")), "subtrees")
        kept.append(subtrees)
        nodes = subtrees.select("tree", F.greatest(F.col("depth") - LEVELS, F.lit(0)).alias("depth"), F.col("subtree").alias("place"),
                                F.element_at(F.element_at(_levels(), -1), 1).alias("node"))
    return kept, nodes.select("tree", F.col("node").alias("root"))


def proofs(kept: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """For every leaf its ``tree``, stored columns and ``path``: what is hashed before and after it at each level.

    ``above`` has each ``tree``'s own ``path``, from its root on; its other columns come along.
    """
    def path(levels: Column, leaf: Column) -> Column:
        """The siblings of a subtree's ``leaf``-th node, up to the top."""
        def step(nodes: Column, level: Column) -> Column:
            at = F.call_function("shiftright", leaf, level)
            right = at % 2 == 1
            return F.struct(F.when(right, F.get(nodes, at - 1)).otherwise("").alias("before"),
                            F.when(right, "").otherwise(F.coalesce(F.get(nodes, at + 1), F.lit(""))).alias("after"))
        return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)

    named = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("subtree", F.lit(0).cast("long"))
    for subtrees in reversed(kept):
        nodes = F.transform("nodes", lambda n, i: F.struct(n.alias("leaf"), F.concat(path(F.col("levels"), i), F.col("path")).alias("path")))
        found = (subtrees.withColumn("levels", _levels()).join(above, ["tree", "subtree"])
                 .select("tree", *named, F.explode(nodes).alias("found")).select("tree", *named, "found.leaf.*", "found.path"))
        above = found.select("tree", F.col("place").alias("subtree"), "path", *named)
    return found


def write_manifest(rows: DataFrame, group: str, order: str, content: Sequence[str], altered: Column | None = None) -> DataFrame:
    """The place of every row in the dataset's hash trees, with its proof.

    Rows are hashed by ``content`` and form one tree for each value of ``group`` (NULL is one), in ascending ``order``; rows
    equal in it follow their hashes. Returns the ``order`` column, ``leaf``, ``subroot`` (of the group), ``root`` (of all),
    ``path`` (as in ``proofs``), and ``altered``: the given hash, for a test of the proof. Repeated rows are leaves of
    their own; an empty table has an empty manifest.
    """
    leaves = numbered(rows.select(F.col(group).alias("group"), F.col(order).alias("id"), digest(record([F.col(c) for c in content])).alias("node"),
                                  (F.lit(None).cast("string") if altered is None else altered).alias("altered")), ["group", "id", "node"])
    groups = leaves.groupBy("group").agg(F.min("number").alias("start"), F.count("*").alias("size"))
    trees = stored(numbered(groups, ["start"]).withColumnRenamed("number", "tree"), "trees")
    totals = trees.agg(F.coalesce(F.max("size"), F.lit(0)).alias("largest"), F.count("*").alias("trees")).first()
    placed = leaves.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("number") - F.col("start")).alias("place"), "node", "id", "altered")
    kept, subroots = build(placed, totals.largest, ["id", "altered"])

    tops, roots = build(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(totals.trees).cast("long").alias("size"),
                                        F.col("tree").alias("place"), F.col("root").alias("node")), totals.trees)
    step = F.struct(F.lit("").alias("before"), F.lit("").alias("after"))
    top = proofs(tops, roots.withColumn("path", F.slice(F.array(step), F.lit(1), F.lit(0))))
    found = proofs(kept, top.select(F.col("place").alias("tree"), "path", F.col("node").alias("subroot"), "root"))
    return found.select(F.col("id").alias(order), F.col("node").alias("leaf"), "subroot", "root", "path", "altered")


def siblings(path: Column) -> Column:
    """All hashes of a proof, from the leaf up, joined."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))
