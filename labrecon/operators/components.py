"""Connected components, named by their smallest member.

Alternating star contraction: every node first hands its larger neighbours, then its
smaller ones, to the smallest node it knows. Each pair of steps shortens long chains by
a large factor, so the number of rounds grows with the logarithm of a chain's length, and
the links end as one star per component. Each round is checkpointed to the shared folder,
which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.session import stored, work_dir


def _hand_over(links: DataFrame) -> DataFrame:
    """Link all neighbours ``b`` of each node ``a`` to the smallest of them and the node."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(smallest, "a")


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` that has another in its component.

    Links of a node to itself and NULL ends are ignored.
    """
    work_dir(links.sparkSession)
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hand_over(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _hand_over(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        down = small.where("a <> b").distinct().checkpoint()
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def connected_components(edges: DataFrame, item: str, group: str) -> DataFrame:
    """``item, component, component_size`` for items that are linked when they share a group."""
    pairs = stored(edges.select(F.col(item).alias("a"), F.col(group).alias("g")).where("a IS NOT NULL").distinct(), "grouped-items")
    links = pairs.join(pairs.groupBy("g").agg(F.min("a").alias("b")), "g").select("a", "b")
    found = (pairs.select("a").distinct().join(link_components(links).withColumnRenamed("node", "a"), "a", "left")
             .select("a", F.coalesce("component", "a").alias("component"))).checkpoint()
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select(F.col("a").alias(item), "component", "component_size")
