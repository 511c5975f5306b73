"""Document fingerprints from spot signatures.

Common words (articles, prepositions and the like) are anchors. The few content
words that follow an anchor form a chain, and the set of a text's chains is its
fingerprint: running prose is full of anchors, while menus, tables and boilerplate
hold few, so likeness is decided by the prose. Fingerprints are compared by Jaccard
likeness, which can't exceed the ratio of the set sizes; pairs are therefore only
sought between sets of similar length, and hopeless ones are not compared at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrecon.llm.words import BLANKS_PATTERN

#: Common function words of English, French, German and Spanish.
ANCHORS = (
    "a an and as at be by for from in is it of on or that the this to was with "
    "au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "con del el los las no por se su una y"
).split()
#: A chain holds so many content words.
CHAIN_WORDS = 3
_SPOT = "\u0001"


def signatures(text: Column) -> Column:
    """The sorted set of chain hashes of a text; NULL counts as empty.

    The start of a text is an anchor too, so every text has at least one chain. Upper and lower
    case are alike.
    """
    anchor = rf"(?<![^\x20\x09-\x0D])(?:{'|'.join(sorted(set(ANCHORS)))}){BLANKS_PATTERN}"
    marked = F.regexp_replace(F.concat(F.lit(_SPOT + " "), F.lower(F.coalesce(text, F.lit("")))), anchor, _SPOT)
    words = F.split(F.regexp_replace(marked, f"^{_SPOT}{BLANKS_PATTERN}", _SPOT), BLANKS_PATTERN)

    def chains(found: Column) -> Column:
        return F.transform(found, lambda w, i: F.when(
            w.startswith(_SPOT), F.hash(w, *[F.get(found, i + n) for n in range(1, CHAIN_WORDS)])))

    # Bound to a lambda variable, the words are split once and not once for every chain.
    of_text = F.get(F.transform(F.array(words), chains), F.lit(0))
    return F.sort_array(F.array_distinct(F.array_compact(of_text)))


def as_text(signature_set: Column) -> Column:
    """The fingerprint as a string: the chain hashes in order, eight hexadecimal digits each."""
    return F.array_join(F.transform(signature_set, lambda h: F.right(F.concat(F.lit("0000000"), F.hex(h)), F.lit(8))), "")


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprints; 0 without a comparison where the sizes rule out ``least``."""
    a, b = F.size(left), F.size(right)
    common = F.size(F.array_intersect(left, right))
    exact = common / F.greatest(a + b - common, F.lit(1))
    return F.when(F.least(a, b) < F.greatest(a, b) * F.lit(least), F.lit(0.0)).otherwise(exact)


def similar_fingerprints(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints with a likeness of ``least`` or more.

    ``prints`` has ``doc_id`` and ``signatures``. Equal fingerprints are represented by their smallest
    ``doc_id``, so copies cost nothing. Sets are partitioned by length; two sets that are alike share one
    of the first ``n - ceil(least * n) + 1`` hashes, and only those are joined. Returns ``left_id``,
    ``right_id`` (``left_id`` has the smaller set, or the smaller id), ``likeness``.
    """
    step = -math.log(least) if least < 1 else 1.0
    size = F.size("signatures")
    kept = (prints.where(size > 0).groupBy("signatures").agg(F.min("doc_id").alias("doc_id"))
            .withColumns({"n": size, "band": F.floor(F.log(size.cast("double")) / step)})
            .withColumn("head", F.slice("signatures", F.lit(1), F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1)))
    left = kept.select(F.col("doc_id").alias("left_id"), F.col("n").alias("left_n"), F.explode("head").alias("hash"),
                       F.col("band").alias("left_band"))
    left = left.select("left_id", "left_n", "hash", F.explode(F.array("left_band", F.col("left_band") + 1)).alias("band"))
    right = kept.select(F.col("doc_id").alias("right_id"), F.col("n").alias("right_n"), F.explode("head").alias("hash"), "band")
    ordered = (F.col("left_n") < F.col("right_n")) | ((F.col("left_n") == F.col("right_n")) & (F.col("left_id") < F.col("right_id")))
    pairs = (left.join(right, ["hash", "band"]).where(ordered & (F.col("left_n") >= F.col("right_n") * least - 1e-9))
             .select("left_id", "right_id").distinct())
    sets = kept.select("doc_id", "signatures")
    return (pairs.join(sets.toDF("left_id", "a"), "left_id").join(sets.toDF("right_id", "b"), "right_id")
            .select("left_id", "right_id", likeness(F.col("a"), F.col("b"), least).alias("likeness"))
            .where(F.col("likeness") >= least))
