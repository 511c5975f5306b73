"""Exact medians per group, without gathering a group in one task.

Quantile sketches, which combine before the shuffle, first give each group two values that the median
lies between. Only rows between them, about a hundredth of a large group, are then counted and ordered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The sketches' error is 1/1000 of a group's rows; the two quantiles leave five times as much room on either side.
ACCURACY, NEAR = 1000, (0.495, 0.505)


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys``, ``group_rows`` and ``median`` for every group; NULL keys are values, NULL ``value`` rows don't count.

    The median of an even number of rows is the mean of the middle two.
    """
    rows = rows.select(*keys, F.col(value).cast("double").alias("__v")).where("__v IS NOT NULL")
    groups = rows.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.percentile_approx("__v", list(NEAR), ACCURACY).alias("__near"), F.count("*").alias("group_rows"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    # Rows below the range count as one value, whose own size doesn't matter.
    placed = (rows.join(groups, same).where(F.col("__v") <= F.col("__near")[1])
              .withColumn("__v", F.when(F.col("__v") >= F.col("__near")[0], F.col("__v")))
              .groupBy(*keys, "group_rows", "__v").agg(F.count("*").alias("__n")))
    up_to = F.sum("__n").over(Window.partitionBy(*keys).orderBy(F.col("__v").asc_nulls_first()))
    half = F.col("group_rows") / 2
    first, last = F.ceil(half), F.floor(half) + 1  # the middle rows; the same one if the number is odd
    middle = placed.withColumn("__to", up_to).where((F.col("__to") >= first) & (F.col("__to") - F.col("__n") < last))
    return middle.groupBy(*keys, "group_rows").agg(((F.min("__v") + F.max("__v")) / 2).alias("median"))
