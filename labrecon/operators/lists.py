"""Ordered, delimited lists per group, built skew-safely.

The billing system reports some multi-valued facts as ';'-joined text (the
codes of a remittance, the types of a charge). Rows are first counted per
(group, entry) with a map-side combine, so a group with millions of equal
entries reaches the reducer as a handful of (entry, count) rows. The list is
then written in order as text, each entry ``count`` times; no array of all entries is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(df: DataFrame, group: Sequence[str], entry: Column, sort_keys: Sequence[Column],
                 sep: str = ";", list_col: str = "list", count_col: str | None = None,
                 rows_col: str | None = None, of: str | None = None) -> DataFrame:
    """One row per group: ``entry`` values joined by ``sep`` in ascending ``sort_keys`` order.

    Rows whose entry is NULL are skipped; a group left with no entries gets a
    NULL list. Equal rows repeat in the list. ``count_col`` optionally names
    the number of entries, ``rows_col`` the number of input rows (NULL
    entries included). ``of`` may name a column that entry and sort keys derive from;
    they are then worked out after the count, so that only this column is shuffled for it.
    """
    sort_names = [f"__s{i}" for i in range(len(sort_keys))]
    derived = [*[k.alias(n) for k, n in zip(sort_keys, sort_names)], entry.alias("__entry")]
    if of:
        counted = df.groupBy(*group, of).agg(F.count(F.lit(1)).alias("__n")).select(*group, *derived, "__n")
    else:
        counted = df.select(*group, *derived).groupBy(*group, *sort_names, "__entry").agg(F.count(F.lit(1)).alias("__n"))
    item = F.struct(*[F.col(n) for n in sort_names], F.col("__entry").alias("__e"), F.col("__n").alias("__c"))
    collected = counted.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.when(F.col("__entry").isNotNull(), item))).alias("__items"),
        F.sum("__n").alias("__rows"))
    run = lambda it: F.concat(F.repeat(F.concat(it["__e"], F.lit(sep)), (it["__c"] - 1).cast("int")), it["__e"])
    out = collected.select(
        *group,
        F.when(F.size("__items") > 0, F.array_join(F.transform("__items", run), sep)).alias(list_col),
        F.aggregate("__items", F.lit(0).cast("long"), lambda acc, it: acc + it["__c"]).alias("__cnt"),
        F.col("__rows"))
    out = out.withColumnRenamed("__cnt", count_col) if count_col else out.drop("__cnt")
    return out.withColumnRenamed("__rows", rows_col) if rows_col else out.drop("__rows")
