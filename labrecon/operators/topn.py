"""Top-n rows per key.

Expressed as ``row_number()`` over a key window followed by a filter, which
Catalyst plans as a ``WindowGroupLimit`` on both sides of the shuffle: every
map task keeps at most ``n`` rows per key before anything is exchanged, so a
key holding a large share of all rows (orphan postings on key '') costs no
more to shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each key group under ``order``.

    ``rank_col`` names an output column with the 1-based rank; without it the
    rank is dropped.
    """
    name = rank_col or "__rank"
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(window)).filter(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The single first row of each key group under ``order`` (give descending columns for "latest")."""
    return top_n_per_key(df, keys, order, 1)
