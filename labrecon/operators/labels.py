"""Unambiguous labels for dimension rows.

A row is labelled by its name, with ' (code)' appended when several
entities of the dimension share the name (compared in folded form). Counts
are a two-phase hash aggregate per folded name joined back, rather than a
window, so a name shared by a large share of a dimension is never gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.functions.names import unique_label
from labrecon.functions.text import fold


def name_counts(named: DataFrame, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """``name`` (folded) and ``entities`` (distinct ids) for every non-NULL name."""
    return (named.filter(F.col(name_col).isNotNull())
            .select(F.col(id_col).alias("__id"), fold(name_col).alias("name"))
            .distinct()
            .groupBy("name").agg(F.count("__id").alias("entities")))


def label_rows(named: DataFrame, id_col: str = "id", name_col: str = "name", code_col: str = "code",
               label_col: str = "label") -> DataFrame:
    """Add ``label_col`` to every row of ``named`` (one row per entity)."""
    counts = name_counts(named, id_col, name_col).select(F.col("name").alias("__folded"), "entities")
    keyed = named.withColumn("__folded", fold(name_col))
    joined = keyed.join(counts, "__folded", "left")
    shared = F.coalesce(F.col("entities"), F.lit(0)) > 1
    return joined.withColumn(label_col, unique_label(F.col(name_col), F.col(code_col), shared)).drop(
        "__folded", "entities")
