"""Releasing the billing extract for analysis by others, coarsened until nobody stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrecon.session import work_dir

#: What describes a row, ever more coarsely: the unit of the submission date, and whether the procedure is told.
LEVELS = (("month", True), ("year", True), ("year", False))


def deidentified_extract(extract: DataFrame, k: int = 11) -> DataFrame:
    """The rows that can be released, each at the finest level at which it hides among others.

    Rows that agree in submission date, procedure code and payer group are released together if there are at least ``k``
    and their diagnoses differ, so that no combination singles a test out or gives its diagnosis away. The others
    are described more coarsely and grouped again; what is left after the last level is withheld. No id, name or finer
    date is released. NULL is a value like others.
    """
    work_dir(extract.sparkSession)
    waiting = extract.select("submitted_date", "cpt_code", "payer_group", "diagnosis_code", "advice_list").checkpoint()
    released = []
    for level, (unit, with_procedure) in enumerate(LEVELS, 1):
        rows = waiting.withColumns({"level": F.lit(level), "submitted_from": F.trunc(F.col("submitted_date").cast("date"), unit),
                                    "told": F.col("cpt_code") if with_procedure else F.lit(None).cast("string")})
        known = ["submitted_from", "told", "payer_group"]
        differ = (F.min("diagnosis_code") < F.max("diagnosis_code")) | F.count("diagnosis_code").between(1, F.count("*") - 1)
        groups = (rows.groupBy(*[F.col(c).alias(f"of_{c}") for c in known])
                  .agg(F.count("*").alias("rows"), F.coalesce(differ, F.lit(False)).alias("differ"))
                  .select(*[f"of_{c}" for c in known], ((F.col("rows") >= k) & F.col("differ")).alias("hidden")))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in known])
        # Written, so that the next level doesn't group all earlier ones again.
        rows = rows.join(groups, same).drop(*[f"of_{c}" for c in known]).checkpoint()
        released.append(rows.where("hidden").select("level", "submitted_from", F.col("told").alias("cpt_code"), "payer_group",
                                                    "diagnosis_code", "advice_list"))
        waiting = rows.where("NOT hidden").select(waiting.columns)
    return reduce(DataFrame.unionByName, released)
