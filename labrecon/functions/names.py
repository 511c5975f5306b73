"""Display names and unambiguous labels of payers, clients and providers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payer_name(long_name: Column, name: Column) -> Column:
    """The long name when present (even '' or blank), else the short name."""
    return F.coalesce(long_name, name)


def person_name(*parts: Column) -> Column:
    """Join the name parts that are not NULL and not empty after trailing-blank removal.

    Each kept part is used as spelled and followed by one space; trailing
    blanks of the whole are removed. No kept part gives '' (never NULL).
    """
    kept = [F.when(F.rtrim(p) != F.lit(""), F.concat(p, F.lit(" "))).otherwise(F.lit("")) for p in parts]
    return F.rtrim(F.concat(*kept))


def unique_label(name: Column, code: Column, shared: Column) -> Column:
    """``name (code)`` when the name is shared by several entities, else ``name``.

    A NULL name gives NULL; a NULL code inside the suffix gives ' ()'.
    """
    return (F.when(name.isNull(), F.lit(None))
            .when(shared, F.concat(name, F.lit(" ("), F.coalesce(code, F.lit("")), F.lit(")")))
            .otherwise(name))
