"""Diagnosis list rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Diagnosis lists are cut to this many characters, as the billing system stores them.
DX_LIST_MAX_CHARS = 1000


def primary_code(dx_list: Column) -> Column:
    """Text of a diagnosis list before its first ';' (all of it when there is none)."""
    return F.substring_index(dx_list, ";", 1)
