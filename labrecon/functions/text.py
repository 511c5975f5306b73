"""Text comparison rules of the billing database.

The source database compares strings ignoring case and trailing blanks.
Grouping, joining and ordering keys therefore use :func:`fold` (lower case,
trailing U+0020 removed); outputs keep each row's own spelling unless a
job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(col: Column | str) -> Column:
    """Comparison form of a string: lower-cased, trailing blanks removed."""
    return F.lower(F.rtrim(F.col(col) if isinstance(col, str) else col))


def is_blank(col: Column | str) -> Column:
    """True for '' and blank-only strings; NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c) == F.lit("")


def without_spaces(col: Column | str) -> Column:
    """Remove every space character (U+0020); other characters and case stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(" "), F.lit(""))


def code_normal_form(col: Column | str) -> Column:
    """Advice code identity for counting: upper-cased with every space removed."""
    return F.upper(without_spaces(col))
