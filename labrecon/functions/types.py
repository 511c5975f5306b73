"""Posting type codes and the billing rules' tests on them.

Ledger type 1 is a charge, 3 a payer payment and 5 a remittance. The billing
rules search the text of a charge's type history, so by default a type
"contains" a digit when its two-character code contains it: 13 and 30..39
count as payments, 15, 25 and 50..59 as remittances, and a type too wide for
two characters ('*') as neither. ``exact_types`` compares with 3 and 5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHARGE = 1
PAYMENT = 3
REMITTANCE = 5


def type_code(type_col: Column) -> Column:
    """Two-character text code of a type: its decimal text, '*' when wider; NULL for NULL."""
    text = type_col.cast("string")
    return F.when(type_col.isNull(), F.lit(None)).when(F.length(text) <= 2, text).otherwise(F.lit("*"))


def type_contains(type_col: Column, digit: int) -> Column:
    """Whether the type's two-character code contains ``digit`` (NULL type gives false)."""
    return F.coalesce(type_col.between(-9, 99) & F.contains(type_col.cast("string"), F.lit(str(digit))),
                      F.lit(False))


def is_payment_type(type_col: Column, exact_types: bool = False) -> Column:
    return F.coalesce(type_col == PAYMENT, F.lit(False)) if exact_types else type_contains(type_col, PAYMENT)


def is_remittance_type(type_col: Column, exact_types: bool = False) -> Column:
    return (F.coalesce(type_col == REMITTANCE, F.lit(False)) if exact_types
            else type_contains(type_col, REMITTANCE))
