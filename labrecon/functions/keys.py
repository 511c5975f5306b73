"""The charge key: the business key that ties re-bills of one lab test together.

It concatenates the lab test identifier, the performing lab's long name and
the procedure number without separator. A NULL part (or a missing charge or
lab) contributes '', so the key is never NULL and distinct triples can
collide (('F1', none, 1) and ('F', none, 11) both give 'F11'); this is the
billing system's definition and is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labrecon.functions.text import fold


def charge_key_raw(test_id: Column, lab_name: Column, procedure_id: Column) -> Column:
    """The key as spelled: parts concatenated, NULL parts skipped."""
    return F.concat_ws("", test_id, lab_name, procedure_id.cast("string"))


def charge_key(test_id: Column, lab_name: Column, procedure_id: Column) -> Column:
    """The key in comparison form (lower case, no trailing blanks)."""
    return fold(charge_key_raw(test_id, lab_name, procedure_id))
