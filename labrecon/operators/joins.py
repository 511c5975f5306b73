"""Join helpers.

``left_join_non_null`` keeps NULL join keys, which can never match, from all
hashing to one partition. How a side is joined is left to the planner and to
adaptive execution, which broadcast on measured sizes and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_non_null(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with NULL keys spread over all partitions.

    A NULL key can never match, but a plain join hashes every NULL-key row to
    the same partition. Here the join key of such a row is replaced by a
    hash of its first column, an id, and a flag keeps it from matching, so the rows
    spread evenly and the input is read and shuffled once. ``right`` must not share
    column names with ``left`` other than through ``right_key``; the right
    key column is dropped from the result.
    """
    right_cols = [c for c in right.columns if c != right_key]
    key_type = left.schema[left_key].dataType
    salt = F.xxhash64(F.col(f"`{left.columns[0]}`")).cast(key_type)
    lhs = left.withColumns({"__jn": F.col(left_key).isNull(), "__jk": F.coalesce(F.col(left_key), salt)})
    rhs = right.withColumns({"__rn": F.lit(False), "__rk": F.col(right_key).cast(key_type)})
    joined = lhs.join(rhs, (lhs["__jn"] == rhs["__rn"]) & (lhs["__jk"] == rhs["__rk"]), "left")
    return joined.select(*[lhs[c] for c in left.columns], *[rhs[c] for c in right_cols])
