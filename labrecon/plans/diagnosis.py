"""Diagnosis lists and the primary diagnosis of a charge.

A charge's diagnosis list joins its non-NULL codes ordered by sequence (NULL
first), ties by comparison form then spelling, with ';', cut to 1000
characters. Every entry after the first adds at least its ';', so nothing but
the ';' after the 1000th entry can still come before the cut. The list is built
from 1000 entries, which Spark picks per map task before the shuffle, and the
code count, which uses all rows, tells whether that ';' follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.functions.diagnosis import DX_LIST_MAX_CHARS, primary_code
from labrecon.functions.text import fold
from labrecon.operators.topn import latest_per_key, top_n_per_key

def _dx_order() -> list:
    return [F.col("sequence").asc_nulls_first(), fold("dxcode").asc(), F.col("dxcode").asc()]


def diagnosis_lists(charge_dx: DataFrame) -> DataFrame:
    """``charge_id, dx_list, dx_count`` for every charge id present in ``charge_dx``."""
    coded = charge_dx.filter(F.col("dxcode").isNotNull())
    head = top_n_per_key(coded, ["transactionid"], _dx_order(), DX_LIST_MAX_CHARS, rank_col="rank")
    lists = head.groupBy("transactionid").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "dxcode"))),
                                 lambda it: it["dxcode"]), ";").alias("joined"))
    counts = charge_dx.groupBy("transactionid").agg(F.count("dxcode").alias("dx_count"))
    return counts.join(lists, "transactionid", "left").select(
        F.col("transactionid").alias("charge_id"),
        F.substring(F.concat("joined", F.when(F.col("dx_count") > DX_LIST_MAX_CHARS, ";").otherwise("")), 1, DX_LIST_MAX_CHARS)
        .alias("dx_list"), "dx_count")


def primary_diagnoses(charge_dx: DataFrame) -> DataFrame:
    """``charge_id, diagnosis_code``: the first non-NULL code, cut at ';' (and at the list length)."""
    first = latest_per_key(charge_dx, ["transactionid"], [F.col("dxcode").isNull().asc(), *_dx_order()])
    return first.select(F.col("transactionid").alias("charge_id"),
                        primary_code(F.substring("dxcode", 1, DX_LIST_MAX_CHARS)).alias("diagnosis_code"))


def attach_diagnosis(latest: DataFrame, primaries: DataFrame) -> DataFrame:
    """Add the winning charge's primary diagnosis; it follows the charge, not the key."""
    dx = primaries.select(F.col("charge_id").alias("dx_charge"), "diagnosis_code")
    return latest.join(dx, latest["charge_id"] == dx["dx_charge"], "left").drop("dx_charge")
