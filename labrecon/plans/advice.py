"""Remittance advice codes: validation, enrichment, latest advice per key and per-remittance lists.

Advice attaches to a lab test through the charge key of the posting it was
given on, so a re-bill inherits the advice of its predecessor. The advice
list reported for a test covers its latest advice's whole remittance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.functions.text import fold, is_blank, without_spaces
from labrecon.functions.types import PAYMENT
from labrecon.operators.joins import left_join_non_null
from labrecon.operators.lists import ordered_list
from labrecon.operators.topn import latest_per_key
from labrecon.plans.ledger import charge_keys, dedup_postings

ENRICHED_COLUMNS = ("charge_key", "transaction_id", "remittance_id", "code", "sequence", "post_date", "type_id")

# Advice list shown for a payment that has no advice codes ("payment without advice").
PAYMENT_WITHOUT_ADVICE = "PWA"


def valid_advices(remit_advices: DataFrame) -> DataFrame:
    """Drop advice rows whose code is NULL, '' or blank-only; repeats stay."""
    return remit_advices.filter(F.col("code").isNotNull() & ~is_blank("code"))


def enriched_advices(remit_advices: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid advices with their posting's charge key, date and type; advices without a posting drop out."""
    postings = lines.select(F.col("transaction_id").alias("p_id"), "charge_key", "post_date", "type_id")
    valid = valid_advices(remit_advices)
    return valid.join(postings, valid["transactiondetailid"] == postings["p_id"], "inner").select(
        "charge_key", F.col("transactiondetailid").alias("transaction_id"),
        F.col("claimtransactionremittanceid").alias("remittance_id"), "code", "sequence", "post_date", "type_id")


def ledger_advices(remit_advices: DataFrame, postings: DataFrame, lab_charges: DataFrame,
                   lab_companies: DataFrame) -> DataFrame:
    """The rows of ``enriched_advices`` straight from the source tables: only advised postings look up their charge."""
    keys = charge_keys(lab_charges, lab_companies, folded=True)
    return left_join_non_null(charged_advices(remit_advices, postings), keys, "on_charge", "charge_id").select(
        F.coalesce("charge_key", F.lit("")).alias("charge_key"), *ENRICHED_COLUMNS[1:])


def charged_advices(remit_advices: DataFrame, postings: DataFrame) -> DataFrame:
    """Valid advices whose posting exists, with its date, type and charge (``on_charge``, as the posting refers to it)."""
    posted = dedup_postings(postings.select(F.col("id"), F.col("transactionid").alias("on_charge"), "type", "postdate"))
    return valid_advices(remit_advices).join(posted, F.col("transactiondetailid") == F.col("id")).select(
        F.col("transactiondetailid").alias("transaction_id"), F.col("claimtransactionremittanceid").alias("remittance_id"),
        "code", "sequence", F.col("postdate").alias("post_date"), F.col("type").alias("type_id"), "on_charge")


def latest_by_charge(charged: DataFrame) -> DataFrame:
    """``transactionid, advice``: each charge's latest advice. A charge key's highest ``advice`` is its ``latest_advice``.

    ``advice`` holds ``transaction_id``, ``remittance_id`` and ``post_date``. The order within a posting is settled
    here, since a posting belongs to one charge.
    """
    order = F.struct("transaction_id", fold("code").alias("folded"), "sequence", "code", "remittance_id", "post_date")
    return charged.groupBy(F.col("on_charge").alias("transactionid")).agg(F.max(order).alias("latest")).select(
        "transactionid", F.struct("latest.transaction_id", "latest.remittance_id", "latest.post_date").alias("advice"))


def posted_advices(remit_advices: DataFrame, postings: DataFrame) -> DataFrame:
    """Valid advices whose posting exists, without the posting's fields: enough for lists and counts of codes."""
    return (valid_advices(remit_advices).join(postings.select(F.col("id").alias("transactiondetailid")), "transactiondetailid", "left_semi")
            .select(F.col("transactiondetailid").alias("transaction_id"),
                    F.col("claimtransactionremittanceid").alias("remittance_id"), "code"))


def latest_advice(enriched: DataFrame) -> DataFrame:
    """Per charge key, the advice with the highest posting id, then code, then sequence (NULL lowest).

    Rows still tied after the code as spelled can differ only in their
    remittance id; the known, higher remittance id wins so that the choice
    is deterministic.
    """
    return latest_per_key(enriched, ["charge_key"], [
        F.col("transaction_id").desc(), fold("code").desc(), F.col("sequence").desc_nulls_last(),
        F.col("code").desc(), F.col("remittance_id").desc_nulls_last()]).select(*ENRICHED_COLUMNS)


def advice_lists(enriched: DataFrame) -> DataFrame:
    """Per non-NULL remittance: all its codes, sorted, spaces removed, joined by ';'.

    Codes sort by their comparison form, then as spelled, before spaces are
    removed ('PR 2' precedes 'PR1'); equal codes and repeated rows stay.
    """
    return ordered_list(enriched.filter(F.col("remittance_id").isNotNull()), ["remittance_id"],
                        without_spaces("code"), [fold("code"), F.col("code")],
                        list_col="advice_list", count_col="advice_count", of="code")


def normalized_advice_codes(remit_advices: DataFrame) -> DataFrame:
    """Each distinct non-NULL code spelling, its space-free form and how many rows carry it."""
    return (remit_advices.filter(F.col("code").isNotNull()).groupBy("code")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("code", without_spaces("code").alias("code_nospace"), "row_count"))


def attach_advice_lists(latest: DataFrame, lists: DataFrame) -> DataFrame:
    """Add the ``advice_list`` of each winning line's remittance. A payment without codes reports 'PWA'."""
    joined = left_join_non_null(latest, lists.select(F.col("remittance_id").alias("r_id"), "advice_list"), "remittance_id", "r_id")
    missing = F.col("advice_list").isNull() | (F.col("advice_list") == "")
    return joined.withColumn("advice_list", F.when((F.col("type_id") == PAYMENT) & missing, F.lit(PAYMENT_WITHOUT_ADVICE))
                             .otherwise(F.col("advice_list")))
