"""Why each lab charge is or isn't in the billing extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.functions.text import fold
from labrecon.functions.types import CHARGE
from labrecon.plans.ledger import dedup_postings
from labrecon.plans.reports import keyed_charges


def extract_coverage(lab_charges: DataFrame, lab_companies: DataFrame, postings: DataFrame, latest: DataFrame) -> DataFrame:
    """``charge_id, outcome, extract_charge_id, charged`` for every charge.

    ``latest`` has the newest billable line of each charge key. The outcome is 'not_billed' (the key has none), 'no_payer'
    (its claim names no payer), 'extracted' (it is this charge's own), 'rebilled' (a later charge of the same test stands
    in) or 'merged' (another test with the same key, or a posting without a charge, hides this one).
    """
    test = F.struct(fold("labtestidentifier").alias("test_id"), fold("lab_name").alias("lab"), F.col("procedureid").alias("procedure"))
    charges = keyed_charges(lab_charges, lab_companies).select(F.col("id").alias("charge_id"), "charge_key", test.alias("test"))
    billed = (dedup_postings(postings.select("id", "transactionid", "type", "amount")).where(F.col("type") == CHARGE)
              .groupBy(F.col("transactionid").alias("billed_id")).agg(F.sum("amount").cast("decimal(29,4)").alias("charged")))
    # One row per key, with the test of the charge that represents it.
    winners = latest.select(F.col("charge_key").alias("key"), F.col("charge_id").alias("winner_id"), "payer_id").join(
        charges.select(F.col("charge_id").alias("w_id"), F.col("test").alias("winner_test")), F.col("winner_id") == F.col("w_id"), "left")
    joined = (charges.join(winners, F.col("charge_key") == F.col("key"), "left")
              .join(billed, F.col("charge_id") == F.col("billed_id"), "left"))
    outcome = (F.when(F.col("key").isNull(), "not_billed").when(F.col("payer_id").isNull(), "no_payer")
               .when(F.col("winner_id") == F.col("charge_id"), "extracted")
               .when(F.col("winner_id").isNotNull() & F.col("winner_test").eqNullSafe(F.col("test")), "rebilled").otherwise("merged"))
    return joined.select("charge_id", outcome.alias("outcome"), F.when(F.col("payer_id").isNotNull(), F.col("winner_id")).alias("extract_charge_id"), "charged")
