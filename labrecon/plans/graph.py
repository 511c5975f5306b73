"""Lab tests paid together: charge keys connected through shared remittances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.operators.components import connected_components
from labrecon.operators.joins import left_join_non_null
from labrecon.plans.advice import valid_advices
from labrecon.plans.ledger import charge_keys


def charge_remittances(remit_advices: DataFrame, postings: DataFrame) -> DataFrame:
    """``remittance_id, transactionid``: the distinct remittances that have advice on each charge's postings.

    Copies of a posting fall together with its other advices, so tasks that read the ledger hold none of it.
    """
    advised = (valid_advices(remit_advices).where("claimtransactionremittanceid IS NOT NULL")
               .select("transactiondetailid", F.col("claimtransactionremittanceid").alias("remittance_id")))
    return (advised.join(postings.select("id", "transactionid"), F.col("transactiondetailid") == F.col("id"))
            .select("remittance_id", "transactionid").distinct())


def remittance_linked_keys(remit_advices: DataFrame, postings: DataFrame, lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    """``charge_key, group_key, group_size`` for each key with advice on a known remittance.

    Two keys are linked when one remittance carries advice for both; groups
    follow links transitively and are named by their smallest key.
    """
    keys = charge_keys(lab_charges, lab_companies, folded=True)
    edges = left_join_non_null(charge_remittances(remit_advices, postings), keys, "transactionid", "charge_id").select(
        F.coalesce("charge_key", F.lit("")).alias("charge_key"), "remittance_id")
    comps = connected_components(edges, "charge_key", "remittance_id")
    return comps.select("charge_key", F.col("component").alias("group_key"),
                        F.col("component_size").alias("group_size"))
