"""Source validation and quarantine of ledger postings that cannot be tied to a charge or claim."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.operators.joins import left_join_non_null
from labrecon.plans.ledger import dedup_postings
from labrecon.sources.schemas import BILLING_SCHEMAS
from labrecon.sources.tables import BillingTables

# Tables whose first column is an entity id that should be unique.
KEYED_TABLES = ("postings", "lab_charges", "claims", "payers", "financial_classes", "lab_companies",
                "client_accounts", "providers")

# (table, referencing column, target table, target column) of every declared reference.
REFERENCES = (
    ("postings", "transactionid", "lab_charges", "id"),
    ("postings", "claimid", "claims", "id"),
    ("charge_dx", "transactionid", "lab_charges", "id"),
    ("lab_charges", "performinglabid", "lab_companies", "id"),
    ("lab_charges", "clientid", "client_accounts", "id"),
    ("lab_charges", "providerid", "providers", "id"),
    ("claims", "payerid", "payers", "id"),
    ("payers", "financialclassid", "financial_classes", "id"),
    ("remit_advices", "transactiondetailid", "postings", "id"),
)


def source_quality_report(t: BillingTables) -> DataFrame:
    """One row per (table, check): NULL keys, repeated keys and dangling references, with table sizes.

    Each table is read once. A row names its own id and those it refers to; all are counted by entity and id, which
    combines before the shuffle. An id that is referred to but names no row is dangling.
    """
    named = []
    for table, df in t.as_dict().items():
        own = F.struct(F.lit(table).alias("entity"), F.col(BILLING_SCHEMAS[table].fieldNames()[0]).alias("id"), F.lit(0).alias("use"))
        refers = [F.struct(F.lit(target).alias("entity"), F.col(column).alias("id"), F.lit(use).alias("use"))
                  for use, (source, column, target, _) in enumerate(REFERENCES, 1) if source == table]
        named.append(df.select(F.inline(F.array(own, *refers))))
    uses = [F.count_if(F.col("use") == use).alias(f"n{use}") for use in range(len(REFERENCES) + 1)]
    ids = reduce(DataFrame.unionByName, named).groupBy("entity", "id").agg(*uses)
    known = F.col("id").isNotNull()
    per_entity = ids.groupBy("entity").agg(
        F.sum("n0").alias("total_rows"), F.sum(F.when(~known, F.col("n0"))).alias("null_key"),
        F.sum(F.when(known & (F.col("n0") > 1), F.col("n0"))).alias("repeated_key"),
        *[F.sum(F.when(known & (F.col("n0") == 0), F.col(f"n{use}"))).alias(f"d{use}") for use in range(1, len(REFERENCES) + 1)])
    # One row for each table.
    found = per_entity.agg(F.map_from_entries(F.collect_list(F.struct("entity", F.struct(*per_entity.columns)))).alias("found"))
    count = lambda entity, name: F.coalesce(F.col("found")[entity][name], F.lit(0)).alias("bad_rows")
    checks = [(table, check, count(table, check)) for table in BILLING_SCHEMAS
              for check in ("null_key", "repeated_key") if check == "null_key" or table in KEYED_TABLES]
    checks += [(source, f"dangling_{column}", count(target, f"d{use}")) for use, (source, column, target, _) in enumerate(REFERENCES, 1)]
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), bad, count(table, "total_rows").alias("total_rows"))
            for table, check, bad in checks]
    return found.select(F.inline(F.array(*rows)))


def orphan_postings(postings: DataFrame, lab_charges: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct postings that cannot be tied to a charge or claim, one row per applicable reason."""
    ledger = dedup_postings(postings)
    charge_ids = lab_charges.select(F.col("id").alias("c_ref"), F.lit(True).alias("charge_known")).distinct()
    claim_ids = claims.select(F.col("id").alias("k_ref"), F.lit(True).alias("claim_known")).distinct()
    marked = left_join_non_null(left_join_non_null(ledger, charge_ids, "transactionid", "c_ref"),
                                claim_ids, "claimid", "k_ref")
    reasons = F.filter(F.array(
        F.when(F.col("transactionid").isNull(), F.lit("no_charge")),
        F.when(F.col("transactionid").isNotNull() & F.col("charge_known").isNull(), F.lit("unknown_charge")),
        F.when(F.col("claimid").isNull(), F.lit("no_claim")),
        F.when(F.col("claimid").isNotNull() & F.col("claim_known").isNull(), F.lit("unknown_claim"))),
        lambda r: r.isNotNull())
    return marked.select("id", F.explode(reasons).alias("reason"), "transactionid", "claimid", "type", "postdate")


def clean_postings(postings: DataFrame, orphans: DataFrame) -> DataFrame:
    """Distinct postings tied to a known charge and a known claim: those not among the ``orphans``."""
    return dedup_postings(postings).join(orphans, "id", "left_anti")
