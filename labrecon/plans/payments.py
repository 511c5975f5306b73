"""What payers pay: on each charge against their usual share, and on each month's claims in the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labrecon.functions.types import CHARGE, PAYMENT
from labrecon.operators.joins import left_join_non_null
from labrecon.operators.medians import exact_medians
from labrecon.plans.ledger import dedup_postings
from labrecon.plans.reports import month_of


def payment_benchmarks(postings: DataFrame, lab_charges: DataFrame, claims: DataFrame) -> DataFrame:
    """Each payer's share of each charge, beside the median share it pays for that procedure.

    A row below its ``usual_share`` was paid less than usual. Reversals reduce what was paid; a charge or payer
    without a positive amount has no row. Procedure codes are compared in upper case without trailing blanks.
    """
    payer = claims.select(F.col("id").alias("k_id"), F.col("payerid").alias("payer_id"))
    money = dedup_postings(postings.select("id", "transactionid", "claimid", "type", "amount")).where(
        F.col("type").isin(CHARGE, PAYMENT) & F.col("transactionid").isNotNull() & F.col("amount").isNotNull())
    # The charged amount counts whatever its claim, so only payments ask for their payer.
    money = money.withColumn("claimid", F.when(F.col("type") == PAYMENT, F.col("claimid")))
    sums = left_join_non_null(money, payer, "claimid", "k_id").groupBy("transactionid", "payer_id").agg(
        F.sum(F.when(F.col("type") == CHARGE, F.col("amount"))).alias("own"),
        (-F.sum(F.when(F.col("type") == PAYMENT, F.col("amount")))).alias("paid"))
    # No more rows for a charge than it has payers.
    whole = sums.withColumn("charged", F.sum("own").over(Window.partitionBy("transactionid")))
    shares = (whole.where("payer_id IS NOT NULL AND charged > 0 AND paid > 0")
              .join(lab_charges.select(F.col("id").alias("charge_id"), F.upper(F.rtrim("cpt")).alias("cpt_code")),
                    F.col("transactionid") == F.col("charge_id"))
              .select("charge_id", "payer_id", "cpt_code", F.col("charged").cast("decimal(29,4)").alias("charged"),
                      F.col("paid").cast("decimal(29,4)").alias("paid"),
                      (F.col("paid").cast("double") / F.col("charged").cast("double")).alias("paid_share")))
    usual = exact_medians(shares, ["payer_id", "cpt_code"], "paid_share").select(
        F.col("payer_id").alias("of_payer"), F.col("cpt_code").alias("of_cpt"), F.col("group_rows").alias("peers"),
        F.col("median").alias("usual_share"))
    return shares.join(usual, (F.col("payer_id") == F.col("of_payer")) & F.col("cpt_code").eqNullSafe(F.col("of_cpt"))).drop("of_payer", "of_cpt")


def collections_forecast(postings: DataFrame, claims: DataFrame, payers: DataFrame, financial_classes: DataFrame) -> DataFrame:
    """What the claims of each payer group and submission month brought in so far, and what they should in the end.

    The amounts collected grow with the months since submission. How much they grew from one month of age to the next,
    over all older cohorts of the group, is applied to the younger ones. Ledger rows are summed up by cohort and age
    first; what follows works on a few rows per cohort.
    """
    groups = payers.select(F.col("id").alias("p_id"), "financialclassid").join(
        financial_classes.select(F.col("id").alias("f_id"), F.col("description").alias("payer_group")),
        F.col("financialclassid") == F.col("f_id"), "left").select("p_id", "payer_group")
    dated = claims.where("submitteddate IS NOT NULL").select("id", "payerid", month_of(F.col("submitteddate")).alias("submitted_month"))
    billed = left_join_non_null(dated, groups, "payerid", "p_id")
    cohort = ["payer_group", "submitted_month"]
    paid = (dedup_postings(postings.select("id", "claimid", "type", "amount", "postdate"))
            .where((F.col("type") == PAYMENT) & F.col("amount").isNotNull() & F.col("postdate").isNotNull())
            .join(billed.withColumnRenamed("id", "k_id"), F.col("claimid") == F.col("k_id"))
            .groupBy(*cohort, month_of(F.col("postdate")).alias("paid_month")).agg((-F.sum("amount")).alias("paid")))
    months = lambda end, start: F.greatest(F.lit(0), F.months_between(end, start).cast("int"))
    # One row per cohort.
    sizes = billed.groupBy(*cohort).agg(F.count("*").alias("claims"), F.lit(0).alias("none"))
    last = paid.select(F.max("paid_month")).scalar()
    sizes = sizes.withColumn("present", F.coalesce(months(last, F.col("submitted_month")), F.lit(0))).drop("none")
    by_age = paid.select(*[F.col(c).alias(f"of_{c}") for c in cohort], months(F.col("paid_month"), F.col("submitted_month")).alias("of_age"), "paid")
    by_age = by_age.groupBy("of_payer_group", "of_submitted_month", "of_age").agg(F.sum("paid").alias("paid"))
    aged = sizes.withColumn("age", F.explode(F.sequence(F.lit(0), "present"))).join(
        by_age, F.col("payer_group").eqNullSafe(F.col("of_payer_group")) & (F.col("submitted_month") == F.col("of_submitted_month"))
        & (F.col("age") == F.col("of_age")), "left")
    by_time = Window.partitionBy(*cohort).orderBy("age")
    grown = aged.select(*cohort, "claims", "present", "age", F.coalesce(F.sum("paid").over(by_time), F.lit(0)).alias("collected"))
    grown = grown.withColumn("next", F.lead("collected").over(by_time))
    growth = grown.groupBy("payer_group", "age").agg(
        F.sum(F.when(F.col("next").isNotNull(), F.col("collected"))).alias("before"), F.sum("next").alias("after"))
    factor = F.when((F.col("before") > 0) & (F.col("after") > 0), F.col("after").cast("double") / F.col("before").cast("double")).otherwise(1.0)
    # A group has one row for each month of age.
    to_come = growth.select(F.col("payer_group").alias("of_group"), F.col("age").alias("of_age"),
                            F.product(factor).over(Window.partitionBy("payer_group").orderBy(F.desc("age"))).alias("factor"))
    now = grown.where("age = present")
    return (now.join(to_come, F.col("payer_group").eqNullSafe(F.col("of_group")) & (F.col("present") == F.col("of_age")))
            .select(*cohort, "claims", F.col("collected").cast("decimal(29,4)").alias("collected"),
                    (F.col("collected").cast("double") * F.col("factor")).alias("expected_total")))
