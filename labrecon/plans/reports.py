"""Reports over the ledger, the charges, the advices and the billing extract.

All are grouped aggregates planned as two-phase hash aggregates (map-side
combine, then a shuffle on the group key), so hot groups such as one
standing-order charge or one dominant payer are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labrecon.functions.keys import charge_key
from labrecon.functions.text import code_normal_form, fold
from labrecon.functions.types import CHARGE, PAYMENT, REMITTANCE
from labrecon.operators.joins import left_join_non_null
from labrecon.operators.topn import top_n_per_key
from labrecon.plans.advice import PAYMENT_WITHOUT_ADVICE
from labrecon.plans.ledger import dedup_postings

SECONDS_PER_DAY = 86_400


def month_of(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(ts.cast("date"), "month")


def _sum_where(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# -- ledger ---------------------------------------------------------------------------------------

def charge_balances(postings: DataFrame) -> DataFrame:
    """Per referenced charge id: postings, balance, charged and paid totals, first and last post."""
    p = dedup_postings(postings).filter(F.col("transactionid").isNotNull())
    return p.groupBy(F.col("transactionid").alias("charge_id")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("amount").alias("balance"),
        _sum_where(F.col("type") == CHARGE, F.col("amount")).alias("charged"),
        _sum_where(F.col("type") == PAYMENT, F.col("amount")).alias("paid"),
        F.min("postdate").alias("first_post"), F.max("postdate").alias("last_post"))


def posting_type_summary(postings: DataFrame) -> DataFrame:
    """Per posting type (NULL its own row): postings, total amount, negative postings, date range."""
    return dedup_postings(postings).groupBy("type").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("total_amount"),
        _count_where(F.col("amount") < 0).alias("negative_postings"),
        F.min("postdate").alias("first_post"), F.max("postdate").alias("last_post"))


def payments_by_payer_month(payments: DataFrame) -> DataFrame:
    """Per payer and calendar month of the post date: payments and the amount paid (positive)."""
    return payments.groupBy("payer_id", month_of(F.col("post_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), (-F.sum("amount")).alias("paid_amount"))


def _per_claim(postings: DataFrame) -> DataFrame:
    """Totals of each claim's distinct postings.

    Copies of a posting share its claim and charge. Once a claim's postings are sorted by both, each one that starts
    a new posting or charge shows by its neighbour, so no task has to remember which it has seen.
    """
    by_claim = Window.partitionBy("claimid").orderBy("transactionid", "id")
    starts = lambda c: (F.row_number().over(by_claim) == 1) | ~F.lag(c).over(by_claim).eqNullSafe(F.col(c))
    p = (postings.filter(F.col("claimid").isNotNull())
         .withColumns({"new_posting": starts("id"), "new_charge": starts("transactionid") & F.col("transactionid").isNotNull()})
         .filter("new_posting"))
    return p.groupBy(F.col("claimid").alias("claim_ref")).agg(
        F.count(F.lit(1)).alias("postings"), F.count_if("new_charge").alias("charges"),
        _sum_where(F.col("type") == CHARGE, F.col("amount")).alias("charged"),
        _sum_where(F.col("type") == PAYMENT, F.col("amount")).alias("paid"),
        F.coalesce(F.bool_or(F.col("type") == REMITTANCE), F.lit(False)).alias("remitted"),
        F.max("postdate").alias("last_post"))


def unremitted_claims(postings: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims that postings reference and no type-5 posting references, with payer and last activity."""
    per = _per_claim(postings).filter(~F.col("remitted"))
    return per.join(claims, per["claim_ref"] == claims["id"], "inner").select(
        F.col("id").alias("claim_id"), F.col("payerid").alias("payer_id"),
        F.col("submitteddate").alias("submitted_date"), "postings", "last_post")


def claim_summaries(claims: DataFrame, postings: DataFrame) -> DataFrame:
    """Every claim with its postings, charges, charged and paid totals and whether it was remitted."""
    per = _per_claim(postings)
    out = claims.join(per, claims["id"] == per["claim_ref"], "left")
    return out.select(F.col("id").alias("claim_id"), F.col("payerid").alias("payer_id"),
                      F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                      F.coalesce("charges", F.lit(0)).cast("long").alias("charges"),
                      "charged", "paid", F.coalesce("remitted", F.lit(False)).alias("remitted"))


def monthly_lab_volume(lab_charges: DataFrame, postings: DataFrame) -> DataFrame:
    """Per performing lab and service month: charges, and the amount of their charge postings."""
    billed = (dedup_postings(postings).filter((F.col("type") == CHARGE) & F.col("transactionid").isNotNull())
              .groupBy(F.col("transactionid").alias("b_charge")).agg(F.sum("amount").alias("billed")))
    charges = lab_charges.select("id", "performinglabid", month_of(F.col("servicedate")).alias("month"))
    joined = charges.join(billed, charges["id"] == billed["b_charge"], "left")
    return joined.groupBy("performinglabid", "month").agg(
        F.count(F.lit(1)).alias("charges"),
        F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(29,4)").alias("billed_amount"))


# -- charges --------------------------------------------------------------------------------------

def keyed_charges(lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    """Charges with their ``lab_name`` and ``charge_key``."""
    labs = lab_companies.select(F.col("id").alias("lab_id"), F.col("longname").alias("lab_name"))
    keyed = left_join_non_null(lab_charges, labs, "performinglabid", "lab_id")
    return keyed.withColumn("charge_key", charge_key(F.col("labtestidentifier"), F.col("lab_name"),
                                                      F.col("procedureid")))


def rebill_groups(lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    """Charge keys held by two or more charges, with their first and last charge and service date."""
    return (keyed_charges(lab_charges, lab_companies).groupBy("charge_key").agg(
        F.count(F.lit(1)).alias("charges"), F.min("id").alias("first_charge_id"),
        F.max("id").alias("last_charge_id"), F.min("servicedate").alias("first_service"),
        F.max("servicedate").alias("last_service"))
        .filter(F.col("charges") >= 2))


def key_collisions(lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    """Charge keys whose charges carry two or more distinct (test id, lab, procedure) triples."""
    keyed = keyed_charges(lab_charges, lab_companies)
    triple = F.struct(fold("labtestidentifier"), fold("lab_name"), F.col("procedureid"))
    return (keyed.groupBy("charge_key").agg(F.count_distinct(triple).alias("triples"),
                                            F.count(F.lit(1)).alias("charges"))
            .filter(F.col("triples") >= 2))


def client_monthly_volume(lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    """Per client and service month: charges, distinct lab tests and distinct ordering providers."""
    keyed = keyed_charges(lab_charges, lab_companies)
    return keyed.groupBy(F.col("clientid").alias("client_id"), month_of(F.col("servicedate")).alias("month")).agg(
        F.count(F.lit(1)).alias("charges"), F.count_distinct("charge_key").alias("tests"),
        F.count_distinct("providerid").alias("providers"))


def approx_distinct_tests_per_client(lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    """Per client: the number of charges and of distinct charge keys.

    Small counts must be exact, which a sketch cannot promise. Charges are first counted per
    client and key, so a large client's keys are spread over all tasks before they are added up.
    """
    keyed = keyed_charges(lab_charges, lab_companies)
    per_key = keyed.groupBy(F.col("clientid").alias("client_id"), "charge_key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("client_id").agg(F.sum("n").alias("charges"), F.count("charge_key").alias("tests"))


def diagnosis_frequency(primaries: DataFrame) -> DataFrame:
    """Charges per primary diagnosis code (folded); NULL primaries form no row."""
    return (primaries.filter(F.col("diagnosis_code").isNotNull())
            .groupBy(fold("diagnosis_code").alias("code")).agg(F.count(F.lit(1)).alias("charges")))


# -- advices --------------------------------------------------------------------------------------

def advice_code_counts(enriched: DataFrame) -> DataFrame:
    """Per normal-form code: advice rows, distinct remittances and distinct postings."""
    return enriched.groupBy(code_normal_form("code").alias("code")).agg(
        F.count(F.lit(1)).alias("advice_rows"), F.count_distinct("remittance_id").alias("remittances"),
        F.count_distinct("transaction_id").alias("postings"))


def enriched_with_payer(remit_advices: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid advices joined to their posting's line, keeping the line's claim payer."""
    from labrecon.plans.advice import valid_advices
    postings = lines.select(F.col("transaction_id").alias("p_id"), "payer_id")
    valid = valid_advices(remit_advices)
    return valid.join(postings, valid["transactiondetailid"] == postings["p_id"], "inner").select(
        "payer_id", "code")


def advice_codes_by_payer(advices_with_payer: DataFrame) -> DataFrame:
    """Advice rows per payer id (NULL its own group) and normal-form code."""
    return advices_with_payer.groupBy("payer_id", code_normal_form("code").alias("code")).agg(
        F.count(F.lit(1)).alias("advice_rows"))


def top_advice_codes_per_payer(by_payer: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent codes of each payer, ties by code; a top-n report by design."""
    ranked = top_n_per_key(by_payer.filter(F.col("payer_id").isNotNull()), ["payer_id"],
                           [F.col("advice_rows").desc(), F.col("code").asc()], n, rank_col="rank")
    return ranked.select("payer_id", F.col("rank").cast("int").alias("rank"), "code", "advice_rows")


def approx_frequent_advice_codes(enriched: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Codes making up at least ``min_share`` of all valid advice rows, with their counts and share.

    Codes are few, so exact counts per code cost one two-phase aggregate and
    meet any heavy-hitter error bound; the total is a scalar subquery.
    """
    counts = enriched.groupBy(code_normal_form("code").alias("code")).agg(F.count(F.lit(1)).alias("advice_rows"))
    total = enriched.select(F.count(F.lit(1)).alias("n")).scalar()
    return (counts.filter(F.col("advice_rows") >= F.lit(min_share) * total)
            .select("code", "advice_rows", (F.col("advice_rows") / total).cast("double").alias("share")))


# -- the extract ----------------------------------------------------------------------------------

def _lag_days(extract: DataFrame) -> DataFrame:
    lag = F.timestamp_diff("MICROSECOND", F.col("submitted_date"), F.col("remittance_date")) / F.lit(
        SECONDS_PER_DAY * 1_000_000.0)
    return (extract.filter(F.col("submitted_date").isNotNull() & F.col("remittance_date").isNotNull())
            .withColumn("lag_days", lag.cast("double")))


def remittance_lag_by_payer(extract: DataFrame) -> DataFrame:
    """Per payer: count, min, mean and max days from submission to remittance."""
    return _lag_days(extract).groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("lag_days").alias("min_days"),
        F.avg("lag_days").alias("avg_days"), F.max("lag_days").alias("max_days"))


def remittance_lag_quantiles(extract: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per payer group: exact count and approximate median and 90th percentile of the lag (days)."""
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    return (_lag_days(extract).groupBy("payer_group").agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
            .select("payer_group", "row_count", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days")))


def _is_pwa() -> Column:
    return F.coalesce(F.col("advice_list") == PAYMENT_WITHOUT_ADVICE, F.lit(False))


def extract_summary_by_payer_group(extract: DataFrame) -> DataFrame:
    """Per payer group: rows, 'PWA' rows, rows without advice, rows without diagnosis, distinct payers."""
    return extract.groupBy("payer_group").agg(
        F.count(F.lit(1)).alias("row_count"), _count_where(_is_pwa()).alias("pwa_rows"),
        _count_where(F.col("advice_list").isNull()).alias("no_advice_rows"),
        _count_where(F.col("diagnosis_code").isNull()).alias("no_diagnosis_rows"),
        F.count_distinct("payer_id").alias("payers"))


def unremitted_by_client(extract: DataFrame) -> DataFrame:
    """Per client id: its label, rows, 'PWA' rows and rows with a remittance date."""
    return extract.groupBy("client_id").agg(
        F.first("client", ignorenulls=True).alias("client"), F.count(F.lit(1)).alias("row_count"),
        _count_where(_is_pwa()).alias("pwa_rows"),
        _count_where(F.col("remittance_date").isNotNull()).alias("remitted_rows"))


def payer_mix_by_client(extract: DataFrame) -> DataFrame:
    """Rows per (client id, payer group)."""
    return extract.groupBy("client_id", "payer_group").agg(F.count(F.lit(1)).alias("row_count"))


def provider_volume(extract: DataFrame) -> DataFrame:
    """Per provider id: rows, distinct clients and distinct procedure codes (folded)."""
    return extract.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("client_id").alias("clients"),
        F.count_distinct(fold("cpt_code")).alias("cpt_codes"))


def cpt_volume_by_payer_group(extract: DataFrame) -> DataFrame:
    """Rows per folded procedure code and payer group."""
    return extract.groupBy(fold("cpt_code").alias("cpt"), "payer_group").agg(F.count(F.lit(1)).alias("row_count"))


def remittances_by_month(extract: DataFrame) -> DataFrame:
    """Rows and 'PWA' rows per payer group and remittance month."""
    return extract.groupBy("payer_group", month_of(F.col("remittance_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), _count_where(_is_pwa()).alias("pwa_rows"))


# -- open amounts and re-bills --------------------------------------------------------------------

def receivables_aging(claims: DataFrame, postings: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per payer and age since submission: claims with a balance above zero at ``as_of``, and their balances.

    ``as_of`` is a date, by default that of the latest posting. Credits of one claim never offset another.
    """
    day = (F.lit(as_of).cast("date") if as_of else postings.select(F.max("postdate").cast("date")).scalar())
    dated = dedup_postings(postings).where(F.col("postdate").isNull() | (F.col("postdate").cast("date") <= day))
    balances = dated.where("claimid IS NOT NULL").groupBy("claimid").agg(F.sum("amount").alias("balance")).where("balance > 0")
    age = F.date_diff(day, F.col("submitteddate").cast("date"))
    band = (F.when(age.isNull(), "unknown").when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
            .when(age <= 120, "91-120").otherwise("over 120"))
    return (balances.join(claims, F.col("claimid") == F.col("id"))
            .groupBy(F.col("payerid").alias("payer_id"), band.alias("age_band"))
            .agg(F.count("*").alias("claims"), F.sum("balance").cast("decimal(29,4)").alias("open_amount")))


def rebill_latency(lab_charges: DataFrame, lab_companies: DataFrame, postings: DataFrame) -> DataFrame:
    """Per lab test billed more than once: days from its first charge to its last and to its first remittance.

    Dates are reduced per charge before they meet the charge keys; replayed postings change no minimum or maximum.
    """
    dated = lambda kind: F.when(F.col("type") == kind, F.col("postdate"))
    dates = postings.where("transactionid IS NOT NULL").groupBy("transactionid").agg(
        F.min(dated(CHARGE)).alias("first_charge"), F.max(dated(CHARGE)).alias("last_charge"),
        F.min(dated(REMITTANCE)).alias("first_remittance"))
    days = lambda end: F.timestamp_diff("MICROSECOND", F.col("first_charge"), F.col(end)) / (SECONDS_PER_DAY * 1e6)
    return (keyed_charges(lab_charges, lab_companies).select("id", "charge_key")
            .join(dates, F.col("id") == F.col("transactionid"), "left").groupBy("charge_key")
            .agg(F.count("*").alias("charges"), F.min("first_charge").alias("first_charge"),
                 F.max("last_charge").alias("last_charge"), F.min("first_remittance").alias("first_remittance"))
            .where("charges > 1")
            .select("charge_key", "first_charge", "last_charge", "first_remittance",
                    days("last_charge").alias("rebill_days"), days("first_remittance").alias("remittance_days")))
