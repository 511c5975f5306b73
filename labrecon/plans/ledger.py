"""The ledger side of the extract: posting lines, type histories and the billable lines.

A lab test is represented by its newest *billable line*: a charge posting
(type 1), or a payer payment on a charge that was paid but never remitted.
Lines are grouped by the charge key, so re-bills of one test compete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrecon.functions.keys import charge_key, charge_key_raw
from labrecon.functions.types import CHARGE, PAYMENT, REMITTANCE, is_payment_type, is_remittance_type, type_code
from labrecon.operators.joins import left_join_non_null
from labrecon.operators.lists import ordered_list
from labrecon.operators.topn import latest_per_key

LINE_COLUMNS = ("charge_id", "transaction_id", "charge_key", "type_id", "service_date", "charged_amount",
                "cpt_code", "payer_id", "submitted_date", "client_id", "provider_id", "post_date", "amount")

LATEST_COLUMNS = ("charge_key", "charge_id", "transaction_id", "type_id", "post_date", "payer_id",
                  "submitted_date", "cpt_code", "client_id", "provider_id")


def dedup_postings(postings: DataFrame) -> DataFrame:
    """One row per posting id. Rows sharing an id are replayed copies, so any one of them stands."""
    return postings.dropDuplicates(["id"])


def charge_keys(lab_charges: DataFrame, lab_companies: DataFrame, folded: bool = False) -> DataFrame:
    """``charge_id, charge_key`` for every charge; the key as spelled unless ``folded``."""
    keyed = _charges_with_lab(lab_charges, lab_companies)
    make = charge_key if folded else charge_key_raw
    return keyed.select(F.col("id").alias("charge_id"),
                        make(F.col("labtestidentifier"), F.col("lab_name"), F.col("procedureid")).alias("charge_key"))


def _charges_with_lab(lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    labs = lab_companies.select(F.col("id").alias("lab_id"), F.col("longname").alias("lab_name"))
    return left_join_non_null(lab_charges, labs, "performinglabid", "lab_id")


def posting_lines(postings: DataFrame, lab_charges: DataFrame, lab_companies: DataFrame,
                  claims: DataFrame) -> DataFrame:
    """Every distinct posting with its charge, charge key and claim fields; orphans kept.

    A posting without a (known) charge gets charge key '' and NULL charge
    fields; one without a (known) claim gets NULL payer and submitted date.
    """
    charges = line_charges(lab_charges, lab_companies)
    return claimed_lines(left_join_non_null(dedup_postings(postings), charges, "transactionid", "c_id"), claims)


def line_charges(lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    """The fields that a posting line takes from its charge ``c_id``."""
    return _charges_with_lab(lab_charges, lab_companies).select(
        F.col("id").alias("c_id"),
        charge_key(F.col("labtestidentifier"), F.col("lab_name"), F.col("procedureid")).alias("c_key"),
        F.col("servicedate").alias("c_service"), F.col("cpt").alias("c_cpt"),
        F.col("clientid").alias("c_client"), F.col("providerid").alias("c_provider"))


def claimed_lines(with_charge: DataFrame, claims: DataFrame) -> DataFrame:
    """Posting lines from distinct postings that have met their charge."""
    claim_cols = claims.select(F.col("id").alias("k_id"), F.col("payerid").alias("k_payer"),
                               F.col("submitteddate").alias("k_submitted"))
    # The charge id of a line is the matched charge's id, not the posting's reference.
    with_charge = with_charge.withColumn("c_id", F.when(F.col("c_key").isNotNull(), F.col("transactionid")))
    with_claim = left_join_non_null(with_charge, claim_cols, "claimid", "k_id")
    return with_claim.select(
        F.col("c_id").alias("charge_id"),
        F.col("id").alias("transaction_id"),
        F.coalesce(F.col("c_key"), F.lit("")).alias("charge_key"),
        F.col("type").alias("type_id"),
        F.col("c_service").alias("service_date"),
        F.col("amount").alias("charged_amount"),
        F.col("c_cpt").alias("cpt_code"),
        F.col("k_payer").alias("payer_id"),
        F.col("k_submitted").alias("submitted_date"),
        F.col("c_client").alias("client_id"),
        F.col("c_provider").alias("provider_id"),
        F.col("postdate").alias("post_date"),
        F.col("amount").alias("amount"))


def keyed_postings(postings: DataFrame, lab_charges: DataFrame, lab_companies: DataFrame) -> DataFrame:
    """Every distinct posting with its charge key ('' without a known charge), without looking up its claim."""
    posted = dedup_postings(postings.select("id", "transactionid", "type", "amount"))
    keys = charge_keys(lab_charges, lab_companies, folded=True)
    return left_join_non_null(posted, keys, "transactionid", "charge_id").select(
        F.coalesce("charge_key", F.lit("")).alias("charge_key"), F.col("id").alias("transaction_id"), F.col("type").alias("type_id"), "amount")


def claimed_postings(postings: DataFrame, claims: DataFrame) -> DataFrame:
    """Every distinct posting with its claim's payer, without looking up its charge."""
    claim = claims.select(F.col("id").alias("k_id"), F.col("payerid").alias("payer_id"))
    return left_join_non_null(dedup_postings(postings), claim, "claimid", "k_id").select(
        F.col("id").alias("transaction_id"), F.col("type").alias("type_id"), "payer_id", F.col("postdate").alias("post_date"), "amount")


def charge_lines(lines: DataFrame) -> DataFrame:
    """Charge postings (type 1), whatever the amount, charge or claim."""
    return lines.filter(F.col("type_id") == CHARGE)


def payer_payments(lines: DataFrame) -> DataFrame:
    """Type-3 postings with a negative amount whose claim names a payer id."""
    return lines.filter((F.col("type_id") == PAYMENT) & (F.col("amount") < 0) & F.col("payer_id").isNotNull())


def type_history(lines: DataFrame) -> DataFrame:
    """Per charge (NULL charge as one group): type codes in numeric order joined by ';', and line count."""
    return ordered_list(lines, ["charge_id"], type_code(F.col("type_id")), [F.col("type_id")],
                        list_col="type_list", rows_col="line_count")


def unremitted_charges(lines: DataFrame, exact_types: bool = False) -> DataFrame:
    """``charge_id, type_list`` of charges with a payment-type line and no remittance-type line."""
    history = type_history(lines.filter(F.col("charge_id").isNotNull())).select("charge_id", "type_list")
    listed = F.concat(F.lit(";"), F.col("type_list"), F.lit(";"))
    holds = lambda digit: listed.contains(f";{digit};" if exact_types else str(digit))
    return history.filter(holds(PAYMENT) & ~holds(REMITTANCE))


def _unremitted_ids(types: DataFrame, exact_types: bool) -> DataFrame:
    """The charges of ``unremitted_charges`` alone: two flags for each charge, without building its list."""
    return (types.filter(F.col("charge_id").isNotNull()).groupBy("charge_id").agg(*_flags(exact_types))
            .filter("paid AND NOT remitted").select("charge_id"))


def _flags(exact_types: bool) -> list[Column]:
    return [F.bool_or(is_payment_type(F.col("type_id"), exact_types)).alias("paid"),
            F.bool_or(is_remittance_type(F.col("type_id"), exact_types)).alias("remitted")]


def posting_types(postings: DataFrame) -> DataFrame:
    """``charge_id, type_id`` of every posting, for charges known or not."""
    return postings.select(F.col("transactionid").alias("charge_id"), F.col("type").alias("type_id"))


def unremitted_payments(lines: DataFrame, exact_types: bool = False, types: DataFrame | None = None) -> DataFrame:
    """Payer payments on charges that were paid but never remitted.

    ``types`` (``charge_id, type_id``) tells which; ``posting_types`` gives them without building all lines again.
    """
    qualifying = _unremitted_ids(lines if types is None else types, exact_types)
    return payer_payments(lines).join(qualifying, "charge_id", "left_semi").select(*LINE_COLUMNS)


def billable_lines(lines: DataFrame, exact_types: bool = False, types: DataFrame | None = None) -> DataFrame:
    """Charge lines, and payments as in ``unremitted_payments``. Only payments look their charge up."""
    qualifying = _unremitted_ids(lines if types is None else types, exact_types).select(
        F.col("charge_id").alias("unremitted_id"), F.lit(True).alias("unremitted"))
    payment = (F.col("type_id") == PAYMENT) & (F.col("amount") < 0) & F.col("payer_id").isNotNull()
    asking = (lines.select("transaction_id", *[c for c in LINE_COLUMNS if c != "transaction_id"])
              .filter((F.col("type_id") == CHARGE) | payment)
              .withColumn("asked_id", F.when(F.col("type_id") == PAYMENT, F.col("charge_id"))))
    return (left_join_non_null(asking, qualifying, "asked_id", "unremitted_id")
            .filter((F.col("type_id") == CHARGE) | F.col("unremitted")).select(*LINE_COLUMNS))


def newest_lines(postings: DataFrame, lab_charges: DataFrame, lab_companies: DataFrame, claims: DataFrame,
                 exact_types: bool = False, advices: DataFrame | None = None, diagnoses: DataFrame | None = None) -> DataFrame:
    """The rows of ``latest_billable``, from one pass over the ledger.

    A first aggregate keeps, for each charge, its newest charge posting, its newest payer payment and
    whether it was paid and remitted; a second one picks each charge key's newest line among them. Both
    combine rows before the shuffle, so neither the standing-order charge nor the orphans on key ''
    gather in one task. Copies of a posting change no maximum and no flag, so they need not be dropped.

    ``advices`` (``transactionid, advice``) and ``diagnoses`` (``charge_id, diagnosis_code``), one row per charge each,
    join in while all rows lie by charge: each line then also has its key's highest ``advice`` and its charge's diagnosis.
    """
    claim = claims.select(F.col("id").alias("k_id"), F.col("payerid").alias("payer_id"),
                          F.col("submitteddate").alias("submitted_date"))
    pays = (F.col("type") == PAYMENT) & (F.col("amount") < 0)
    # Other postings only tell whether a charge was paid or remitted.
    needed = lambda c: F.when((F.col("type") == CHARGE) | pays, F.col(c))
    rows = postings.select(F.col("id").alias("transaction_id"), "transactionid", F.col("type").alias("type_id"),
                           needed("postdate").alias("post_date"), pays.alias("pays"), needed("claimid").alias("claimid"))
    line = F.struct("transaction_id", "post_date", "type_id", "payer_id", "submitted_date")
    payment = F.col("pays") & F.col("payer_id").isNotNull()
    per_charge = left_join_non_null(rows, claim, "claimid", "k_id").groupBy("transactionid").agg(
        F.max(F.when(F.col("type_id") == CHARGE, line)).alias("charged"),
        F.max(F.when(payment, line)).alias("payment"), *_flags(exact_types))
    charges = _charges_with_lab(lab_charges, lab_companies).select(
        F.col("id").alias("c_id"), F.col("cpt").alias("cpt_code"), F.col("clientid").alias("client_id"),
        F.col("providerid").alias("provider_id"),
        charge_key(F.col("labtestidentifier"), F.col("lab_name"), F.col("procedureid")).alias("c_key"))
    described = [] if diagnoses is None else ["diagnosis_code"]
    if described:
        codes = diagnoses.select(F.col("charge_id").alias("dx_charge"), "diagnosis_code")
        charges = charges.join(codes, F.col("c_id") == F.col("dx_charge"), "left")
    # Payments without a known charge never stand in for it.
    stands_in = F.col("c_key").isNotNull() & F.col("paid") & ~F.col("remitted")
    # One row per charge, so a NULL charge gathers nothing, and the rows stay where the aggregate left them.
    added = [] if advices is None else ["advice"]
    if added:
        per_charge = per_charge.join(advices, "transactionid", "left")
    found = per_charge.join(charges, F.col("transactionid") == F.col("c_id"), "left").select(
        F.coalesce("c_key", F.lit("")).alias("charge_key"),
        F.greatest("charged", F.when(stands_in, F.col("payment"))).alias("line"),
        F.struct(F.when(F.col("c_key").isNotNull(), F.col("transactionid")).alias("charge_id"), "cpt_code", "client_id",
                 "provider_id", *described).alias("charge"), *added)
    if added:  # postings without a charge belong to key '', but NULL meets nothing in a join
        found = found.unionByName(advices.where("transactionid IS NULL").select(F.lit("").alias("charge_key"), "advice"), True)
    else:
        found = found.filter(F.col("line").isNotNull())
    newest = found.groupBy("charge_key").agg(F.max(F.when(F.col("line").isNotNull(), F.struct("line", "charge"))).alias("newest"),
                                             *[F.max(c).alias(c) for c in added])
    return (newest.filter(F.col("newest").isNotNull()).select("charge_key", "newest.line.*", "newest.charge.*", *added)
            .select(*LATEST_COLUMNS, *described, *added))


def latest_billable(billable: DataFrame) -> DataFrame:
    """Per charge key, the billable line with the highest posting id (date breaks ties)."""
    newest = latest_per_key(billable, ["charge_key"],
                            [F.col("transaction_id").desc(), F.col("post_date").desc()])
    return newest.select(*LATEST_COLUMNS)


def with_payer(latest: DataFrame) -> DataFrame:
    """Keep keys whose winning line names a payer id; older lines never stand in."""
    return latest.filter(F.col("payer_id").isNotNull())
