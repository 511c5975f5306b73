"""The billing extract: one row per billed lab test.

Dataflow::

    advices = valid advices with the charge of their posting, written to the shared work folder
    latest  = newest billable line and latest advice per charge key, from one ranking,
              kept when the line's claim names a payer
    extract = latest + code list of its remittance + primary diagnosis of the winning
              charge + payer / client / provider labels

Reductions happen before the joins: every join after the ranking sees one
row per key, and the dimension labels are joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.functions.types import PAYMENT
from labrecon.operators.joins import left_join_non_null
from labrecon.plans import advice, diagnosis, labels, ledger
from labrecon.sources.schemas import EXTRACT_COLUMNS
from labrecon.session import stored
from labrecon.sources.tables import BillingTables


def lines_of(t: BillingTables) -> DataFrame:
    return ledger.posting_lines(t.postings, t.lab_charges, t.lab_companies, t.claims)


def latest_with_payer(t: BillingTables, exact_types: bool = False) -> DataFrame:
    return ledger.with_payer(ledger.newest_lines(t.postings, t.lab_charges, t.lab_companies, t.claims, exact_types))


def postings_of(t: BillingTables, keys: DataFrame) -> DataFrame:
    """The postings of some tests, given by ``charge_key``; those without a known charge belong to ''."""
    charges = ledger.charge_keys(t.lab_charges, t.lab_companies, folded=True)
    keyed = left_join_non_null(t.postings, charges, "transactionid", "charge_id").withColumn("charge_key", F.coalesce("charge_key", F.lit("")))
    return keyed.join(keys, "charge_key", "left_semi").select(t.postings.columns)


def posted_advices(t: BillingTables) -> DataFrame:
    """Valid advices with their posting's date and charge, from files of their own."""
    return stored(advice.charged_advices(t.remit_advices, t.postings).drop("type_id"), "posted-advices")


def advised_lines(t: BillingTables, postings: DataFrame, advices: DataFrame, exact_types: bool = False,
                  diagnoses: DataFrame | None = None) -> DataFrame:
    """Winning lines of the tests whose ``postings`` are given, with ``remittance_id``, ``remittance_date`` and ``advice_list``.

    ``advices`` (see ``posted_advices``) may hold those of other tests. The remittance date is the winner's own
    post date when it is a payment, else that of the test's latest advice.
    """
    latest = ledger.with_payer(ledger.newest_lines(postings, t.lab_charges, t.lab_companies, t.claims, exact_types,
                                                   advice.latest_by_charge(advices), diagnoses))
    dated = latest.withColumns({"remittance_id": F.col("advice.remittance_id"), "remittance_date": F.when(
        F.col("type_id") == PAYMENT, F.col("post_date")).otherwise(F.col("advice.post_date"))}).drop("advice")
    return advice.attach_advice_lists(dated, advice.advice_lists(advices))


def latest_with_advice(t: BillingTables, exact_types: bool = False) -> DataFrame:
    """Winning line per key with its latest advice's remittance, remittance date and advice list."""
    return advised_lines(t, t.postings, posted_advices(t), exact_types).select(
        "charge_key", "charge_id", "type_id", "remittance_id", "remittance_date", "advice_list")


def latest_with_labels(t: BillingTables, exact_types: bool = False) -> DataFrame:
    latest = latest_with_payer(t, exact_types)
    out = labels.attach_labels(latest, labels.payer_labels(t.payers, t.financial_classes),
                               labels.client_labels(t.client_accounts), labels.provider_labels(t.providers))
    return out.select("charge_key", "charge_id", "payer", "payer_id", "payer_group", "client", "client_id",
                      "provider", "provider_id")


def latest_with_diagnosis(t: BillingTables, exact_types: bool = False) -> DataFrame:
    latest = latest_with_payer(t, exact_types)
    out = diagnosis.attach_diagnosis(latest, diagnosis.primary_diagnoses(t.charge_dx))
    return out.select("charge_key", "charge_id", "diagnosis_code")


def keyed_extract(t: BillingTables, exact_types: bool = False, keys: DataFrame | None = None) -> DataFrame:
    """The extract with its ``charge_key``, of all tests or those in ``keys`` (``charge_key``)."""
    return extract_of(t, t.postings if keys is None else postings_of(t, keys), posted_advices(t), exact_types)


def extract_of(t: BillingTables, postings: DataFrame, advices: DataFrame, exact_types: bool = False) -> DataFrame:
    """The keyed extract of the tests whose ``postings`` are given (see ``advised_lines``)."""
    lines = advised_lines(t, postings, advices, exact_types, diagnosis.primary_diagnoses(t.charge_dx))
    return labels.attach_labels(lines, labels.payer_labels(t.payers, t.financial_classes), labels.client_labels(t.client_accounts),
                                labels.provider_labels(t.providers)).select("charge_key", *EXTRACT_COLUMNS)


def claims_extract(t: BillingTables, exact_types: bool = False) -> DataFrame:
    """The extract's 13 columns, one row per charge key whose winning line names a payer."""
    return keyed_extract(t, exact_types).select(*EXTRACT_COLUMNS)
