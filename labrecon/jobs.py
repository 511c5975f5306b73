"""Named jobs: each takes a SparkSession and a folder of billing tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each loads the
tables it needs with their declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrecon.functions import pseudonyms
from labrecon.plans import (advice, changes, coverage, denials, diagnosis, extract, labels, ledger, masking, payments, quality,
                            release, reports)
from labrecon.session import scratch_path, stored, work_dir
from labrecon.sources import csv_export, ledger_snapshot
from labrecon.sources.outputs import write_table
from labrecon.sources.schemas import EXTRACT_COLUMNS
from labrecon.sources.tables import BillingTables, load_billing_tables, read_table


def _tables(spark: SparkSession, folder: str) -> BillingTables:
    return load_billing_tables(spark, folder)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.posting_lines(read_table(spark, folder, "postings"), read_table(spark, folder, "lab_charges"),
                                read_table(spark, folder, "lab_companies"), read_table(spark, folder, "claims"))


def _claimed(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.claimed_postings(read_table(spark, folder, "postings"), read_table(spark, folder, "claims"))


def _types(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.posting_types(read_table(spark, folder, "postings"))


# -- ledger -------------------------------------------------------------------------------------

def dedup_postings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ledger without copies, written as the table ``distinct_postings``."""
    return write_table(ledger.dedup_postings(read_table(spark, folder, "postings")),
                       os.path.join(_output_dir(spark, out_dir, "tables"), "distinct_postings"))


def charge_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.charge_keys(read_table(spark, folder, "lab_charges"), read_table(spark, folder, "lab_companies"))


def posting_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder)


def charge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.charge_lines(_lines(spark, folder))


def payer_payments(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.payer_payments(_lines(spark, folder))


def type_history(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.type_history(_lines(spark, folder))


def unremitted_charges(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.unremitted_charges(_lines(spark, folder))


def unremitted_charges_exact(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.unremitted_charges(_lines(spark, folder), exact_types=True)


def unremitted_payments(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.unremitted_payments(_lines(spark, folder), types=_types(spark, folder))


def unremitted_payments_exact(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.unremitted_payments(_lines(spark, folder), True, _types(spark, folder))


def billable_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.billable_lines(_lines(spark, folder), types=_types(spark, folder))


def billable_lines_exact(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.billable_lines(_lines(spark, folder), True, _types(spark, folder))


def latest_billable(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ledger.newest_lines(t.postings, t.lab_charges, t.lab_companies, t.claims)


def latest_billable_with_payer(spark: SparkSession, folder: str) -> DataFrame:
    return extract.latest_with_payer(_tables(spark, folder))


# -- advice -------------------------------------------------------------------------------------

def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return advice.ledger_advices(read_table(spark, folder, "remit_advices"), read_table(spark, folder, "postings"),
                                 read_table(spark, folder, "lab_charges"), read_table(spark, folder, "lab_companies"))


def _posted_advices(spark: SparkSession, folder: str) -> DataFrame:
    return advice.posted_advices(read_table(spark, folder, "remit_advices"), read_table(spark, folder, "postings"))


def valid_advices(spark: SparkSession, folder: str) -> DataFrame:
    return advice.valid_advices(read_table(spark, folder, "remit_advices"))


def enriched_advices(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder)


def latest_advice(spark: SparkSession, folder: str) -> DataFrame:
    return advice.latest_advice(_enriched(spark, folder))


def advice_lists(spark: SparkSession, folder: str) -> DataFrame:
    return advice.advice_lists(_posted_advices(spark, folder))


def normalized_advice_codes(spark: SparkSession, folder: str) -> DataFrame:
    return advice.normalized_advice_codes(read_table(spark, folder, "remit_advices"))


def latest_with_advice(spark: SparkSession, folder: str) -> DataFrame:
    return extract.latest_with_advice(_tables(spark, folder))


# -- labels and diagnoses ------------------------------------------------------------------------

def payer_names(spark: SparkSession, folder: str) -> DataFrame:
    return labels.payer_names(read_table(spark, folder, "payers"))


def provider_names(spark: SparkSession, folder: str) -> DataFrame:
    return labels.provider_names(read_table(spark, folder, "providers"))


def distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return labels.distinct_names(t.payers, t.client_accounts, t.providers)


def name_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return labels.name_counts(t.payers, t.client_accounts, t.providers)


def payer_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.payer_labels(read_table(spark, folder, "payers"), read_table(spark, folder, "financial_classes"))


def client_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.client_labels(read_table(spark, folder, "client_accounts"))


def provider_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.provider_labels(read_table(spark, folder, "providers"))


def latest_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    return extract.latest_with_labels(_tables(spark, folder))


def diagnosis_lists(spark: SparkSession, folder: str) -> DataFrame:
    return diagnosis.diagnosis_lists(read_table(spark, folder, "charge_dx"))


def primary_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return diagnosis.primary_diagnoses(read_table(spark, folder, "charge_dx"))


def latest_with_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return extract.latest_with_diagnosis(_tables(spark, folder))


# -- the extract --------------------------------------------------------------------------------

def _extract(spark: SparkSession, folder: str) -> DataFrame:
    """The extract for jobs that work on it: nothing is handed on."""
    return extract.claims_extract(_tables(spark, folder))


def _output_dir(spark: SparkSession, out_dir: str | None, kind: str) -> str:
    """Where outputs go: ``out_dir``, or a folder below the shared work folder."""
    return out_dir or os.path.join(work_dir(spark), kind)


def _delivered(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``rows`` as the CSV output ``name`` and return them with their types, computed once for both."""
    rows = stored(rows, name)
    csv_export.write_csv(rows, _output_dir(rows.sparkSession, out_dir, "exports"), name)
    return rows


def claims_extract(spark: SparkSession, folder: str, out_dir: str | None = None, name: str = "claims_extract_rows") -> DataFrame:
    """The extract, also written as the CSV output ``name``."""
    return _delivered(_extract(spark, folder), out_dir, name)


def claims_extract_exact_types(spark: SparkSession, folder: str, out_dir: str | None = None,
                               name: str = "claims_extract_exact_types") -> DataFrame:
    return _delivered(extract.claims_extract(_tables(spark, folder), exact_types=True), out_dir, name)


# -- reports ------------------------------------------------------------------------------------

def charge_balances(spark: SparkSession, folder: str) -> DataFrame:
    return reports.charge_balances(read_table(spark, folder, "postings"))


def posting_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.posting_type_summary(read_table(spark, folder, "postings"))


def payments_by_payer_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payments_by_payer_month(ledger.payer_payments(_claimed(spark, folder)))


def unremitted_claims(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unremitted_claims(read_table(spark, folder, "postings"), read_table(spark, folder, "claims"))


def claim_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.claim_summaries(read_table(spark, folder, "claims"), read_table(spark, folder, "postings"))


def monthly_lab_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_lab_volume(read_table(spark, folder, "lab_charges"), read_table(spark, folder, "postings"))


def rebill_groups(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rebill_groups(read_table(spark, folder, "lab_charges"), read_table(spark, folder, "lab_companies"))


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_collisions(read_table(spark, folder, "lab_charges"), read_table(spark, folder, "lab_companies"))


def client_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_monthly_volume(read_table(spark, folder, "lab_charges"),
                                         read_table(spark, folder, "lab_companies"))


def approx_distinct_tests_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_tests_per_client(read_table(spark, folder, "lab_charges"),
                                                    read_table(spark, folder, "lab_companies"))


def diagnosis_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.diagnosis_frequency(diagnosis.primary_diagnoses(read_table(spark, folder, "charge_dx")))


def advice_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.advice_code_counts(_posted_advices(spark, folder))


def advice_codes_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.advice_codes_by_payer(
        reports.enriched_with_payer(read_table(spark, folder, "remit_advices"), _claimed(spark, folder)))


def top_advice_codes_per_payer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_advice_codes_per_payer(advice_codes_by_payer(spark, folder))


def approx_frequent_advice_codes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_frequent_advice_codes(_posted_advices(spark, folder))


def remittance_lag_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.remittance_lag_by_payer(_extract(spark, folder))


def remittance_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.remittance_lag_quantiles(_extract(spark, folder))


def extract_summary_by_payer_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extract_summary_by_payer_group(_extract(spark, folder))


def unremitted_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unremitted_by_client(_extract(spark, folder))


def payer_mix_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payer_mix_by_client(_extract(spark, folder))


def provider_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_volume(_extract(spark, folder))


def cpt_volume_by_payer_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cpt_volume_by_payer_group(_extract(spark, folder))


def remittances_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.remittances_by_month(_extract(spark, folder))


# -- denials, re-bills, open amounts, changes ------------------------------------------------------

def payer_denial_rates(spark: SparkSession, folder: str) -> DataFrame:
    return denials.payer_denial_rates(read_table(spark, folder, "remit_advices"), _lines(spark, folder))


def open_denials(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and dates are looked up for the postings that open tests end with, not for the whole ledger."""
    t = _tables(spark, folder)
    last = stored(denials.denied_last(t.remit_advices, ledger.keyed_postings(t.postings, t.lab_charges, t.lab_companies)), "open-tests")
    ends = t.postings.join(last, F.col("id") == F.col("last_id"), "left_semi")
    return denials.open_denials(t.remit_advices, ledger.posting_lines(ends, t.lab_charges, t.lab_companies, t.claims), last)


def rebill_latency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rebill_latency(read_table(spark, folder, "lab_charges"), read_table(spark, folder, "lab_companies"),
                                  read_table(spark, folder, "postings"))


def receivables_aging(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return reports.receivables_aging(read_table(spark, folder, "claims"), read_table(spark, folder, "postings"), as_of)


def extract_changes(spark: SparkSession, folder: str, since: str = "2025-01-01 00:00:00") -> DataFrame:
    return changes.extract_changes(_tables(spark, folder), since)


def payment_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_benchmarks(read_table(spark, folder, "postings"), read_table(spark, folder, "lab_charges"),
                                       read_table(spark, folder, "claims"))


def collections_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payments.collections_forecast(t.postings, t.claims, t.payers, t.financial_classes)


def extract_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    latest = ledger.newest_lines(t.postings, t.lab_charges, t.lab_companies, t.claims)
    return coverage.extract_coverage(t.lab_charges, t.lab_companies, t.postings, latest)


# -- quality ------------------------------------------------------------------------------------

def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_quality_report(_tables(spark, folder))


def orphan_postings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The quarantined postings, written as the table ``orphan_postings`` beside the clean ledger, ``clean_postings``."""
    postings, tables = read_table(spark, folder, "postings"), _output_dir(spark, out_dir, "tables")
    orphans = write_table(quality.orphan_postings(postings, read_table(spark, folder, "lab_charges"), read_table(spark, folder, "claims")),
                          os.path.join(tables, "orphan_postings"))
    write_table(quality.clean_postings(postings, orphans), os.path.join(tables, "clean_postings"))
    return orphans


# -- masking ------------------------------------------------------------------------------------

@lru_cache
def _drawn_key(application: str) -> str:
    return pseudonyms.new_key()


def masking_key(spark: SparkSession) -> str:
    """The masking secret: ``LABRECON_MASKING_KEY`` when set, else a key drawn once per Spark application.

    Masked extracts and replacement maps of one application so agree. The key stays in the driver's memory.
    """
    return os.environ.get("LABRECON_MASKING_KEY") or _drawn_key(spark.sparkContext.applicationId)


def claims_extract_masked(spark: SparkSession, folder: str, key: str | None = None, out_dir: str | None = None,
                          name: str = "claims_extract_masked_rows") -> DataFrame:
    """The masked extract, also written as the CSV output ``name``."""
    masked = masking.mask_columns(_extract(spark, folder), masking.DEFAULT_SPECS, key or masking_key(spark))
    return _delivered(masked, out_dir, name)


def pseudonym_map(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    return masking.pseudonym_map(_extract(spark, folder), masking.DEFAULT_SPECS, key or masking_key(spark))


def pseudonym_company(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    return masking.pseudonym_company(read_table(spark, folder, "client_accounts"), key or masking_key(spark))


def pseudonym_person(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    return masking.pseudonym_person(read_table(spark, folder, "providers"), key or masking_key(spark))


def masked_disclosure_risk(spark: SparkSession, folder: str) -> DataFrame:
    return masking.disclosure_risk(_extract(spark, folder))


def deidentified_extract(spark: SparkSession, folder: str, k: int = 11, out_dir: str | None = None) -> DataFrame:
    """The rows that can be released, written as the table ``deidentified_extract``; withheld rows stay out of it."""
    return write_table(release.deidentified_extract(_extract(spark, folder), k),
                       os.path.join(_output_dir(spark, out_dir, "exports"), "deidentified_extract"))


# -- exports and stored SQL ---------------------------------------------------------------------

def extract_csv_export(spark: SparkSession, folder: str, out_dir: str | None = None,
                       name: str = "claims_extract.csv") -> DataFrame:
    """Write the extract as CSV (below the shared work folder unless ``out_dir``) and read it back."""
    ex = _extract(spark, folder)
    path = csv_export.write_csv(ex, _output_dir(spark, out_dir, "exports"), name)
    return csv_export.read_csv(spark, path, ex.columns)


def masked_csv_export(spark: SparkSession, folder: str, out_dir: str | None = None, name: str = "claims_extract_masked.csv",
                      spec_path: str | None = None, key: str | None = None) -> DataFrame:
    """Write the extract as CSV, masked as the JSON file ``spec_path`` says, and read it back."""
    specs = masking.read_specs(spark, spec_path, EXTRACT_COLUMNS) if spec_path else masking.DEFAULT_SPECS
    masked = masking.mask_columns(_extract(spark, folder), specs, key or masking_key(spark))
    path = csv_export.write_csv(masked, _output_dir(spark, out_dir, "exports"), name)
    return csv_export.read_csv(spark, path, masked.columns)


def stored_sql_extract(spark: SparkSession, folder: str, sql_text: str | None = None) -> DataFrame:
    """Run a stored extract SQL text (by default the shipped billing extract) over the ten tables."""
    from labrecon.sources import sql_extract
    return sql_extract.run_sql_extract(spark, _tables(spark, folder).as_dict(), sql_text)


# -- graph, scoring, staging ---------------------------------------------------------------------

def remittance_linked_keys(spark: SparkSession, folder: str) -> DataFrame:
    from labrecon.plans import graph
    t = _tables(spark, folder)
    return graph.remittance_linked_keys(t.remit_advices, t.postings, t.lab_charges, t.lab_companies)


def denial_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    from labrecon.plans import scoring
    t = _tables(spark, folder)
    return scoring.denial_risk_scoring(extract.keyed_extract(t), denials.denied_keys(_enriched(spark, folder)),
                                       read_table(spark, folder, "eligibility_checks"))


def stage_sources(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Snapshot the ten tables of ``folder`` (the live source here) into Parquet folders.

    Against the billing database use :func:`labrecon.sources.jdbc.sqlserver_reader` as the reader.
    """
    from labrecon.sources.jdbc import stage_sources as stage
    return stage(spark, lambda name: read_table(spark, folder, name), _output_dir(spark, target_dir, "snapshot"))


def staged_posting_lines(spark: SparkSession, folder: str, target_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Stage the ledger in buckets by charge, and return its posting lines, which join the charges without a shuffle."""
    target = target_dir or scratch_path(spark, "ledger")
    ledger_snapshot.stage_ledger(read_table(spark, folder, "postings"), read_table(spark, folder, "lab_charges"),
                                 read_table(spark, folder, "lab_companies"), target, buckets)
    return ledger_snapshot.staged_lines(spark, read_table(spark, folder, "claims"), target, buckets)


# -- streams --------------------------------------------------------------------------------------

def _stream_state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or scratch_path(spark, name)


def daily_posting_totals_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Run the daily totals stream over the postings available now and return the maintained table."""
    from labrecon.streaming import daily_totals
    state = _stream_state(spark, "daily-totals", state_dir)
    daily_totals.run_daily_totals(spark, folder, state).awaitTermination()
    return daily_totals.read_daily_totals(spark, state)


def advice_lists_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Run the advice list stream over the rows available now and return the maintained table."""
    from labrecon.streaming import advice_lists as stream
    state = _stream_state(spark, "advice-lists", state_dir)
    stream.run_advice_lists(spark, folder, state).awaitTermination()
    return stream.read_advice_lists(spark, state)


def claims_extract_incremental(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Run the incremental extract over the rows available now and return the maintained table."""
    from labrecon.streaming import extract as stream
    state = _stream_state(spark, "extract", state_dir)
    stream.run_incremental_extract(spark, folder, state).awaitTermination()
    return stream.read_incremental_extract(spark, state)
