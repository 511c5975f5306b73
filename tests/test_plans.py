"""Plans of the ledger jobs: how often the ledger is read, and which of its columns."""

from __future__ import annotations

import pytest

from labrecon import jobs
from labrecon.plans import extract, graph, ledger
from labrecon.sources.tables import load_billing_tables, read_table
from tests.compare import assert_same_rows, rows_of_spark


def posting_scans(df) -> list[list[str]]:
    """The columns that each scan of the postings reads."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size()) if "FileScan" in leaves.apply(i).nodeName() or "Scan parquet" in leaves.apply(i).nodeName()]
    return [list(s.requiredSchema().fieldNames()) for s in scans if "/postings" in s.relation().location().rootPaths().mkString()]


@pytest.mark.parametrize("name, scans", [("latest_billable", 1), ("latest_billable_with_payer", 1), ("unremitted_charges", 1),
                                         ("latest_advice", 1), ("unremitted_payments", 2), ("billable_lines", 2)])
def test_ledger_scans(spark, sf001, name, scans):
    assert len(posting_scans(getattr(jobs, name)(spark, sf001))) == scans


def test_advice_lists_read_ids_only(spark, sf001):
    assert posting_scans(jobs.advice_lists(spark, sf001)) == [["id"]]


def test_diagnosis_lists_are_limited_before_the_shuffle(spark, sf001):
    plan = jobs.diagnosis_lists(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staged_ledger_joins_charges_without_a_shuffle(spark, odd, tmp_path):
    staged = jobs.staged_posting_lines(spark, odd, str(tmp_path), buckets=16)
    assert_same_rows(rows_of_spark(staged), rows_of_spark(jobs.posting_lines(spark, odd)), "staged lines")
    joined = spark.read.parquet(str(tmp_path / "ledger")).groupBy("transactionid").agg({"slice": "max"}).where("max(slice) > 0")
    assert joined.count() > 0  # the standing order's postings lie in several buckets
    lines = staged._jdf.queryExecution().executedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin [transactionid" in line)
    below = [line for line in lines[join:] if "Scan" in line or "Exchange" in line]
    assert ["ledger" in line and "Scan" in line for line in below[:2]] == [True, True]


def test_quality_report_reads_each_table_once(spark, sf001):
    assert posting_scans(jobs.source_quality_report(spark, sf001)) == [["id", "transactionid", "claimid"]]


def test_charges_meet_the_ledger_where_it_was_grouped(spark, sf001):
    """Rows that were grouped by charge aren't dealt out again for the join with the charges."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = jobs.latest_billable(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    # Two for each join with claims and labs, one for the charges, one for each of the two groupings.
    assert plan.count("Exchange hashpartitioning") == 7


def test_extract_ranks_lines_and_advices_together(spark, sf001):
    """Charges are read, keyed and dealt out once for the winning lines, their advice and their diagnosis."""
    plan = extract.claims_extract(load_billing_tables(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [charge_key") == 1


def test_codes_are_counted_before_they_are_prepared(spark, sf001):
    plan = jobs.advice_lists(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "__s0" not in next(line for line in plan.splitlines()[::-1] if "Exchange hashpartitioning" in line and "remittance_id" in line)


def test_changes_read_touched_postings_only(spark, sf001):
    assert posting_scans(jobs.extract_changes(spark, sf001)) == []


def test_claims_are_dealt_out_once(spark, sf001):
    """Tasks that read the ledger pass postings on without collecting them."""
    plan = jobs.claim_summaries(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(claimid") == 1


def test_linked_keys_read_ids_only(spark, sf001):
    found = graph.charge_remittances(read_table(spark, sf001, "remit_advices"), read_table(spark, sf001, "postings"))
    assert posting_scans(found) == [["id", "transactionid"]]
