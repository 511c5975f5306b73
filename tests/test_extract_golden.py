"""The billing extract on a hand-written database, one case per rule."""

from __future__ import annotations

from decimal import Decimal

from labrecon.plans import advice, diagnosis, extract, labels, ledger
from labrecon.sources.schemas import EXTRACT_COLUMNS
from tests.fixtures import EXPECTED_EXTRACT, build_tables, d


def by_charge(df):
    return {r["charge_id"]: tuple(r) for r in df.collect()}


def test_extract_rows(spark):
    got = by_charge(extract.claims_extract(build_tables(spark)))
    assert got == EXPECTED_EXTRACT


def test_extract_columns_in_order(spark):
    out = extract.claims_extract(build_tables(spark))
    assert tuple(out.columns) == EXTRACT_COLUMNS
    assert [f.dataType.simpleString() for f in out.schema.fields][:3] == ["bigint", "timestamp_ntz", "timestamp_ntz"]


def test_exact_types_change_only_type_15_case(spark):
    got = by_charge(extract.claims_extract(build_tables(spark), exact_types=True))
    expected = dict(EXPECTED_EXTRACT)
    row = list(expected[3])
    row[2] = d("2022-01-24")
    row[12] = "PWA"
    expected[3] = tuple(row)
    assert got == expected


def test_case_and_trailing_blank_variants_share_key_and_label(spark):
    # Keys differ only in case and in a blank at the very end; a blank inside a key still counts.
    t = build_tables(spark, {
        "lab_companies": [(1, "LabA"), (2, "LABA ")],
        "lab_charges": [(1, "A", 1, None, d("2022-01-01"), "80001", 1, 1),
                        (2, "a", 2, None, d("2022-01-01"), "80002", 1, 1),
                        (3, "a ", 1, None, d("2022-01-01"), "80003", 1, 1)],
        "postings": [(10, 1, 1, 1, Decimal(1), d("2022-01-01")), (11, 2, 1, 1, Decimal(1), d("2022-01-02")),
                     (12, 3, 1, 1, Decimal(1), d("2022-01-03"))],
        "client_accounts": [(1, "C1", "Main"), (2, "C2", "MAIN "), (3, None, "main"), (4, "C4", "Solo")],
    })
    lines = ledger.posting_lines(t.postings, t.lab_charges, t.lab_companies, t.claims)
    assert {r["charge_key"] for r in lines.collect()} == {"alaba", "a laba"}
    latest = {r["charge_key"]: r["charge_id"] for r in ledger.latest_billable(ledger.billable_lines(lines)).collect()}
    assert latest == {"alaba": 2, "a laba": 3}
    lbl = {r["client_id"]: r["client"] for r in labels.client_labels(t.client_accounts).collect()}
    assert lbl == {1: "Main (C1)", 2: "MAIN  (C2)", 3: "main ()", 4: "Solo"}


def test_type_history_and_substring_test(spark):
    t = build_tables(spark, {"postings": [
        (1, 1, 1, 1, Decimal(1), d("2022-01-01")), (2, 1, 1, 105, Decimal(1), d("2022-01-02")),
        (3, 1, 1, 13, Decimal(-1), d("2022-01-03")), (4, 1, 1, None, Decimal(1), d("2022-01-04")),
        (5, 2, 1, 3, Decimal(-1), d("2022-01-05")), (6, 2, 1, 25, Decimal(0), d("2022-01-06")),
        (7, None, 1, 3, Decimal(-1), d("2022-01-07")), (7, None, 1, 3, Decimal(-1), d("2022-01-07"))]})
    lines = ledger.posting_lines(t.postings, t.lab_charges, t.lab_companies, t.claims)
    hist = {r["charge_id"]: (r["type_list"], r["line_count"]) for r in ledger.type_history(lines).collect()}
    assert hist == {1: ("1;13;*", 4), 2: ("3;25", 2), None: ("3", 1)}
    loose = {r["charge_id"] for r in ledger.unremitted_charges(lines).collect()}
    exact = {r["charge_id"] for r in ledger.unremitted_charges(lines, exact_types=True).collect()}
    assert loose == {1}
    assert exact == {2}


def test_advice_list_spans_keys_and_sorts_before_space_removal(spark):
    t = build_tables(spark, {"remit_advices": [
        (12, 100, "PR1", 1), (13, 100, "PR 2", 1), (51, 100, "co 45 ", 2), (51, None, "OA1", 1)]})
    lines = ledger.posting_lines(t.postings, t.lab_charges, t.lab_companies, t.claims)
    enriched = advice.enriched_advices(t.remit_advices, lines)
    lists = {r["remittance_id"]: (r["advice_list"], r["advice_count"]) for r in advice.advice_lists(enriched).collect()}
    assert lists == {100: ("co45;PR2;PR1", 3)}


def test_diagnosis_ties_nulls_and_cut(spark):
    long_code = "X" * 1200
    t = build_tables(spark, {"charge_dx": [
        (1, None, "b"), (1, None, "A"), (1, 1, "C"), (2, 1, None), (3, 2, "z;y"), (3, None, None),
        (4, 1, long_code), (4, 2, "Q")]})
    lists = {r["charge_id"]: (r["dx_list"], r["dx_count"]) for r in diagnosis.diagnosis_lists(t.charge_dx).collect()}
    assert lists[1] == ("A;b;C", 3)
    assert lists[2] == (None, 0)
    assert lists[3] == ("z;y", 1)
    assert lists[4] == (long_code[:1000], 2)
    prim = {r["charge_id"]: r["diagnosis_code"] for r in diagnosis.primary_diagnoses(t.charge_dx).collect()}
    assert prim == {1: "A", 2: None, 3: "z", 4: long_code[:1000]}


def test_diagnosis_list_of_empty_codes(spark):
    """A thousand blanks are as long as the list can be, so the last separator decides."""
    for codes, length in ((999, 998), (1000, 999), (1001, 1000), (1500, 1000)):
        t = build_tables(spark, {"charge_dx": [(1, i, "") for i in range(codes)]})
        row = diagnosis.diagnosis_lists(t.charge_dx).first()
        assert (row.dx_list, row.dx_count) == (";" * length, codes)


def test_type_history_of_a_charge_with_many_postings(spark):
    """A made-up standing order with 300,000 postings: two runs of equal types, written as text."""
    lines = spark.range(300_000).selectExpr("1L AS charge_id", "IF(id % 3 = 0, 5, 1) AS type_id")
    row = ledger.type_history(lines).first()
    assert (row.type_list, row.line_count) == (";".join(["1"] * 200_000 + ["5"] * 100_000), 300_000)


def test_empty_inputs_give_empty_extract(spark):
    t = build_tables(spark, {name: [] for name in ("postings", "remit_advices", "charge_dx")})
    assert extract.claims_extract(t).count() == 0


def test_input_order_and_partitioning_do_not_matter(spark):
    t = build_tables(spark)
    shuffled = t.__class__(**{k: v.repartition(7).orderBy(v.columns[-1]) for k, v in t.as_dict().items()})
    assert by_charge(extract.claims_extract(shuffled)) == EXPECTED_EXTRACT
