"""CSV round trip, approximate jobs against exact counts, components against union-find, quality, schemas."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labrecon import jobs
from labrecon.operators.components import connected_components
from labrecon.plans import quality
from labrecon.sources.tables import MissingColumnError, conform, load_billing_tables
from tests.fixtures import build_tables


def test_approx_distinct_tests_close_to_exact(spark, sf01):
    approx = {r["client_id"]: (r["charges"], r["tests"]) for r in jobs.approx_distinct_tests_per_client(spark, sf01)
              .collect()}
    t = load_billing_tables(spark, sf01)
    from labrecon.plans.reports import keyed_charges
    exact = {r["client_id"]: (r["c"], r["d"]) for r in keyed_charges(t.lab_charges, t.lab_companies).groupBy(
        F.col("clientid").alias("client_id")).agg(F.count(F.lit(1)).alias("c"), F.count_distinct("charge_key")
                                                   .alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for k, (c, d) in exact.items():
        assert approx[k][0] == c
        if d < 100:
            assert approx[k][1] == d
        else:
            assert abs(approx[k][1] - d) <= 0.05 * d


def test_frequent_codes_and_quantiles_within_bounds(spark, sf01):
    enriched = jobs.enriched_advices(spark, sf01)
    n = enriched.count()
    from labrecon.functions.text import code_normal_form
    exact = {r["code"]: r["n"] for r in enriched.groupBy(code_normal_form("code").alias("code")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    got = {r["code"]: r["advice_rows"] for r in jobs.approx_frequent_advice_codes(spark, sf01).collect()}
    for code, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert code in got
        if cnt < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n
    ex = jobs.claims_extract(spark, sf01)
    lags = defaultdict(list)
    for r in ex.collect():
        if r["submitted_date"] and r["remittance_date"]:
            lags[r["payer_group"]].append((r["remittance_date"] - r["submitted_date"]).total_seconds() / 86400)
    for r in jobs.remittance_lag_quantiles(spark, sf01).collect():
        values = sorted(lags[r["payer_group"]])
        assert r["row_count"] == len(values)
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r[col], abs_tol=1e-9)]
            assert any(abs(rank - target) <= 0.01 * len(values) + 1e-9 for rank in ranks)


def test_components_match_union_find(spark):
    edges = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", 4), ("f", 4),
                                   ("g", 5), ("h", 5), ("g", 6), ("a", 5), ("z", 7)], "item string, grp long")
    got = {r["item"]: (r["component"], r["component_size"])
           for r in connected_components(edges, "item", "grp").collect()}
    assert got == {"a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "g": ("a", 5), "h": ("a", 5),
                   "d": ("d", 1), "e": ("e", 2), "f": ("e", 2), "z": ("z", 1)}


def test_quality_report_counts(spark):
    t = build_tables(spark)
    rep = {(r["table_name"], r["check_name"]): (r["bad_rows"], r["total_rows"])
           for r in quality.source_quality_report(t).collect()}
    assert rep[("postings", "dangling_transactionid")] == (1, 20)
    assert rep[("payers", "dangling_financialclassid")] == (1, 3)
    assert rep[("claims", "dangling_payerid")] == (1, 5)
    assert rep[("postings", "repeated_key")] == (0, 20)
    assert rep[("remit_advices", "null_key")] == (0, 7)
    orphans = {(r["id"], r["reason"]) for r in quality.orphan_postings(t.postings, t.lab_charges, t.claims)
               .collect()}
    assert orphans == {(95, "unknown_charge")}


def test_missing_column_fails_and_extra_is_ignored(spark):
    df = spark.createDataFrame([(1, "x", 5)], "ID long, LongName string, extra int")
    assert conform(df, "lab_companies").columns == ["id", "longname"]
    with pytest.raises(MissingColumnError):
        conform(df.drop("LongName"), "lab_companies")


def test_components_of_a_long_descending_chain(spark):
    """The smallest id sits at one end and the rest descend towards it from the other."""
    order = [0, *range(499, 0, -1)]
    edges = spark.createDataFrame([(k, g) for g, pair in enumerate(zip(order, order[1:])) for k in pair], "item long, grp long")
    found = connected_components(edges, "item", "grp").collect()
    assert len(found) == 500 and {(r.component, r.component_size) for r in found} == {(0, 500)}


def test_exact_medians(spark):
    """Groups with an odd and an even number of rows, with one value for most rows, with two middle values, and with NULLs."""
    from statistics import median

    from labrecon.operators.medians import exact_medians

    rng = random.Random(2)
    groups = {1: [rng.random() for _ in range(30_001)], 2: [rng.random() for _ in range(30_000)], 3: [0.5] * 20_000 + [rng.random() for _ in range(9_000)],
              4: [0.0] * 10_000 + [1.0] * 10_000, None: [3.0, None, 1.0], 5: [7.0], 6: [None]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    found = exact_medians(spark.createDataFrame(rows, "k long, v double").repartition(7), ["k"], "v").collect()
    known = {k: [v for v in values if v is not None] for k, values in groups.items()}
    assert {r.k: (r.group_rows, r.median) for r in found} == {k: (len(v), median(v)) for k, v in known.items() if v}
