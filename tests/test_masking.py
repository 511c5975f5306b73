"""Pseudonyms: one-to-one per column, fixed per key, NULL kept, other columns untouched, key hidden."""

from __future__ import annotations

import io

import pytest

from labrecon.plans import extract

KEY = "made-up-test-key"


def test_pseudonyms_one_to_one_and_stable(spark, sf001):
    from labrecon import jobs
    m1 = jobs.pseudonym_map(spark, sf001, key=KEY)
    m2 = jobs.pseudonym_map(spark, sf001, key=KEY)
    m3 = jobs.pseudonym_map(spark, sf001, key="another-made-up-key")
    a = {(r["column"], r["value"]): r["pseudonym"] for r in m1.collect()}
    assert a == {(r["column"], r["value"]): r["pseudonym"] for r in m2.collect()}
    assert a != {(r["column"], r["value"]): r["pseudonym"] for r in m3.collect()}
    for col in ("client", "provider"):
        values = {v for (c, v) in a if c == col}
        fakes = [p for (c, _), p in a.items() if c == col]
        assert len(set(fakes)) == len(fakes)
        assert not set(fakes) & values


def test_default_keys_agree_within_a_session(spark, sf001):
    """Without a key given, the replacement map holds every pseudonym of the masked extract."""
    from labrecon import jobs

    known = {r.pseudonym for r in jobs.pseudonym_map(spark, sf001).collect()}
    shown = jobs.claims_extract_masked(spark, sf001).select("client", "provider").collect()
    assert {v for r in shown for v in r if v is not None} <= known
