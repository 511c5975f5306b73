"""Changes between extracts, open denials and masked exports, on hand-written tables with known results."""

from __future__ import annotations

import json

import pytest

from labrecon import jobs


def test_masked_export_follows_its_specification(spark, sf001, tmp_path):
    spec = tmp_path / "spec.json"
    spec.write_text(json.dumps([{"name": "provider", "fake_type": "name"}]))
    masked = jobs.masked_csv_export(spark, sf001, str(tmp_path), "masked.csv", str(spec), "made-up-test-key")
    plain = jobs.extract_csv_export(spark, sf001, str(tmp_path), "plain.csv")
    others = [c for c in plain.columns if c != "provider"]
    assert sorted(map(str, masked.select(others).collect())) == sorted(map(str, plain.select(others).collect()))
    real = {r.provider for r in plain.select("provider").collect()} - {None}
    assert not real & {r.provider for r in masked.select("provider").collect()}
    for bad in ({"name": "nobody", "fake_type": "name"}, {"name": "client", "fake_type": "animal"}):
        spec.write_text(json.dumps([bad]))
        with pytest.raises(ValueError):
            jobs.masked_csv_export(spark, sf001, str(tmp_path), "never.csv", str(spec))
    assert not (tmp_path / "never").exists()
