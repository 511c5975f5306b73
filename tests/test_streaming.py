"""Streams fed in several files (late postings, advices before postings, repeats), stopped and resumed with new input."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from labrecon.streaming import  daily_totals
from labrecon.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark

STATIC = ("lab_charges", "lab_companies", "claims", "payers", "financial_classes", "client_accounts", "providers")


def _split(spark, src: str, dst: str, table: str, parts: int, order: str) -> None:
    """Write ``table`` as ``parts`` files, in an order that makes some rows arrive late."""
    df = read_table(spark, src, table).withColumn("__part", F.pmod(F.xxhash64(order), F.lit(parts)))
    os.makedirs(os.path.join(dst, table))
    for i in range(parts):
        tmp = tempfile.mkdtemp(prefix="part-")
        df.filter(F.col("__part") == i).drop("__part").coalesce(1).write.mode("overwrite").parquet(tmp)
        (part,) = glob.glob(os.path.join(tmp, "part-*.parquet"))
        shutil.copy(part, os.path.join(dst, table, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(dst, table, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


STREAMED = {"postings": "postdate", "remit_advices": "code", "charge_dx": "dxcode"}


@pytest.fixture(scope="module")
def chunked(spark, odd):
    """A folder with the streamed tables in four files each."""
    folder = os.path.join(tempfile.mkdtemp(prefix="labrecon-stream-"), "all")
    for table, order in STREAMED.items():
        _split(spark, odd, folder, table, 4, order)
    for table in STATIC:
        read_table(spark, odd, table).write.parquet(os.path.join(folder, table))
    return folder


def _arrive(chunked: str, landing: str, parts: range) -> None:
    """Copy some files of each streamed table, and the static tables, to the folder that a stream watches."""
    for table in STREAMED:
        os.makedirs(os.path.join(landing, table), exist_ok=True)
        for i in parts:
            shutil.copy2(os.path.join(chunked, table, f"part-{i:03d}.parquet"), os.path.join(landing, table))
    for table in STATIC:
        shutil.copytree(os.path.join(chunked, table), os.path.join(landing, table), dirs_exist_ok=True)


def _run_twice(chunked, tmp_path, run) -> tuple[str, str]:
    """Run a stream on the first half of its input, and resume it when the rest has arrived."""
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for parts in (range(2), range(2, 4)):
        _arrive(chunked, landing, parts)
        run(landing, state).awaitTermination()
    return landing, state


def test_daily_totals_match_batch_after_resuming(spark, chunked, tmp_path):
    folder, state = _run_twice(chunked, tmp_path, lambda folder, state: daily_totals.run_daily_totals(spark, folder, state))
    got = rows_of_spark(daily_totals.read_daily_totals(spark, state))
    p = read_table(spark, folder, "postings").dropDuplicates(["id"])
    want = rows_of_spark(p.groupBy(F.to_date("postdate").alias("day"), "type").agg(
        F.count(F.lit(1)), F.sum("amount")))
    assert_same_rows(got, want, "daily totals")
