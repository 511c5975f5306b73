"""Running daily ledger totals by posting type, from postings read as a stream.

Copies of a posting are dropped with streaming state keyed by posting id
(kept for the life of the query, so a copy arriving at any time is still
recognised), and totals are a streaming aggregation per (day, type) emitted
in update mode. No watermark: a posting entered weeks after its post date
still updates its own day. State lives in the checkpoint, so a restarted
query resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrecon.streaming.changes import append_changes, current_rows
from labrecon.streaming.sources import read_stream

KEYS = ("day", "type")


def daily_totals(postings: DataFrame) -> DataFrame:
    """The streaming aggregate: distinct postings and amount per post day and type."""
    return (postings.dropDuplicates(["id"])
            .groupBy(F.to_date("postdate").alias("day"), F.col("type"))
            .agg(F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("total_amount")))


def run_daily_totals(spark: SparkSession, folder: str, state_dir: str, files_per_batch: int | None = None,
                     available_now: bool = True):
    """Start (or resume) the stream; results go to ``state_dir/result``, progress to ``state_dir/checkpoint``."""
    result = os.path.join(state_dir, "result")

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, result, batch_id)

    writer = (daily_totals(read_stream(spark, folder, "postings", files_per_batch)).writeStream
              .outputMode("update").option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
              .foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_rows(spark, os.path.join(state_dir, "result"), KEYS).select("day", "type", "postings", "total_amount")
