"""A snapshot of the ledger laid out for its join with the charges, which most jobs begin with.

Postings and charges are written in buckets by charge, once. Every later job joins them bucket by bucket
and shuffles neither. A charge with more postings than a bucket should hold (and the postings without a
charge) is dealt to several slices, so that it doesn't fill one task in each of those jobs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrecon.plans import ledger
from labrecon.sources.outputs import replace_output

BUCKET_COLUMNS = ("transactionid", "slice")


def _write(rows: DataFrame, path: str, buckets: int) -> None:
    """Write ``rows`` in sorted buckets at ``path``, one file each."""
    spark = rows.sparkSession

    def write(new: str) -> None:
        # Spark writes buckets for tables only; the files outlive this one.
        table = f"ledger_{uuid.uuid4().hex}"
        (rows.repartition(buckets, *BUCKET_COLUMNS).write.format("parquet").bucketBy(buckets, *BUCKET_COLUMNS)
         .sortBy(*BUCKET_COLUMNS).option("path", new).saveAsTable(table))
        spark.sql(f"DROP TABLE {table}")

    replace_output(spark, path, write)


def _open(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """The rows at ``path``, with their buckets known to Spark."""
    table, columns = f"ledger_{uuid.uuid4().hex}", ", ".join(BUCKET_COLUMNS)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets} BUCKETS LOCATION '{location}'")
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the entry in the catalog: the files are the snapshot's
    return rows


def stage_ledger(postings: DataFrame, lab_charges: DataFrame, lab_companies: DataFrame, target_dir: str, buckets: int = 64) -> None:
    """Write the distinct postings and the keyed charges below ``target_dir``, replacing an earlier snapshot.

    ``buckets`` should leave each at a size that a task can sort, and must be given again to read the snapshot.
    """
    distinct = ledger.dedup_postings(postings)
    total = postings.select(F.count("*")).scalar()
    # Fewer charges than buckets can have more than an average bucket's rows.
    large = (postings.groupBy(F.col("transactionid").alias("large_id")).count().where(F.col("count") * buckets > total)
             .select("large_id", F.ceil(F.col("count") * buckets / total).cast("int").alias("slices")))
    sliced = distinct.join(F.broadcast(large), F.col("transactionid").eqNullSafe(F.col("large_id")), "left")
    _write(sliced.withColumn("slice", F.coalesce(F.pmod(F.xxhash64("id"), "slices").cast("int"), F.lit(0))).drop("large_id", "slices"),
           os.path.join(target_dir, "ledger"), buckets)
    charges = ledger.line_charges(lab_charges, lab_companies).join(F.broadcast(large), F.col("c_id") == F.col("large_id"), "left")
    _write(charges.withColumn("slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)))
           .withColumnRenamed("c_id", "transactionid").drop("large_id", "slices"), os.path.join(target_dir, "charges"), buckets)


def staged_lines(spark: SparkSession, claims: DataFrame, source_dir: str, buckets: int = 64) -> DataFrame:
    """The posting lines of a staged ledger."""
    postings = _open(spark, os.path.join(source_dir, "ledger"), buckets)
    charges = _open(spark, os.path.join(source_dir, "charges"), buckets)
    joined = postings.join(charges.hint("merge"), list(BUCKET_COLUMNS), "left")
    return ledger.claimed_lines(joined.select("id", *[c for c in joined.columns if c not in ("id", "slice")]), claims)
