"""Files below the shared work folder: intermediate tables, and read-only files that every executor opens locally."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from labrecon.session import scratch_path


def ship_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write ``content`` below the shared work folder and hand it to all executors, later ones included.

    Returns the name under which ``SparkFiles.get`` finds the executor's own copy.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, name))
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(content))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return os.path.basename(path.toString())


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of what runs in here go when it ends, not when the driver happens to collect garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` from compressed files in the shared work folder. Nothing of its computation stays on disk."""
    path = scratch_path(df.sparkSession, name)
    with _shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
