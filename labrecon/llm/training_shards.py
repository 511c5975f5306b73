"""Token ids written in training order, as shards of fixed-length records.

Texts are cut into records of equal length. Every record gets a slot by a keyed
permutation of all record numbers (a Feistel network; numbers that leave the range are
mapped again until they come back), so the order is random, yet any record's slot can be
computed from its number alone. Shard ``s`` holds the slots from ``s * stride`` on, sorted:
a reader goes through the shards one by one and resumes at any slot by a division.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labrecon.llm.text_hashing import scramble
from labrecon.session import scratch_path

#: Ends a text and fills up its last record; no byte of UTF-8 has this value.
END_BYTE = b"\xff"
#: The same for ids of two bytes: 65,535, which is above the ids of the vocabulary.
END_ID = b"\xff\xff"
ROUNDS = 4


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each number below ``total``; a one-to-one mapping onto the same range."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    slots, open_ = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_):
        left, right = slots[open_] >> half, slots[open_] & mask
        for i in range(ROUNDS):
            left, right = right, left ^ (scramble(right + scramble(np.array([key * ROUNDS + i], np.uint64))) & mask)
        slots[open_] = left << half | right
        open_ = open_[slots[open_] >= total]
    return slots.astype(np.int64)


def pack_ids(ids: Column) -> Column:
    """An ``array<int>`` of ids below 65,536 as binary, two little-endian bytes each."""

    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], 2 * lengths.cumsum()]).astype(np.int32)
        data = lists.flatten().to_numpy(zero_copy_only=False).astype("<u2")
        packed = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return pc.if_else(pc.is_valid(lists), packed, pa.scalar(None, pa.binary()))

    # Or Spark would repeat this, and what made the ids, for each filter on the result.
    return pack.asNondeterministic()(ids)


def write_shards(docs: DataFrame, path: str, record_bytes: int = 2048, stride: int = 16_384, key: int = 1,
                 fill: bytes = END_BYTE) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``tokens``: binary, ids of a fixed width) to a new folder ``path``.

    Returns the written table: ``slot``, ``doc_id``, ``piece`` (a text's records from 0), ``n_bytes`` (without
    filling), ``record`` (binary, always ``record_bytes`` long, filled up with ``fill``), and ``shard``. Slots run from 0
    without a gap, and each shard but the last has ``stride`` of them. NULL or empty tokens make no record;
    repeated rows and NULL ids are written like others; an empty table makes an empty folder. Other columns are ignored.
    """
    spark, raw = docs.sparkSession, F.col("tokens")
    piece = lambda i: F.substring(raw, (i * record_bytes + 1).cast("int"), F.lit(record_bytes))
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.octet_length(raw) - 1) / record_bytes).cast("int")),
                         lambda i: F.struct(i.alias("piece"), piece(i).alias("record")))
    # The place of a record in the written table is its number, whatever happens to the tasks later.
    staged = scratch_path(spark, "records")
    (docs.where(F.octet_length(raw) > 0).select("doc_id", F.explode(pieces).alias("p")).select("doc_id", "p.*")
     .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
     .write.option("compression", "zstd").parquet(staged))
    records = spark.read.parquet(staged)
    sizes = records.groupBy("part").count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    total = records.count()

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), total, key))

    # One row for each task that wrote records: small enough to send to all.
    (records.join(F.broadcast(sizes), "part").withColumn("slot", slot(F.col("before") + F.col("place")))
     .select("slot", "doc_id", "piece", "record", F.floor(F.col("slot") / stride).alias("shard"))
     .repartitionByRange("shard").sortWithinPartitions("shard", "slot")
     .select("slot", "doc_id", "piece", F.octet_length("record").alias("n_bytes"),
             F.rpad("record", F.lit(record_bytes), F.lit(fill)).alias("record"), "shard")
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    return read_from(spark, path, stride, 0)


def read_from(spark: SparkSession, path: str, stride: int, first_slot: int) -> DataFrame:
    """The records from a slot on. Only the shards that hold them are opened; each is sorted by slot."""
    fields = "slot long, doc_id long, piece int, n_bytes int, record binary, shard long"
    return spark.read.schema(fields).parquet(path).where((F.col("shard") >= first_slot // stride) & (F.col("slot") >= first_slot))
