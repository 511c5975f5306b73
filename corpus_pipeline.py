"""From raw documents to token ids: identify languages, drop near copies, cut repeated passages, mix sources, encode.

Each stage takes the documents its predecessor kept, and is written before the next one reads it.
Documents may lack a ``doc_id`` or share one; until they are encoded, a number of their own tells them apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrecon.llm import bpe, curriculum, language_id, parity_join, repeated_passages
from labrecon.session import scratch_path, work_dir

#: Column with each row's own number.
ROW = "input_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers. New ones are written first, so that every reader sees the same."""
    if ROW in docs.columns:
        return docs
    path = scratch_path(docs.sparkSession, "numbered")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def by_row(docs: DataFrame) -> DataFrame:
    """Row numbers as ``doc_id``, and the texts."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or in no language that the labels know; fill in missing languages.

    NULL texts go. Without any labelled text nothing is known, and all documents stay; an empty table stays empty.
    """
    network = language_id.train(docs)
    row = F.monotonically_increasing_id().alias(ROW)
    if network is None:
        return docs.select("*", row)
    # Row numbers differ from run to run, so Spark filters after this step and runs the network once for each text.
    found = docs.select("*", language_id.identify(F.col("text"), network).alias("found"),
                        language_id.is_familiar(F.col("text"), network).alias("familiar"), row)
    kept = found.where((F.col("found.lang") != language_id.UNDETERMINED) & F.col("familiar"))
    return kept.withColumn("lang", F.coalesce("lang", "found.lang")).drop("found", "familiar")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are alike, directly or by links, keep the one with the smallest id."""
    docs = numbered(docs)
    groups = parity_join.similar_components(by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    # Rows without an id come after all others.
    place = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(place)[ROW].alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier place, too. Documents of which nothing is left go."""
    work_dir(spark)
    docs = numbered(docs)
    cut = repeated_passages.remove_repeated(by_row(docs), keep_first=True).where("n_removed > 0")
    # A cut may leave part of a character, which is dropped.
    left = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    joined = docs.join(cut.select(F.col("doc_id").alias(ROW), left.alias("left")), ROW, "left")
    text = F.coalesce("left", "text")
    return (joined.where(F.col("left").isNull() | F.col("left").rlike(r"\S"))
            .withColumns({"text": text, "n_chars": F.when(F.col("left").isNull(), F.col("n_chars")).otherwise(F.length(text))})
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for, with their ``training_position``."""
    docs = numbered(docs)
    # Documents without an id queue up by row number, or they would all stand together.
    named = docs.withColumn("doc_id", F.coalesce("doc_id", ROW))
    return curriculum.in_training_order(docs, curriculum.plan_mix(named, carry=[ROW]), ROW)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every occurrence of a document, in training order; each text is encoded once.

    NULL and empty texts have no ids; an empty table gives an empty one.
    """
    first = docs.where(F.col("pass") == 0)
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), first)
    ids = first.select(ROW, tokenizer.encode(F.col("text")).alias("ids"))
    return (docs.select(ROW, "doc_id", "lang", "source", "training_position").join(ids, ROW)
            .repartitionByRange("training_position", ROW).sortWithinPartitions("training_position", ROW)
            .select("training_position", "doc_id", "lang", "source", "ids"))


STAGES = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("repeated", cut_repeated_passages),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
