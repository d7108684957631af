"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, tables_dir)`` and works on every document
that the stage before it kept. ``run`` writes each stage's result to the
session's shared folder and reads it back for the next.

Stages tell rows apart by a hash of id and text, so a missing or shared
``doc_id`` neither drops nor merges documents. NULL and empty texts go in the
first stage, for want of words; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_benchmark_passages
from starloom.llm.quality_rules import judge_quality, text_traits
from starloom.llm.repeated_passages import cut_repeats, identified
from starloom.llm.sequence_packing import pack_texts
from starloom.llm.shingle_join import near_duplicates
from starloom.sources.tables import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which only rows with the same id and text share."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def _as_ids(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = _keyed(docs)
    judged = judge_quality(stored(text_traits(_as_ids(keyed)), "text-traits"))
    kept = judged.where("kept").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(kept, "_row", "left_semi").drop("_row")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, and one of repeated rows."""
    keyed = _keyed(docs)
    classes = near_duplicates(_as_ids(keyed)).where(F.col("doc_id") == F.col("class_id"))
    kept = classes.select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too, from all places; a document of which nothing is left goes.

    A passage that several documents share is boilerplate, so no copy stays.
    """
    keyed = _keyed(docs)
    changes = cut_repeats(identified(_as_ids(keyed)))
    kept = changes.select(F.col("doc_id").alias("_row"), F.col("kept_text").alias("_kept")).dropDuplicates(["_row"])
    changed = keyed.join(kept, "_row", "left")
    return (
        changed.withColumn("text", F.coalesce("_kept", "text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .where(F.col("_kept").isNull() | (F.trim("_kept") != ""))
        .select(*docs.columns)
    )


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    keyed = _keyed(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_benchmark_passages(_as_ids(keyed), benchmark).where(F.size("hits") > 0)
    return keyed.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences; returns the pieces with their token ids and places."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("suffix-array dedup", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces with their token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
