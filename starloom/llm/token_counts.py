"""Exact token counts of a corpus for every context limit, from one length histogram."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.text import text_blocks
from starloom.llm.tokens import WordEncoder
from starloom.sources.tables import stored

# Lengths summed together before the sums over longer lengths are carried on.
LENGTHS_PER_BLOCK = 1024


def _lengths(tokenizer: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for block in text_blocks(batches, "text"):
            _, lengths = encoder.encode(block.column("text"))
            n_tokens, n_docs = np.unique(lengths, return_counts=True)
            yield pa.RecordBatch.from_pydict({"n_tokens": n_tokens, "n_docs": n_docs})

    return count


def length_histogram(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Texts per encoded length: ``n_tokens``, ``n_docs``. ``text`` is read whole; NULL has 0 tokens."""
    return (
        texts.select("text")
        .mapInArrow(_lengths(tokenizer), "n_tokens long, n_docs long")
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """Suffix sums over a length histogram: what every context limit keeps.

    One row per length that occurs, taken as a limit: ``n_docs`` of that very
    length, ``docs_within`` and ``tokens_within`` for texts no longer than
    it, ``docs_longer`` and ``tokens_longer`` for the others,
    ``tokens_truncated`` when every text is cut at the limit, and
    ``share_within`` of the texts, which reads off quantiles. For a limit L
    between two rows, take the row below and add ``docs_longer`` times the
    difference to ``tokens_truncated``. An empty corpus gives no rows.

    Sums run within blocks of lengths and then over the blocks, so no single
    task orders all lengths.
    """
    block = F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK).alias("block")
    rows = histogram.select("n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"), block)
    totals = rows.groupBy("block").agg(F.sum("n_docs").alias("docs_in_block"), F.sum("tokens").alias("tokens_in_block"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    above = totals.select(
        "block",
        F.coalesce(F.sum("docs_in_block").over(later), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens_in_block").over(later), F.lit(0)).alias("tokens_above"),
        F.sum("docs_in_block").over(everything).alias("all_docs"),
        F.sum("tokens_in_block").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(above, "block")
        .withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above"))
        .withColumn("tokens_longer", F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above"))
        .select(
            "n_tokens",
            "n_docs",
            (F.col("all_docs") - F.col("docs_longer")).alias("docs_within"),
            (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_within"),
            "docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias(
                "tokens_truncated"
            ),
            ((F.col("all_docs") - F.col("docs_longer")) / F.col("all_docs")).alias("share_within"),
        )
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``context_limits`` of all ``documents``; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    histogram = length_histogram(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return context_limits(stored(histogram, "token-lengths"))
