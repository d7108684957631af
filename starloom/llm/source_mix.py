"""Mixing sources to target weights: how often each document stands in the training mix.

The size of every source is summed, each source gets a target by its weight,
and a document is taken ``rate = target / size of its source`` times: ``floor(rate)``
copies, and one more with the probability of the fraction, drawn from a hash
of the document. Documents are never sorted or shuffled for the draw.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.order import placed
from starloom.llm.text import WORD_BYTES, runs, text_blocks, text_bytes
from starloom.sources.tables import stored

# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)

# A document is taken this many times at most, so that no source is repeated into memory.
MOST_COPIES = 3

# Hash seeds tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 32


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        data, starts = text_bytes(batch.column("text"))
        begin, _ = runs(WORD_BYTES[data], starts)
        size = np.diff(np.searchsorted(begin, starts)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(size)], ["doc_id", "source", "size"]
        )


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words in the whole text; NULL has none."""
    columns = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text"
    )
    return columns.mapInArrow(_word_counts, "doc_id long, source string, size long")


def _whole(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target``, the words the mix should take from the source.

    The sources, by code point and NULL last, take ``weights`` in turn and
    share the total size by them. A target stops at ``most`` times its
    source's size, and the excess goes to the other sources by weight, until
    no target is above. A source without words has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.lit(list(weights))[F.pmod("place", F.lit(len(weights))).cast("int")]
    sources = placed(totals, "mix-sources", F.col("source").asc_nulls_last()).withColumn("weight", turn)
    limit = (F.col("source_size") * most).cast("decimal(20,0)")
    whole = sources.agg(F.sum("source_size")).first()[0] or 0
    # Sources above ``left / weight`` times their own weight stop at their limit. Each
    # pass leaves more for the others, so a source that has stopped stays stopped.
    stopped, left, weight = F.lit(False), 0, 1
    count = -1
    while True:
        at_limit, taken, n = sources.agg(
            F.sum(F.when(stopped, limit)), F.sum(F.when(~stopped, F.col("weight"))), F.count(F.when(stopped, 1))
        ).first()
        if n == count:
            break
        count, left, weight = n, whole - int(at_limit or 0), taken or 1
        stopped = limit * _whole(weight) < F.col("weight") * _whole(left)
    share = F.col("weight") * F.lit(float(left)) / F.lit(float(weight))
    return sources.select("source", "source_size", F.when(stopped, limit.cast("double")).otherwise(share).alias("target"))


def _drawn(seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(seed, "doc_id", "size"), 11) * F.lit(2.0**-53)


def mix_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` with its source's ``source_size`` and ``target``, and ``copies``, how often the mix takes the row.

    A source of few documents may miss its target widely by bad luck, above
    all if one document holds much of it. So the draws of several seeds are
    summed for each source, and the seed that comes nearest is used. Reruns
    give the same copies; rows with equal ``doc_id`` and size share a draw.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("rate", rate).withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    more = F.col("rate") - F.floor("rate")
    rated = sizes.join(rates, same)
    sums = [F.sum(F.when(_drawn(F.lit(k)) < more, F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)]
    trials = rated.groupBy("_source", "source_size", "target", "rate").agg(*sums)
    missed = [
        F.struct(F.abs(F.col(f"s{k}") - more * F.col("source_size")).alias("missed"), F.lit(k).alias("seed"))
        for k in range(SEEDS)
    ]
    chosen = trials.select("_source", "source_size", "target", "rate", F.array_min(F.array(*missed))["seed"].alias("seed"))
    copies = F.floor("rate") + F.when(_drawn(F.col("seed")) < more, 1).otherwise(0)
    mixed = sizes.join(stored(chosen, "mix-rates"), same)
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the ``documents`` with its source's target and the words the mix takes of it, repeats counted."""
    sizes = stored(document_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet")), "mix-sizes")
    copies = mix_copies(sizes, source_targets(sizes))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return copies.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def repeat_documents(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``copies`` says for its ``doc_id``.

    ``copies`` is the result of ``mix_copies`` for documents with unique ids.
    """
    times = copies.where(F.col("copies") > 0).select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    repeated = documents.join(times, F.col("doc_id") == F.col("_id"))
    once = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    return repeated.withColumn("_copy", once).drop("_id", "_copies", "_copy")
