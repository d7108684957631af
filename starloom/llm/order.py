"""Telling the rows of a table apart: places in a global order, and ids for documents without one."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.tables import stored


def own_id() -> Column:
    """A document's ``doc_id``; where it is NULL, a number of 2**62 or more made from its text."""
    of_text = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    return F.coalesce(F.col("doc_id").cast("long"), of_text)


def placed(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows``, stored in ``order``, with their ``place`` in it, counted from 0.

    Tasks sort ranges of the order; only the number of rows of each range
    comes to the driver.
    """
    within = F.monotonically_increasing_id()
    kept = stored(rows.orderBy(*order).withColumn("_at", within), name)
    part = F.shiftright("_at", 33).alias("_part")
    counts = sorted(kept.groupBy(part).count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    starts = [(p, b) for (p, _), b in zip(counts, before)]
    firsts = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    numbered = kept.withColumn("_part", part).join(F.broadcast(firsts), "_part")
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn("place", place).drop("_part", "_before", "_at")
