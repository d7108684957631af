"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells(rows: DataFrame, key: str, n: str, limit: int, member: str) -> DataFrame:
    """Send each row of a group larger than ``limit`` to every pair of blocks that has its own.

    ``side`` is 0 in a pair of one block with itself, else 1 or 2. A group
    within the limit is one block. ``n`` is the column with a row's group
    size, and ``member`` tells the rows of a group apart.
    """
    last = F.floor((F.col(n) - 1) / limit)
    own = F.pmod(F.xxhash64(member), last + 1)
    pairs = rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    side = F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2)
    cell = F.when(last == 0, F.col(key)).otherwise(
        F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    )
    return pairs.withColumn("side", side.cast("long")).withColumn(key, cell).drop("_own", "_other", n)


def bundled(rows: DataFrame, key: str, per_task: int) -> DataFrame:
    """Whole groups of ``key`` bundled into tasks of about ``per_task`` rows."""
    return rows.withColumn("bundle", F.pmod(F.col(key), F.lit(1 + rows.count() // per_task)))
